"""Objects of this subpackage that tasks share, on workers that don't have the package."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value together with the code of its class; a plain broadcast would only name the class."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def shared(broadcast: Broadcast) -> Any:
    """The value that `share` broadcast. Each call builds it anew, so a task calls this once."""
    return pickle.loads(broadcast.value)
