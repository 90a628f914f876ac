"""Operators that prepare text corpora for training language models.

Python functions defined in this subpackage travel to executors by value, so
a cluster needs numpy, pandas, pyarrow, regex, xxhash and zstandard on its
workers, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
