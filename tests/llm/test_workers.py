"""Operators run on workers that cannot import this package."""

import os
import subprocess
import sys

SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
sys.path.insert(0, sys.argv[1])  # the driver's path alone
from beaconlake.llm.hard_negatives import mine_hard_negatives
from beaconlake.llm.hidden_markov import sequence_scores
from beaconlake.llm.line_dedup import without_repeated_lines
from beaconlake.llm.merkle_manifest import leaf_digest, merkle_manifest
from beaconlake.llm.quality_classifier import quality_scores
from beaconlake.llm.token_counts import count_tokens
docs = spark.range(20).selectExpr("id AS doc_id", "concat('a few words of text ', id) AS text", "'en' AS lang", "id % 2 AS quality")
vectors = spark.range(20).selectExpr("id AS vec_id", "array(float(id), 1f) AS embedding", "id % 2 AS label")
try:
    spark.range(1).select(F.udf(lambda _: __import__("beaconlake").__name__)("id")).collect()
    print("importable")
except Exception:
    pass
print(quality_scores(docs, docs).count() + sequence_scores(docs, docs).count() + without_repeated_lines(docs).count()
      + count_tokens(docs, sys.argv[2]).agg(F.count("n_tokens")).first()[0] + quality_scores(docs, docs).where("score >= 0").count()
      + sequence_scores(docs, docs).where("score < 0").count()
      + merkle_manifest(docs.withColumn("leaf", leaf_digest("text"))).where("verified").count())
print(mine_hard_negatives(vectors, F.lit(True)).where("rank > 0").count() > 0)
"""


def test_without_the_package_on_the_workers(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, tokenizer], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.stdout.split() == ["140", "True"], run.stderr[-3000:]
