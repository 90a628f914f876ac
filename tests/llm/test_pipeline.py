"""The corpus pipeline, stage by stage, over odd rows and an empty table."""

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, prose


def test_stages_keep_clean_documents_once(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    leak = documents()[7][1]
    spark.createDataFrame([(1, " ".join(leak.split()[5:40]))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept.append({r.doc_id for r in docs.collect()})
        assert name == "sharding" or docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert stage(spark, docs.select(docs.columns[:5]).limit(0), str(tmp_path)).count() == 0
    clean = set(range(40))
    assert kept[0] >= clean and kept[1] == clean | {44} and kept[2] == kept[1] - {7}
    assert docs.count() == docs.select("shard", "slot").distinct().count() > 0


def test_unrelated_texts_that_share_an_id_stay(spark):
    a, b = prose(1, 80), prose(2, 80, "fr")
    docs = spark.createDataFrame([(1, a), (1, b), (1, a), (2, a)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.first_copies(spark, docs, "").collect())) == sorted([(1, a), (1, b)])
