import corpus_pipeline
from tests.llm.rows import documents


def test_token_ids_keep_the_order_of_the_mixture(spark, scratch):
    # Later files are larger and hold a text of several chunks, so readers take them first.
    texts = [f"text {i} " * (1 + i) for i in range(60)]
    texts[7] = "long " * 20_000
    mixed = documents(spark, texts).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    mixed.write.parquet(f"{scratch}/mixed")
    rows = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    assert [(r.doc_id, r.place) for r in rows] == [(i, i) for i in range(60)]
    assert all(r.ids for r in rows)
