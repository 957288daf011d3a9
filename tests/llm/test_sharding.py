import zlib

from pyspark.sql import functions as F

from meterlake.llm.sharding import rendezvous_shard, shard_documents
from tests.llm.rows import documents


def test_shards_slots_and_digests(spark):
    texts = ["é" * (i % 7) for i in range(2000)] + [None, ""]
    rows = shard_documents(documents(spark, texts), shards=5).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 5)
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 500
    assert 250 < sum(r.grown_shard == 5 for r in rows) < 420


def test_same_key_same_shard_even_null(spark):
    docs = documents(spark, ["x"] * 40, ids=[None] * 20 + [3] * 20)
    rows = shard_documents(docs, shards=4).collect()
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 40


def test_weights_and_removal(spark):
    keys = spark.range(20000)
    with_all = keys.select("id", rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0, 1.0]).alias("s"),
                           rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("t")).collect()
    share = [sum(r.s == s for r in with_all) / 20000 for s in range(4)]
    assert abs(share[0] - 0.2) < 0.02 and abs(share[1] - 0.6) < 0.02 and share[2] == 0
    assert all(r.s == r.t for r in with_all if r.s != 3)


def test_empty(spark):
    assert shard_documents(documents(spark, []), shards=3).collect() == []
