"""Dense positions: unique, gap-free, in order, whatever the partitioning."""

from pyspark.sql import functions as F

from meterlake.functions.ids import dense_positions, top_positions, with_surrogate_id


def test_dense_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    out = dense_positions(df, [F.col("k")], partitions=5).collect()
    assert sorted(r.position for r in out) == list(range(1, 5001))
    assert all(r.position == r.k + 1 for r in out)


def test_ties_get_distinct_positions(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (0,)], "k int")
    out = sorted((r.k, r.position) for r in dense_positions(df, [F.col("k")]).collect())
    assert [p for _, p in out][0] == 1 and sorted(p for _, p in out) == [1, 2, 3, 4]


def test_surrogate_keys_are_padded(spark):
    df = spark.createDataFrame([("b",), ("a",)], "m string")
    ids = {r.m: r.key for r in with_surrogate_id(df, [F.col("m")], "key", "HLTH", 6).collect()}
    assert ids == {"a": "HLTH000001", "b": "HLTH000002"}


def test_pages_neither_overlap_nor_skip(spark):
    df = spark.range(0, 103).select(F.col("id").alias("k"))
    seen = []
    for offset in range(0, 103, 25):
        seen += [r.k for r in top_positions(df, [F.col("k").desc()], 25, offset).collect()]
    assert sorted(seen) == list(range(103))
    first = top_positions(df, [F.col("k").desc()], 25, 25).orderBy("position").first()
    assert (first.position, first.k) == (26, 77)


def test_deep_pages_need_no_task_that_holds_all_rows_before_them(spark):
    df = spark.range(30_000).select((F.col("id") * 7 % 30_000).alias("k"))
    page = top_positions(df, [F.col("k")], 5, 20_000)
    assert sorted((r.position, r.k) for r in page.collect()) == [(20_001 + i, 20_000 + i) for i in range(5)]
    assert "Offset" not in page._jdf.queryExecution().optimizedPlan().toString()
