"""Dense, ordered row numbers without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the order, numbered inside each partition, and each
partition's offset is the running total of the (few) per-partition counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import shared_dir


def dense_positions(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Positions are dense and unique; rows equal on the whole order get distinct
    positions in an unspecified order.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample whose outcome depends on row order, which
    # is not stable across recomputation after a shuffle.  The ranged rows are
    # therefore checkpointed once, so the counts and the numbered rows below
    # read the very same partitions.
    # The input is persisted for the duration, so the range sample and the
    # shuffle read one computed copy instead of computing it twice.
    shared_dir(spark)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            staged.repartitionByRange(partitions, *order)
            .sortWithinPartitions(*order)
            .withColumn("_row", F.monotonically_increasing_id())
            .checkpoint(eager=True)
            .withColumn("_part", F.shiftright(F.col("_row"), 33))
            .withColumn("_local", F.col("_row") - F.shiftleft(F.col("_part"), 33) + 1)
        )
    finally:
        staged.unpersist()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the offsets table is bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_row", "_part", "_local", "_offset")
    )


def with_surrogate_id(df: DataFrame, order: list[Column], column: str, prefix: str,
                      width: int) -> DataFrame:
    """Add a dense 1-based key such as HLTH000001, zero-padded to at least ``width`` digits."""
    numbered = dense_positions(df, order, name="_position")
    return numbered.withColumn(
        column, F.format_string(f"{prefix}%0{width}d", F.col("_position"))
    ).drop("_position")


# Positions up to which a page is found by a top-k; deeper pages would move too many rows into its last task.
TOP = 10_000


def top_positions(df: DataFrame, order: list[Column], limit: int | None = None,
                  offset: int = 0, name: str = "position") -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of ``order``, with their position.

    Near the top Spark plans a top-k (TakeOrderedAndProject), so only the
    requested rows reach the single numbering task.  Pages that reach beyond
    position ``TOP``, and results without a limit, come from the dense,
    distributed numbering.
    """
    if limit is None or offset + limit > TOP:
        numbered = dense_positions(df, order, name=name)
        if offset:
            numbered = numbered.filter(F.col(name) > offset)
        if limit is not None:
            numbered = numbered.filter(F.col(name) <= offset + limit)
        return numbered.withColumn(name, F.col(name).cast("int"))
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(limit)
    window = Window.orderBy(*order)
    return page.withColumn(name, (F.row_number().over(window) + offset).cast("int"))
