"""Combining and storing aggregate results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import shared_dir


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    The rows are stacked (each frame fills its own columns) and folded with
    ``first(ignorenulls)``, so no join of the aggregates is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = []
    for f in frames:
        columns.extend(c for c in f.columns if c not in columns)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder.

    Aggregates per meter that are joined back to readings pass through here: the join then gets
    both inputs from a shuffle, so that adaptive execution can split a busy meter's readings.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
