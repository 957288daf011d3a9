"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores in front of those that ``df`` has as columns."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        found.append(name)
    return found


def numbered_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 for each row of a ``group`` value.

    No group meets in one task: rows are sorted and counted where they lie, and each
    partition's first number follows from the counts of the partitions before it.  Numbers
    rise with ``order`` inside a partition only.  Pass narrow rows, as they are written to
    the checkpoint folder once, so that counts and numbers see the same partitions.
    """
    rows = checkpointed(
        df.sortWithinPartitions(F.col(group), *order).withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(F.col("_part").alias("_p"), F.col(group).alias("_g")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
    return (rows.join(starts, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn(name, F.col("_row") + F.col("_start"))
            .drop("_row", "_part", "_p", "_g", "_first", "_n", "_start"))


def with_places(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """``columns`` of ``docs``, as just read from Parquet files, with the order in which rows were written.

    Readers take large files first, so the order of rows is only known from the files.  Adds
    ``place`` (gapless, from 0) and ``file`` (the file's number along it); also returns how many
    files have rows.
    """
    name = F.col("_metadata.file_name")
    rows = docs.select(name.alias("name")).groupBy("name").count().collect()  # a row for each file
    rows.sort(key=lambda r: (int((re.match(r"part-(\d+)", r["name"]) or [0, 0])[1]), r["name"]))
    starts = np.cumsum([0, *(r["count"] for r in rows)]).tolist()
    files = docs.sparkSession.createDataFrame(
        [(r["name"], i, start) for i, (r, start) in enumerate(zip(rows, starts))], "_name string, file int, _start long")
    placed = docs.select(*columns, name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(F.broadcast(files), F.col("_file") == F.col("_name")).select(
        *columns, (F.col("_start") + F.col("_row")).alias("place"), "file"), len(rows)


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept`` (one column), repeated rows once.

    A null doc_id matches a null in ``kept``.  Of rows that share doc_id and text, one stays.
    """
    ids = kept.toDF("_kept")
    found = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")
    return found.dropDuplicates(["doc_id", "text"])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group in a partition that is sorted by its first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:keys]]
        change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        first, end = (tuple(c[at] for c in columns) for at in (0, -1))
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(edges, edges[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = end
    if held:
        yield pa.Table.from_batches(held)
