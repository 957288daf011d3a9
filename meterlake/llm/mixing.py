"""Mixing sources to target weights by Pfair scheduling.

The documents of a source are taken in blocks.  Block k of a source with weight w may run from
slot floor(k / w) on and must run before slot ceil((k + 1) / w); among the blocks that may run,
the one with the earliest deadline does.  Every stretch from the start then holds less than one
block more or less of each source than its weight asks for, until the first source runs out.

One task lays out the slots, a row for each block, and never sees a document.  It remembers one
block of each source.  Blocks grow with the table, so their number stays bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import free_names, numbered_within

# Documents in a block, and how many blocks a table has besides the last one of each source.
BLOCK_ROWS, BLOCKS = 16, 4_000_000
# Weights are whole numbers of this part of their sum, so that no rounding adds up over the slots.
UNIT = 1 << 44
PLAN = "source string, target_weight double, block long, release long, deadline long, slot long"


def schedule(shares: list[int], blocks: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(source, block, release, deadline, slot) of all blocks, by earliest deadline first.

    ``shares`` are the weights of the sources as whole numbers, ``blocks`` their numbers of
    blocks.  A source without blocks left leaves slots empty; the others keep their proportions.
    """
    total, slot = sum(shares), 0
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int, int]] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, s, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[s]), s, block, release))
        deadline, s, block, release = heapq.heappop(ready)
        yield s, block, release, deadline, slot
        slot += 1
        if block + 1 < blocks[s]:
            heapq.heappush(waiting, ((block + 1) * total // shares[s], s, block + 1))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for batch in batches for r in batch.to_pylist()]
    whole = sum(r["weight"] for r in rows)
    shares = [max(1, round(r["weight"] / whole * UNIT)) for r in rows]
    total, slots = sum(shares), schedule(shares, [r["blocks"] for r in rows])
    while part := [*islice(slots, 50_000)]:
        s, block, release, deadline, slot = zip(*part)
        yield pa.RecordBatch.from_pydict({
            "source": pa.array([rows[i]["source"] for i in s], pa.string()), "target_weight": pa.array([shares[i] / total for i in s]),
            "block": pa.array(block), "release": pa.array(release), "deadline": pa.array(deadline), "slot": pa.array(slot)})


def mix_order(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
              block_rows: int = BLOCK_ROWS, blocks: int = BLOCKS) -> DataFrame:
    """The place of every document in the mixture: (slot, place) rises along it.

    Returns doc_id, source, target_weight, block (number within the source), release and deadline
    (slots), slot and place (within the block).  ``weights`` must name every source and be above
    zero; by default they are proportional to a ``power`` of each source's number of documents, so
    that large sources don't drown small ones.  A null source is one like any other.  A block has
    ``block_rows`` documents, or as many more as keep the table within ``blocks`` blocks.

    All documents get a place: when a source runs out, its slots stay empty and the others keep
    their proportions.  Rows that repeat a doc_id in a source share one place.  An empty table
    gives an empty result.
    """
    units = docs.select(F.col("source").cast("string"), F.col("doc_id")).distinct()
    sizes = units.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("rows", F.lit(power)))
    else:
        if not all(w > 0 for w in weights.values()):
            raise ValueError("weights must be above zero")
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        if unknown := weighted.where("weight is null").select("source").first():
            raise ValueError(f"no weight for source {unknown[0]!r}")
    rows = max(block_rows, -(-(sizes.agg(F.sum("rows")).first()[0] or 0) // blocks))
    plan = weighted.select("source", F.col("weight").cast("double"), F.ceil(F.col("rows") / rows).alias("blocks")).repartition(
        1).sortWithinPartitions("source").mapInArrow(_plan, PLAN)
    numbered = numbered_within(units, "source", [F.xxhash64("doc_id")], "number")
    places = plan.withColumnsRenamed({"source": "s", "block": "b"})
    return numbered.withColumn("block", F.floor(F.col("number") / rows)).join(
        places, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).select(
        "doc_id", "source", "target_weight", "block", "release", "deadline", "slot", (F.col("number") % rows).alias("place"))


def mix_documents(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """All rows of ``docs`` in the order of the mixture, over files as well as within them."""
    doc, source, slot, place = free_names(docs, "doc", "from", "slot", "place")
    order = mix_order(docs, weights).select(F.col("doc_id").alias(doc), F.col("source").alias(source),
                                            F.col("slot").alias(slot), F.col("place").alias(place))
    placed = docs.join(order, F.col("doc_id").eqNullSafe(F.col(doc)) & F.col("source").cast("string").eqNullSafe(F.col(source)))
    return placed.repartitionByRange(slot, place).sortWithinPartitions(slot, place).select(*docs.columns)
