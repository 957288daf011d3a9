"""Sharding by rendezvous hashing.

Every shard draws a pseudo-random score for a record key, and the record goes to the shard
with the best score.  Key and shard number alone decide a score, so adding a shard moves only
the records that the new shard wins, about its share of the total weight, and removing one
moves only its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import numbered_within


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """The score of ``shard`` for ``key``: larger is better, in proportion to ``weight``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key, F.lit(shard)), 11)
    unit = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(float(weight)) / -F.ln(unit)


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that wins ``key``; a shard of weight 0 gets nothing.

    A null key is a key like any other.  Ties go to the higher shard number.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above zero")
    scores = [F.struct(shard_score(key, s, w).alias("score"), F.lit(s).alias("shard"))
              for s, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*scores))["shard"]


def shard_documents(docs: DataFrame, shards: int = 40, weights: list[float] | None = None) -> DataFrame:
    """Place every document in a shard by its doc_id, and give it a slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 for the record header), text_crc32,
    law (always ``key``), shard, slot (gapless from 0 in each shard) and grown_shard, the shard
    the document would have if one more shard of weight 1 were added.  A null text counts as empty.
    Rows that repeat a doc_id, null included, share its shard and get slots of their own.
    """
    weights = list(weights or [1.0] * shards)
    if len(weights) != shards:
        raise ValueError("give one weight for each shard")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), weights + [1.0]).alias("grown_shard"))
    numbered = numbered_within(placed, "shard", [F.col("doc_id")], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
