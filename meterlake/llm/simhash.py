"""SimHash near-duplicates, found exactly with vantage-point trees.

A text's fingerprint holds the majority bits of its shingles' hashes, so similar texts differ
in few bits.  To find all pairs within a few bits, the 64 bits are parted into bands, so many
that close fingerprints differ in at most one bit of some band.  Each band has a vantage-point
tree: every level measures the Hamming distance to the vantage point over the next bits, and
the distances on the way down name the shard.  By the triangle inequality, two fingerprints one
bit apart have distances one apart at one level at most; so a fingerprint is compared in its
own shard and in those just across one boundary, and all other branches are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from meterlake.llm.components import connected_components
from meterlake.llm.frames import checkpointed

SEED = 42
VANTAGE = 0x5A3C_96E1_D287_4BF0
# Bits that a level of a tree measures: distances 0, 1 and 2.
LEVEL_BITS = 2
# Fingerprint pairs compared at once.
PAIRS = 2_000_000
# For each value of a byte, its bits from the lowest up.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a whole text over its shingles of ``shingle`` words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text with fewer
    words is one shingle; one without words has fingerprint 0.  Repeated shingles count again.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans]), ">u8").astype("<u8")
    places = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("kv,vb->kb", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), _BITS)
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(made, "doc_id long, fingerprint long")


def shards(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints are compared: (index of the fingerprint, shard, whether it lives there)."""
    away = prints ^ np.uint64(VANTAGE)
    index, every = [], np.arange(len(prints))
    bands = max_bits // 2 + 1
    edges = [64 * b // bands for b in range(bands + 1)]
    for band, (low, high) in enumerate(zip(edges, edges[1:])):
        widths = [min(LEVEL_BITS, high - at) for at in range(low, high, LEVEL_BITS)]
        steps = [(LEVEL_BITS + 1) ** level for level in range(len(widths))]
        distances = [np.bitwise_count(away >> np.uint64(low + LEVEL_BITS * level) & np.uint64((1 << width) - 1)).astype(np.int64)
                     for level, width in enumerate(widths)]
        home = sum(d * step for d, step in zip(distances, steps)) * bands + band
        index.append((every, home, np.ones(len(every), bool)))
        if max_bits:
            for d, step, width in zip(distances, steps, widths):
                near = np.flatnonzero(d < width)
                index.append((near, home[near] + step * bands, np.zeros(len(near), bool)))
    return tuple(np.concatenate(parts) for parts in zip(*index))


class Forest:
    """Components of the nodes 0 to n-1, each named by its smallest node."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def links(shard: np.ndarray, home: np.ndarray, prints: np.ndarray, ids: np.ndarray,
          max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smaller id) that connect what close pairs in these whole shards connect.

    Rows come ordered by shard, those that live there first.  At most one link for each id is
    returned, however many close pairs there are.
    """
    begins = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    rows = np.diff(np.append(begins, len(shard)))
    first = np.repeat(begins, rows)
    at = np.arange(len(shard))
    others = np.where(home, at - first, np.repeat(np.add.reduceat(home.astype(np.int64), begins), rows))
    nodes, node = np.unique(ids, return_inverse=True)
    forest, done = Forest(len(nodes)), np.cumsum(others)
    start = 0
    while start < len(shard):
        before = done[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(done, before + PAIRS, "right")))
        count = others[start:stop]
        one = np.repeat(at[start:stop], count)
        two = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + first[one]
        close = np.bitwise_count(prints[one] ^ prints[two]) <= max_bits
        forest.link(node[one[close]], node[two[close]])
        start = stop
    hung = np.flatnonzero(forest.root != np.arange(len(nodes)))
    return nodes[hung], nodes[forest.root[hung]]


def close_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint) that connect all
    fingerprints within ``max_bits`` bits of each other, and no others."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (c.to_numpy() for c in batch.columns)
            which, shard, home = shards(prints.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(shard * 2 + ~home), "shard": pa.array(shard),
                "id": pa.array(ids[which]), "fingerprint": pa.array(prints[which])})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = np.stack([c.to_numpy() for c in batch.columns])
            rows = new if rest is None else np.concatenate([rest, new], axis=1)
            whole = int(np.searchsorted(rows[0] >> 1, rows[0, -1] >> 1))  # the last shard may go on
            rest = rows[:, whole:]
            if whole:
                yield _found(rows[:, :whole])
        if rest is not None:
            yield _found(rest)

    def _found(rows: np.ndarray) -> pa.RecordBatch:
        a, b = links(rows[0] >> 1, rows[0] & 1 == 0, rows[2].view(np.uint64), rows[1], max_bits)
        return pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    placed = classes.select("id", "fingerprint").mapInArrow(descend, "place long, shard long, id long, fingerprint long")
    dealt = placed.repartition("shard").sortWithinPartitions("place").select("place", "id", "fingerprint")
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is
    the smallest doc_id that can be reached by links.  Texts without words have fingerprint 0
    and link like others.  A null doc_id names no component: such a row gets the component of
    the documents with its fingerprint, or null.  Repeated rows get equal results.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    classes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    grouped = connected_components(close_links(classes, max_bits))
    named = classes.withColumnRenamed("fingerprint", "_print").join(grouped, F.col("id") == F.col("node"), "left").select(
        "_print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("_print"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
