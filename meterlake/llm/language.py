"""Language-model scores by stupid backoff, from counts of all words, pairs and triples.

The model is the corpus itself.  Documents are dealt into blocks.  Each block counts its n-grams
by a 64-bit hash of their words and sends the distinct ones to shards of the hash's range; a shard
answers how often all other blocks have them, in the order in which it was asked.  So an n-gram
travels once for each block that has it, however frequent it is, and a block knows all counts
that its documents need.

A document's own n-grams are taken off the counts first.  A triple that occurs nowhere else backs
off to the pair of its last two words, and such a pair to the frequency of its second word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BACKOFF = 0.4
# Bytes of text in a block, on average.
BLOCK = 10_000_000
SEED = 42
# Stand for a document's begin and end; no word holds a space.
BEGIN, END = (xxh64_intdigest(mark, SEED) for mark in (b" begin", b" end"))
# The n-gram without words; it occurs before every word and end.
EMPTY = np.zeros(1, np.uint64)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word, SEED)
        return found


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _joined(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their beginnings and last words."""
    mixed = one * np.uint64(0x9E3779B97F4A7C15) + two
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def ngrams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and marks of all texts in a row, of the pairs and the triples that end
    at each (from the second and the third on), and how many words and marks each text has.

    Pairs and triples that reach over a begin mark belong to no text.
    """
    hashes, rows = _Hashes(), []
    for text in texts:
        found = words(text)
        row = np.empty(len(found) + 2, np.uint64)
        row[0], row[-1] = BEGIN, END
        row[1:-1] = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
        rows.append(row)
    single = np.concatenate(rows)
    pair = _joined(single[:-1], single[1:])
    return single, pair, _joined(pair[:-1], single[2:]), np.fromiter(map(len, rows), np.int64, len(rows))


def _inside(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs and triples of :func:`ngrams` lie within one text."""
    begins = np.zeros(int(lengths.sum()), bool)
    begins[np.cumsum(lengths)[:-1]] = begins[0] = True
    return ~begins[1:], ~(begins[1:-1] | begins[2:])


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, as few bytes of each as the largest needs; all first bytes are compressed
    together, then all second ones, and so on, since only some of them are random."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    parts = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return np.array([width, len(values), *map(len, parts)], "<u4").tobytes() + b"".join(parts)


def unpack(data: bytes) -> np.ndarray:
    width, n = np.frombuffer(data, "<u4", 2).tolist()
    wide, at = np.zeros((n, 8), np.uint8), 8 + 4 * width
    for plane, size in enumerate(np.frombuffer(data, "<u4", width, 8).tolist()):
        wide[:, plane] = np.frombuffer(pa.decompress(data[at:at + size], n, "zstd", asbytes=True), np.uint8)
        at += size
    return wide.view("<u8").ravel()


def backoff_scores(docs: DataFrame, block_bytes: int = BLOCK) -> DataFrame:
    """How well all other documents predict each document.

    Returns doc_id, n_words, log_score (sum of the natural logarithms of the backoff scores) and
    mean_log_score (per word and end mark; higher is more usual text).  Rows that share a doc_id,
    null included, count as one document.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / block_bytes))
    span = -(-2**64 // blocks)  # hashes in a shard

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents of each block together, compressed."""
        for batch in batches:
            batch = batch.sort_by("block")
            block = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else block
            parts = []
            for a, b in zip(starts, [*starts[1:], len(block)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(a, b - a))
                parts.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_pydict({"block": pa.array(block[starts], pa.int32()), "part": pa.array(parts, pa.binary())})

    def opened(table: pa.Table) -> pa.Table:
        return pa.concat_tables(pa.ipc.open_stream(part.as_py()).read_all() for part in table.column("part"))

    def ask(table: pa.Table) -> pa.Table:
        table = opened(table)
        single, pair, triple, lengths = ngrams(t.as_py() for t in table.column("text"))
        in_pair, in_triple = _inside(lengths)
        grams, n = np.unique(np.concatenate([single, pair[in_pair], triple[in_triple]]), return_counts=True)
        grams, n = np.append(EMPTY, grams), np.append(len(single) - len(lengths), n)
        shard = (grams // np.uint64(span)).astype(np.int32) if blocks > 1 else np.zeros(len(grams), np.int32)
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        ends = np.append(starts[1:], len(grams))
        lowest = [np.uint64(s * span) for s in shard[starts].tolist()]
        return pa.table({
            "shard": pa.array(shard[starts]), "block": pa.array([table.column("block")[0].as_py()] * len(starts), pa.int32()),
            "grams": pa.array([pack(np.diff(grams[a:b], prepend=low)) for a, b, low in zip(starts, ends, lowest)], pa.binary()),
            "n": pa.array([pack(n[a:b]) for a, b in zip(starts, ends)], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        # Sums of the steps are distances from the shard's lowest hash, which tell its n-grams apart.
        grams = [np.cumsum(unpack(g.as_py()), dtype=np.uint64) for g in table.column("grams")]
        n = np.concatenate([unpack(c.as_py()) for c in table.column("n")]).astype(np.int64)
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        others = np.bincount(which, n).astype(np.int64)[which] - n
        parts = np.split(others, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                         "others": pa.array(map(pack, parts), pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = opened(table)
        single, pair, triple, lengths = ngrams(t.as_py() for t in table.column("text"))
        in_pair, in_triple = _inside(lengths)
        _, which, n = np.unique(np.concatenate([single, pair[in_pair], triple[in_triple]]), return_inverse=True, return_counts=True)
        others = np.concatenate([unpack(a.as_py()) for a in answers.sort_by("shard").column("others")]).astype(np.int64)
        total, counts = len(single) - len(lengths) + others[0], n + others[1:]
        ids = table.column("doc_id").combine_chunks().dictionary_encode("encode")
        document = np.repeat(ids.indices.to_numpy(), lengths)

        def found(grams: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Counts of n-grams in all documents, and in all but the one that each stands in."""
            _, at, own = np.unique(owner.astype(np.int64) << 32 | grams, return_inverse=True, return_counts=True)
            return counts[grams], counts[grams] - own[at]

        # At each word and mark: logarithms of scores by the frequency, the pair and the triple.
        ends = len(single), len(single) + int(in_pair.sum())
        all_single = counts[which[:ends[0]]]
        by = np.log(all_single / max(total, 1))
        all_pair = np.zeros(len(single), np.int64)
        at = np.flatnonzero(in_pair) + 1
        all_pair[at], rest = found(which[ends[0]:ends[1]], document[at])
        by[at] = np.where(rest > 0, np.log(np.maximum(rest, 1) / all_single[at - 1]), by[at] + math.log(BACKOFF))
        at = np.flatnonzero(in_triple) + 2
        _, rest = found(which[ends[1]:], document[at])
        by[at] = np.where(rest > 0, np.log(np.maximum(rest, 1) / all_pair[at - 1]), by[at] + math.log(BACKOFF))
        scored = np.flatnonzero(in_pair) + 1
        sums = np.bincount(document[scored], by[scored])
        marked = np.bincount(document[scored])
        return pa.table({"doc_id": ids.dictionary, "n_words": pa.array(marked - np.bincount(ids.indices.to_numpy())),
                         "log_score": pa.array(sums), "mean_log_score": pa.array(sums / marked)})

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    dealt = docs.select(block.alias("block"), F.col("doc_id").cast("long"), "text").mapInArrow(
        deal, "block int, part binary").repartitionById(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(ask, "shard int, block int, grams binary, n binary")
    answers = asked.repartitionById(blocks, "shard").groupBy("shard").applyInArrow(answer, "block int, shard int, others binary")
    return dealt.groupBy("block").cogroup(answers.repartitionById(blocks, "block").groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double")
