"""Removal of repeated passages through a run-length compressed suffix index.

Every string of ``length`` bytes that also starts elsewhere is removed, wherever it occurs.

1. Each such string (window) names an anchor, the place of the least hash among its shorter
   substrings.  Equal windows have it at the same offset.  Neighbouring windows mostly share
   one, so a text becomes a few pieces: windows with the same anchor at similar offsets.
   All windows of a piece hold the same bytes around the anchor, whose hash is the piece's name.
   Pieces with a name of their own hold nothing repeated; pieces that occur again as a whole
   are repeated in full, and one of them stands for all.
2. Where a name has different pieces, their bytes meet and are indexed: their suffixes are
   sorted, which gives the Burrows-Wheeler transform, kept as runs of equal bytes.  Only at the
   ends of a run is the match with the neighbouring suffix measured.
3. Streaming over the bytes gives every other position's longest match: one less than that of
   the position before, unless a run ends there.  Copies make long runs, so little is measured.
   Windows whose match is long enough are marked.

A name with too many different pieces for one index, as at the ends of a very frequent passage,
has their windows counted one by one instead, by hashes that spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterlake.llm.frames import checkpointed, whole_groups

LENGTH = 400
# Bytes under an anchor's hash.
GRAM = 32
# Windows looked at together: few enough for the processor's cache.
STRETCH = 1 << 15
# Bytes of pieces that are gathered for one index, and about how many a single name may have.
INDEXED, NAMED = 100_000, 800_000
PIECES = "key long, name long, content long, begin int, end int"

_U = np.uint64


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a big-endian number; zeros follow the data."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(_U)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    words, n = _words(data), len(data) - GRAM + 1
    mixed = np.zeros(n, _U)
    for at in range(0, GRAM, 8):
        mixed = (mixed ^ words[at:at + n]) * _U(0x9E3779B97F4A7C15)
        mixed ^= mixed >> _U(29)
    return mixed


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, begin, end): the windows starting in [begin, end) have the anchor at that place."""
    found = []
    for at in range(0, len(data) - length + 1, STRETCH):
        hashes = _hashes(data[at:at + STRETCH + length - 1])
        least = hashes & ~_U(0xFFFFFFFF) | np.arange(len(hashes), dtype=_U)
        width = 1
        while width < length - GRAM + 1:
            step = min(width, length - GRAM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = (least & _U(0xFFFFFFFF)).astype(np.int64)
        begins = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        found.append((places[begins] + at, begins + at, np.append(begins[1:], len(places)) + at))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _pieces(key: int, data: bytes, length: int) -> pa.RecordBatch:
    """A text's segments, halved by the anchor's offset in the windows, with names and hashes."""
    anchor, begin, end = segments(np.frombuffer(data, np.uint8), length)
    width = (length - GRAM) // 2 + 1
    least, most = (anchor - end + 1) // width, (anchor - begin) // width
    several = most - least + 1
    which = np.repeat(np.arange(len(anchor)), several)
    cell = np.arange(len(which)) - np.repeat(np.cumsum(several) - several, several) + least[which]
    anchor = anchor[which]
    last = anchor - cell * width
    begin, end = np.maximum(begin[which], last - width + 1), np.minimum(end[which], last + 1)
    # What all windows of the piece hold: from the last one's begin to the first one's end.
    shared = zip(last.tolist(), (last - width + 1 + length).tolist(), cell.tolist())
    names = [xxh3_64_intdigest(data[a:b], c) for a, b, c in shared]
    content = [xxh3_64_intdigest(data[a:b]) for a, b in zip(begin.tolist(), (end + length - 1).tolist())]
    columns = [np.full(len(which), key), np.array(names, _U).view(np.int64), np.array(content, _U).view(np.int64),
               *(c.astype(np.int32) for c in (begin, end))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECES.split(", ")])


def _sorted_suffixes(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, each of which ends ``left`` bytes on; equal
    suffixes keep the order of their positions.  Takes less than 2 ** 21 bytes, so that two
    ranks and a position fit one number."""
    bits, low = _U(21), _U((1 << 21) - 1)
    every, known = np.arange(len(data)), 5
    rank = _words(data) >> _U(24)
    short = left < known
    rank[short] &= ~((_U(1) << (_U(8) * (known - left[short]).astype(_U))) - _U(1))
    rank = rank << _U(3) | np.minimum(left, known).astype(_U)
    while True:
        ordered = np.sort(rank << bits | every.astype(_U))
        order = (ordered & low).astype(np.int64)
        ordered >>= bits
        new = np.append(False, ordered[1:] != ordered[:-1])
        if known >= left.max() or new[1:].all():
            return order
        rank = np.empty(len(data), _U)
        rank[order] = np.cumsum(new) + 1
        after = np.where(left > known, rank[np.minimum(every + known, len(data) - 1)], 0)
        rank = rank << bits | after
        known *= 2


def longest_matches(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string that starts there and elsewhere too.

    ``data`` holds texts one after another, which end at ``ends``; matches don't cross ends.
    """
    begins = np.append(0, ends[:-1])
    left = np.repeat(ends, ends - begins) - np.arange(len(data))
    order = _sorted_suffixes(data, left)
    before = np.append(0, data[:-1]).astype(np.int16)
    before[begins] = -1 - np.arange(len(begins)) % 30_000  # a text's begin continues no run
    transform = before[order]
    edge = np.append(True, transform[1:] != transform[:-1])
    edge[1:] |= transform[1:] < 0
    words = _words(data)
    best = np.zeros(len(data), np.int64)
    for one, two in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        sampled = np.zeros(len(data), bool)
        sampled[begins] = True
        sampled[order[0]] = sampled[order[-1]] = True
        sampled[one[edge[1:]]] = True
        neighbour = np.full(len(data), -1)
        neighbour[one] = two
        at = np.flatnonzero(sampled)
        match = np.zeros(len(data), np.int64)
        match[at] = _common(words, left, at, neighbour[at])
        last = np.maximum.accumulate(np.where(sampled, np.arange(len(data)), 0))
        best = np.maximum(best, match[last] + last - np.arange(len(data)))
    return best


def _common(words: np.ndarray, left: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The lengths of the common prefixes of the suffixes at ``one`` and ``two`` (-1: none)."""
    most = np.where(two < 0, 0, np.minimum(left[one], left[two]))
    found, live, at = most.copy(), np.flatnonzero(most > 0), 0
    while len(live):
        differ = words[one[live] + at] ^ words[two[live] + at]
        apart = differ != 0
        bits = np.frexp(differ[apart].astype(np.float64))[1]
        # Rounding may carry to the next power of two; such a number then has one bit less.
        bits -= (differ[apart] >> np.minimum(bits - 1, 63).astype(_U)) == 0
        ended = live[apart]
        found[ended] = np.minimum(most[ended], at + (64 - bits) // 8)
        at += 8
        live = live[~apart]
        live = live[most[live] > at]
    return found


def _marked(keys: list, begins: np.ndarray, texts: list[bytes], length: int) -> pa.RecordBatch:
    """The spans (key, begin, end) that repeated windows of these segments cover."""
    ends = np.cumsum([len(t) for t in texts])
    repeated = longest_matches(np.frombuffer(b"".join(texts), np.uint8), ends) >= length
    starts = np.append(0, ends[:-1])
    change = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    first, last = change[::2], change[1::2] - 1  # a text's last bytes start no window, so runs stay inside
    which = np.searchsorted(starts, first, "right") - 1
    offset = begins[which] - starts[which]
    return pa.RecordBatch.from_pydict({
        "key": pa.array(np.array(keys, np.int64)[which]), "begin": pa.array(first + offset), "end": pa.array(last + offset + length)})


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that rows share only if they repeat a doc_id and text."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, begin, end): bytes covered by repeated windows, keys as in :func:`_keyed`."""
    if not GRAM <= length <= NAMED // 2:
        raise ValueError(f"length must be from {GRAM} to {NAMED // 2}")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield _pieces(key, text.as_py().encode(), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("places")):
                data = text.as_py().encode()
                names, begins, ends = (places.values.field(c) for c in ("name", "begin", "end"))
                yield pa.RecordBatch.from_pydict({
                    "name": names, "key": pa.array([key] * len(names), pa.int64()), "begin": begins,
                    "data": pa.array([data[a:b + length - 1] for a, b in zip(begins.to_pylist(), ends.to_pylist())], pa.binary())})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, key, begin, data in zip(*(c.to_pylist() for c in batch.columns)):
                found = [xxh3_64_intdigest(data[at:at + length]) for at in range(len(data) - length + 1)]
                yield pa.RecordBatch.from_pydict({
                    "name": pa.array([name] * len(found), pa.int64()), "content": pa.array(np.array(found, _U).view(np.int64)),
                    "key": pa.array([key] * len(found), pa.int64()), "begin": pa.array(np.arange(len(found)) + begin)})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, begins, texts, size = [], [], [], 0
        for group in whole_groups(batches, 1):
            keys += group.column("key").to_pylist()
            begins += group.column("begin").to_pylist()
            texts += group.column("data").to_pylist()
            size += sum(map(len, texts[-group.num_rows:]))
            if size >= INDEXED:
                yield _marked(keys, np.array(begins), texts, length)
                keys, begins, texts, size = [], [], [], 0
        if texts:
            yield _marked(keys, np.array(begins), texts, length)

    def cuts(chosen: DataFrame) -> DataFrame:
        places = chosen.groupBy(F.col("one.key").alias("_k")).agg(
            F.collect_list(F.struct("name", "one.begin", "one.end")).alias("places"))
        # With the columns that the removal needs too, so that texts are shuffled once for all.
        texts = keyed.join(places, F.col("key") == F.col("_k")).select("key", "doc_id", "text", "places")
        return texts.mapInArrow(cut, "name long, key long, begin int, data binary")

    # Names are found twice, which is cheaper than keeping those that occur once.  Tables that
    # are joined are written first: a join can then split frequent names.
    keyed = _keyed(docs)
    pieces = keyed.select("key", "text").mapInArrow(name, PIECES)
    again = checkpointed(pieces.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("name"))
    shared = checkpointed(pieces.join(again, "name"))
    classes = checkpointed(shared.groupBy("name", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "begin", "end")).alias("one")))
    copied = shared.join(classes.where("n > 1").select("name", "content"), ["name", "content"]).select(
        "key", F.col("begin").cast("long"), (F.col("end") + length - 1).cast("long").alias("end"))
    kinds = checkpointed(classes.groupBy("name").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"))
    different, few = classes.join(kinds, "name"), F.col("kinds") * length <= NAMED
    indexed = cuts(different.where(few)).repartition("name").sortWithinPartitions("name").mapInArrow(
        index, "key long, begin long, end long")
    single = cuts(different.where(~few)).mapInArrow(windows, "name long, content long, key long, begin long")
    repeated = single.groupBy("name", "content").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    counted = single.join(repeated, ["name", "content"]).select("key", "begin", (F.col("begin") + length).alias("end"))
    return copied.unionAll(indexed).unionAll(counted)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from every text each byte that a repeated string of ``length`` bytes covers.

    Returns a row for each input row: doc_id, data (the UTF-8 bytes that stay), n_bytes,
    n_removed and n_spans (maximal removed runs).  A null text is empty.  Strings are judged on
    the input: all copies of a passage go.  Rows that repeat a doc_id and text are copies too.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept, at, runs, gone = text.as_py().encode(), [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                    if begin > at or not runs:
                        kept.append(data[at:begin])
                        runs += 1
                        at = begin
                    gone += max(0, end - at)
                    at = max(at, end)
                kept.append(data[at:])
                out.append((b"".join(kept), len(data), gone, runs))
            data, *counts = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(data, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                ["doc_id", "data", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs, length).groupBy(F.col("key").alias("_s")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return _keyed(docs).join(spans, F.col("key") == F.col("_s"), "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, data binary, n_bytes long, n_removed long, n_spans long")
