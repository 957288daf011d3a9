"""Token ids in compressed files: an adaptive context-mixing range coder.

Ids are coded in blocks of fixed length.  The chance of each next id mixes three predictions:
the id that last followed the same two ids, the id that last followed the same one (both learned
from scratch in every block) and how often the id occurs in the block's group.  How much the
first two weigh adapts to how often they were right so far.  All arithmetic is on integers, so
any machine decodes what another encoded.

The blocks of a group are coded side by side, one id of each at a time, in array operations.  A
file is a Parquet table whose rows are groups: document ids and lengths, the id frequencies, and
the blocks, each with a checksum and decodable without the others.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids in a block, and about how many make a group.
BLOCK, GROUP = 4096, 4_000_000
# Totals, as powers of two, of the mixed chances, of the frequencies and of both together.
MIX_BITS, COUNT_BITS = 14, 20
TOTAL_BITS = MIX_BITS + COUNT_BITS
VOCABULARY = 1 << 16
# Entries that a block has for contexts; few enough for those of all blocks to stay in cache.
CONTEXTS = 512
END_ID = 2
_END = np.array([END_ID], np.uint16)
REMEMBERED = 500_000
# Words in a text that the library gets.
ASKED = 200
# Bytes of text whose words are looked up together.
TOGETHER = 3_000_000
# A word that is one token.
MARK = "|"
# Letters that stay one letter each in lower case, and signs behind them.
LETTERED = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[.,;:!?]*)$"
FILE = "part int, number int, doc_ids array<long>, lengths array<long>, counts binary, blocks array<binary>, checksums array<long>"

_U = np.uint64
_SHORT = _U(1 << 48)
# What the chance of a prediction that is always right, or never, comes to.
_HIGH, _LOW = np.int32((1 << MIX_BITS - 1) - 16), np.int32(8)


class Lanes:
    """Range coders side by side, one for each block.  Give ``words`` to decode.

    All methods work on the first lanes, as many as they get numbers for.
    """

    def __init__(self, n: int, words: np.ndarray | None = None) -> None:
        self.range, self.words = np.full(n, (1 << 64) - 1, _U), words
        # What is known of the code: where the interval begins or, when decoding, how far the code lies behind that.
        self.low = np.zeros(n, _U)
        if words is None:
            self.out, self.at = np.zeros((n, 64), np.int32), np.arange(n) * 64
        else:
            self.at = np.arange(n) * words.shape[1] + 4
            for column in words[:, :4].T:
                self.low = self.low << _U(16) | column

    def parts(self, n: int) -> np.ndarray:
        """The intervals' lengths in parts of 2 ** TOTAL_BITS."""
        return self.range[:n] >> _U(TOTAL_BITS)

    def narrow(self, part: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Take [start, start + size) of the interval, counted in ``part``."""
        n = len(part)
        low, span = self.low[:n], self.range[:n]
        moved = start.view(_U) * part
        np.multiply(size.view(_U), part, out=span)
        if self.words is not None:
            low -= moved
        else:
            low += moved
            over = np.flatnonzero(low < moved)
            if len(over):
                self.out.ravel()[self.at[over] - 1] += 1  # settled in finish()
        short = np.flatnonzero(span < _SHORT)
        while len(short):
            self._shift(short)
            short = short[span[short] < _SHORT]

    def _shift(self, lanes: np.ndarray) -> None:
        """Move 16 bits out of the interval of ``lanes``."""
        at, low = self.at[lanes], self.low[lanes]
        if self.words is not None:
            self.low[lanes] = low << _U(16) | self.words.ravel()[at]
        else:
            self.out.ravel()[at] = low >> _U(48)
            self.low[lanes] = low << _U(16)
        self.range[lanes] <<= _U(16)
        self.at[lanes] = at + 1

    def make_room(self, places: int) -> None:
        """Have room for the words of so many more places."""
        n, width = self.out.shape
        used = self.at - np.arange(n) * width
        if used.max() + 3 * places + 4 > width:
            self.out = np.concatenate([self.out, np.zeros((n, width + 3 * places), np.int32)], axis=1)
            self.at = used + np.arange(n) * self.out.shape[1]

    def finish(self) -> list[bytes]:
        self.make_room(1)
        for _ in range(4):
            self._shift(np.arange(len(self.low)))
        while (over := self.out >> 16).any():
            self.out &= 0xFFFF
            self.out[:, :-1] += over[:, 1:]
        used = self.at - np.arange(len(self.out)) * self.out.shape[1]
        return [row[:n].tobytes() for row, n in zip(self.out.astype("<u2"), used)]


class Predictions:
    """The ids that followed each context of two ids and of one, and how reliable that was.

    Arrays have a row for either kind of context.  An entry holds the id and how often in a row
    it was right, 3 at most; for each such level a lane keeps the chance that its entries are
    right, out of 2 ** MIX_BITS.
    """

    def __init__(self, n: int) -> None:
        self.entries = np.zeros(2 * n * CONTEXTS, np.int32)
        self.chances = np.full(2 * n * 4, 1 << MIX_BITS - 3, np.int32)
        self.lane = np.arange(2 * n).reshape(2, n) * CONTEXTS
        self.levels = np.arange(2 * n).reshape(2, n) * 4
        self.context = np.zeros((2, n), np.int64)

    def look(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids predicted for the first ``n`` lanes, and their chances."""
        slot = self.context[:, :n] >> 9
        slot ^= self.context[:, :n]
        slot &= CONTEXTS - 1
        slot += self.lane[:, :n]
        self.slot, self.entry = slot, self.entries.take(slot)
        self.found = self.entry >> 2
        self.level = self.levels[:, :n] + (self.entry & 3)
        self.chance = self.chances.take(self.level)
        return self.found, self.chance

    def learn(self, ids: np.ndarray) -> None:
        short = ids.astype(np.int32)
        hit = self.found == short
        chance = np.where(hit, _HIGH, _LOW)
        chance -= self.chance
        chance >>= 5
        chance += self.chance
        self.chances[self.level] = chance
        surer = self.entry + 1
        self.entry |= 3
        self.entries[self.slot] = np.where(hit, np.minimum(surer, self.entry, out=surer), short << 2)
        two, one = self.context[:, :len(ids)]
        np.multiply(one, 65_537, out=two)
        np.multiply(ids, 40_503, out=one)
        two += one


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequencies by id with total 2 ** COUNT_BITS, above zero for every id that occurs."""
    counts = np.bincount(ids, minlength=VOCABULARY)
    used = counts > 0
    free = (1 << COUNT_BITS) - int(used.sum())
    scaled = counts * free // max(1, len(ids)) + used
    scaled[int(np.argmax(counts))] += (1 << COUNT_BITS) - int(scaled.sum())
    return scaled.astype(np.uint32)


def _walk(lanes: Lanes, counts: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> None:
    """Code the rows of ``table`` (places by blocks) one after another: write its ids, or fill
    it in when decoding.  Only the last block may be shorter than the others."""
    decoding = lanes.words is not None
    counts = counts.astype(np.int64)
    starts = np.cumsum(counts) - counts
    by_value = np.repeat(np.arange(VOCABULARY, dtype=np.uint16), counts) if decoding else None
    predictions = Predictions(len(lengths))
    for place, ids in enumerate(table):
        live = len(lengths) - (place >= lengths[-1])
        (second, first), chances = predictions.look(live)
        a, b = chances.astype(np.int64) << COUNT_BITS
        ab = a + b
        rest = (1 << MIX_BITS) - (ab >> COUNT_BITS)
        part = lanes.parts(live)
        if decoding:
            value = (lanes.low[:live] // part).view(np.int64)
            after_two, known = value < a, value < ab
            value -= ab
            np.maximum(value, 0, out=value)
            # Both numbers are short enough for the quotient to be exact when cut.
            now = by_value.take((value / rest).astype(np.int64)).astype(np.int64)
            np.copyto(now, first, where=known)
            np.copyto(now, second, where=after_two)
            ids[:live] = now
        else:
            if place % 64 == 0:
                lanes.make_room(64)
            now = ids[:live].astype(np.int64)
            after_two = second == now
            known = after_two | (first == now)
        start, size = starts.take(now), counts.take(now)
        start *= rest
        start += ab
        size *= rest
        np.copyto(start, a, where=known)
        np.copyto(size, b, where=known)
        np.copyto(start, 0, where=after_two)
        np.copyto(size, a, where=after_two)
        lanes.narrow(part, start, size)
        predictions.learn(now)


def _lengths(n: int) -> np.ndarray:
    return np.minimum(BLOCK, n - np.arange(0, n, BLOCK))


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """(frequencies, blocks, checksums of the blocks) of ids below 2 ** 16."""
    if not len(ids):
        return b"", [], []
    counts, lengths = frequencies(ids), _lengths(len(ids))
    table = np.zeros((len(lengths), min(BLOCK, len(ids))), np.uint16)
    table.ravel()[:len(ids)] = ids
    lanes = Lanes(len(lengths))
    _walk(lanes, counts, lengths, np.ascontiguousarray(table.T))
    blocks = lanes.finish()
    return zlib.compress(counts.astype("<u4").tobytes(), 1), blocks, [*map(zlib.crc32, blocks)]


def decode_ids(counts: bytes, blocks: list[bytes], sums: list[int], n: int) -> np.ndarray:
    """The ``n`` ids of a group; ValueError if a block's checksum is wrong."""
    if not n:
        return np.zeros(0, np.uint16)
    for number, (block, known) in enumerate(zip(blocks, sums)):
        if zlib.crc32(block) != known:
            raise ValueError(f"block {number} is damaged")
    lengths = _lengths(n)
    words = np.zeros((len(blocks), max(map(len, blocks)) // 2 + 4), np.uint16)
    for row, block in zip(words, blocks):
        row[:len(block) // 2] = np.frombuffer(block, "<u2")
    places = np.zeros((min(BLOCK, n), len(lengths)), np.uint16)
    _walk(Lanes(len(blocks), words), np.frombuffer(zlib.decompress(counts), "<u4"), lengths, places)
    table = np.ascontiguousarray(places.T)
    return table.ravel()[:n]


class WordEncoder:
    """Ids of whole texts from a tokenizers file, which is asked for each distinct word once.

    The file has to ignore case, to mark the last token of a word by ``</w>``, and to keep tokens
    from spanning white space or a letter and a sign.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.mark, = self.library.encode(MARK, add_special_tokens=False).ids
        self.last = np.zeros(VOCABULARY, bool)
        self.last[[i for token, i in self.library.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _unknown(self, words: set[str]) -> list[str]:
        """The words to learn.  Those that were known before the last clearing are known again."""
        found = []
        for word in words.difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                found.append(word)
        return found

    def _ask(self, words: list[str], lettered: bool) -> None:
        """Learn words from the library, many in a text: ``lettered`` ones end where a token says so,
        others at a mark between them or, if the mark occurs in a word, one by one."""
        if not words:
            return
        if not lettered and any(MARK in word for word in words):
            found = self.library.encode_batch_fast(words, add_special_tokens=False)
            self.known.update(zip(words, (array("H", f.ids).tobytes() for f in found)))
            return
        if lettered:
            texts = [" ".join(words[at:at + ASKED]) for at in range(0, len(words), ASKED)]
        else:
            texts = [f" {MARK} ".join(words)]
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint16) for f in found])
        if lettered:
            ends = begins = (np.flatnonzero(self.last[ids]) + 1).tolist()
        else:
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)).tolist()
            begins = [e + 1 for e in ends]
        data = ids.tobytes()
        self.known.update(zip(words, [data[2 * a:2 * b] for a, b in zip([0, *begins], ends)]))

    def _pieces(self, texts: pa.Array, lettered: bool) -> tuple[list[bytes], np.ndarray]:
        """The ids of the different texts, and which of these each text has."""
        coded = texts.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._ask(self._unknown(set(different)), lettered)
        return [*map(self.known.__getitem__, different)], coded.indices.to_numpy()

    def __call__(self, text: str | None) -> np.ndarray:
        return next(self.documents(pa.array([text], pa.string())))

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, and an end id."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOGETHER, "right")))
            yield from self._encode(texts[at:to])
            at = to

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED // 2:
            self.older, self.known = self.known, {"": b""}
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, LETTERED)
        letters, first = self._pieces(pc.utf8_lower(pc.struct_field(parts, 0).fill_null("")), True)
        others, second = self._pieces(pc.coalesce(pc.struct_field(parts, 1), words.dictionary), False)
        pieces = letters + others
        sizes = np.array([*map(len, pieces)], np.int32) // 2
        both = np.stack([first, second + len(letters)], axis=1).ravel()
        ids = _strung(np.frombuffer(b"".join(pieces), np.uint16), np.cumsum(sizes) - sizes, sizes, both)
        sizes = sizes[both].reshape(-1, 2).sum(axis=1)
        starts, which, at = np.cumsum(sizes) - sizes, words.indices.to_numpy(), 0
        for n in pc.list_value_length(split).to_pylist():
            yield np.append(_strung(ids, starts, sizes, which[at:at + n]), _END)
            at += n


def _strung(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """One after another, those pieces of ``ids`` that ``which`` numbers."""
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    return ids[np.repeat(starts[which] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_ids(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Write every document's ids and an end id to new files at ``path``, by ascending doc_id.

    A null text has the end id only.  Null doc_ids come first; rows that repeat a doc_id lie
    next to each other.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(tokenizer.value), 0
        doc_ids, found, size = [], [], 0

        def group() -> pa.RecordBatch:
            counts, blocks, sums = encode_ids(np.concatenate(found))
            row = [TaskContext.get().partitionId(), number, doc_ids, [*map(len, found)], counts, blocks, sums]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], [f.split()[0] for f in FILE.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.documents(batch.column(1))):
                doc_ids.append(doc_id)
                found.append(ids)
                size += len(found[-1])
                if size >= GROUP:
                    yield group()
                    doc_ids, found, size, number = [], [], 0, number + 1
        if found:
            yield group()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(groups, FILE).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document in the files."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = decode_ids(row["counts"], row["blocks"], row["checksums"], int(ends[-1])).astype(np.int32)
                for at in range(0, len(ends), 1000):
                    some = ends[at:at + 1000]
                    first = int(ends[at] - row["lengths"][at])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(row["doc_ids"][at:at + 1000], pa.int64()),
                        "start": pa.array(row["begin"] + np.append(first, some[:-1]), pa.int64()),
                        "ids": pa.ListArray.from_arrays(pa.array(np.append(0, some - first), pa.int32()), pa.array(ids[first:some[-1]]))})

    files = spark.read.schema(FILE).parquet(path)
    sizes = files.select("part", "number", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each file
    parts = parts.select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("_part_begin"))
    begins = sizes.join(parts, "part").select("part", "number", (F.col("_part_begin") + F.coalesce(
        F.sum("n").over(before(Window.partitionBy("part").orderBy("number"))), F.lit(0))).alias("begin"))
    return files.join(F.broadcast(begins), ["part", "number"]).mapInArrow(documents, "doc_id long, start long, ids array<int>")


def digests(read: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit ints."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch.column(2)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "start": batch.column(1), "n_tokens": pa.array([*map(len, ids)], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())})

    return read.select("doc_id", "start", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
