"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes of a text.

Where tokens of both end at the same byte, a text falls apart into groups.  Both tokenizers always
end a token before a single space between two other characters, so what lies between such spaces
is aligned by itself, and frequent words only once.

A very long text is cut into byte ranges that tasks align separately.  A range yields a fragment:
an open prefix up to its first such space, the closed groups behind it, and an open suffix from
its last one on.  Neighbouring fragments compose: the suffix of one and the prefix of the next
close together.  Composition is associative, so fragments are combined in a tree of tasks.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A space at which both tokenizers always begin a new token.
CUT = re.compile(r"(?<=\S) (?=\S)")
# Bytes in a range of a long text, and fragments that one task composes.
RANGE, FAN = 1 << 18, 16
# Bytes of text whose links are counted together before they are shuffled.
BLOCK = 8_000_000
# Characters of words that a task remembers, and texts in a batch that it returns.
REMEMBERED, ROWS = 4_000_000, 500
BODY = "whole boolean, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


@dataclass(frozen=True)
class Aligned:
    """Part of a text between two cuts, or all of it.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of both vocabularies in order.  ``pairs`` are the
    different pairs of linked ids (b << 32 | a), ``times`` how many links each has.  ``whole`` is
    false if the tokens of one vocabulary don't give the text back.
    """

    whole: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


@dataclass(frozen=True)
class Fragment:
    """A range of a text: open prefix, closed groups, open suffix.  Without a cut, all is prefix."""

    head: str
    body: Aligned | None = None
    tail: str = ""


def byte_tokens(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of each token in a byte-level vocabulary, which writes every byte as a visible character."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    characters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {i: bytes(characters[c] for c in token) for token, i in vocabulary.items() if all(c in characters for c in token)}


@dataclass(frozen=True)
class Tokens:
    """By id: the bytes of each token, how many they are, and the id as text."""

    bytes: list[bytes]
    sizes: list[int]
    names: list[str]

    @classmethod
    def of(cls, tokens: list[bytes]) -> Tokens:
        return cls(tokens, [*map(len, tokens)], [*map(str, range(len(tokens)))])


def match(a: list[int], b: list[int], a_tokens: Tokens, b_tokens: Tokens) -> tuple[list[str], list[int]]:
    """Groups and links of two token sequences that cover the same bytes."""
    groups, links, i, j = [], [], 0, 0
    while i < len(a):
        a_id, b_id = a[i], b[j]
        a_names, b_names = a_tokens.names[a_id], b_tokens.names[b_id]
        ahead = a_tokens.sizes[a_id] - b_tokens.sizes[b_id]
        links.append(b_id << 32 | a_id)
        while ahead:
            if ahead < 0:
                i += 1
                a_id = a[i]
                ahead += a_tokens.sizes[a_id]
                a_names += "," + a_tokens.names[a_id]
            else:
                j += 1
                b_id = b[j]
                ahead -= b_tokens.sizes[b_id]
                b_names += "," + b_tokens.names[b_id]
            links.append(b_id << 32 | a_id)
        groups.append(a_names + "|" + b_names)
        i, j = i + 1, j + 1
    return groups, links


def tally(pairs: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each different pair once, with how often it occurs."""
    if times is None:
        return np.unique(pairs, return_counts=True)
    found, at = np.unique(pairs, return_inverse=True)
    return found, np.bincount(at, times, len(found)).astype(np.int64)


class Aligner:
    """Aligns texts by a byte-level BPE vocabulary (a) and a sentence-piece one (b)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        tokens = byte_tokens(self.a.get_vocab(with_added_tokens=False))
        self.a_tokens = Tokens.of([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.b_tokens = Tokens.of([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                  for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.numbers: list[tuple[bool, int, int, int]] = []
        self.groups: list[str] = []
        self.links: list[bytes] = []

    def learn(self, words: set[str]) -> None:
        """Align words that were not seen yet.  Each stands behind a space, which both tokenizers add."""
        if self.size > REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self.known]
        a_bytes, b_bytes = self.a_tokens.bytes.__getitem__, self.b_tokens.bytes.__getitem__
        for word, a, b in zip(new, self.a.encode_batch([" " + w for w in new], add_special_tokens=False), self.b.encode(new, num_threads=1)):
            a, text = a.ids, b" " + word.encode()
            whole = b"".join(map(a_bytes, a)) == text == b"".join(map(b_bytes, b))
            groups, links = match(a, b, self.a_tokens, self.b_tokens) if whole else ([], [])
            self.known[word] = len(self.groups)
            self.numbers.append((whole, len(a), len(b), len(groups)))
            self.groups.append(";".join(groups))
            self.links.append(array("q", links).tobytes())
            self.size += len(word)

    def align(self, texts: list[str]) -> list[Aligned]:
        """The alignment of texts that begin with a space and end where a token must."""
        split = [CUT.split(text[1:]) if text else [] for text in texts]
        self.learn({word for words in split for word in words})
        return [self._composed([self.known[word] for word in words]) for words in split]

    def _composed(self, words: list[int]) -> Aligned:
        if not words:
            return Aligned()
        whole, n_a, n_b, n_groups = zip(*map(self.numbers.__getitem__, words))
        if not all(whole):
            return Aligned(whole=False)
        return Aligned(True, sum(n_a), sum(n_b), sum(n_groups), ";".join(map(self.groups.__getitem__, words)),
                       *tally(np.frombuffer(b"".join(map(self.links.__getitem__, words)), np.int64)))

    def fragment(self, text: str) -> Fragment:
        """The fragment of any range of a text."""
        cuts = [m.start() for m in CUT.finditer(text)]
        if not cuts:
            return Fragment(text)
        return Fragment(text[:cuts[0]], self.align([text[cuts[0]:cuts[-1]]])[0], text[cuts[-1]:])

    def compose(self, fragments: list[Fragment]) -> Fragment:
        """The fragment of neighbouring ranges together."""
        head, bodies, pending = None, [], []
        for f in fragments:
            pending.append(f.head)
            if f.body is not None:
                if head is None:
                    head = "".join(pending)
                else:
                    bodies += self.align(["".join(pending)])
                bodies.append(f.body)
                pending = [f.tail]
        if head is None:
            return Fragment("".join(pending))
        return Fragment(head, joined(bodies), "".join(pending))

    def close(self, whole: Fragment) -> Aligned:
        """The alignment of a text from the fragment of all of it."""
        head, tail = self.align([whole.head, whole.tail])
        return joined([head, whole.body or Aligned(), tail])


def joined(parts: list[Aligned]) -> Aligned:
    """The alignment of neighbouring parts together."""
    if not all(p.whole for p in parts):
        return Aligned(whole=False)
    pairs, times = (np.concatenate([getattr(p, name) for p in parts]) for name in ("pairs", "times"))
    return Aligned(True, *(sum(getattr(p, name) for p in parts) for name in ("n_a", "n_b", "n_groups")),
                   ";".join(p.groups for p in parts if p.groups), *tally(pairs, times))


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def ranges(text: str, size: int) -> list[str]:
    """``text`` in ranges of ``size`` bytes, or up to three more to end with a whole character."""
    data = text.encode()
    edges = [*range(0, len(data), size), len(data)]
    for i, edge in enumerate(edges[1:-1], 1):
        while edge < len(data) and data[edge] & 0xC0 == 0x80:
            edge += 1
        edges[i] = edge
    return [data[a:b].decode() for a, b in zip(edges, edges[1:])]


def _columns(found: list[Aligned]) -> dict[str, pa.Array]:
    def arrays(name: str) -> pa.Array:
        values = [getattr(f, name) for f in found]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                                        pa.array(np.concatenate([np.zeros(0, np.int64), *values])))

    return {name: pa.array([getattr(f, name) for f in found]) for name in ("whole", "n_a", "n_b", "n_groups")} | {
        "groups": pa.array([f.groups for f in found], pa.string()), "pairs": arrays("pairs"), "times": arrays("times")}


def _aligned(row: dict) -> Aligned:
    return Aligned(row["whole"], row["n_a"], row["n_b"], row["n_groups"], row["groups"],
                   np.array(row["pairs"], np.int64), np.array(row["times"], np.int64))


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes, size: int = RANGE, fan: int = FAN) -> DataFrame:
    """The alignment of every whole text: doc_id and the fields of :class:`Aligned`.

    The texts are encoded without special tokens; their strings are ordinary text.  Null and empty
    texts, and those that the tokens of one vocabulary don't give back, have no tokens: ``whole``
    is false, numbers are zero, ``groups`` is empty.  Each input row gives one row, repeated rows
    too.
    """
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short, long = rows.where(F.octet_length("text") <= size), rows.where(F.octet_length("text") > size)

    def align_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = aligner(*files.value)
        for batch in _small(batches):
            found = make.align([" " + t if t else "" for t in batch.column(1).to_pylist()])
            found = [a if a.n_a else Aligned(whole=False) for a in found]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **_columns(found)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, 1):
            row, doc, text = (c[0].as_py() for c in batch.columns)
            parts = ranges(" " + text, size)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array([row] * len(parts), pa.int64()), "doc_id": pa.array([doc] * len(parts), pa.int64()),
                "part": pa.array(range(len(parts)), pa.int64()), "text": pa.array(parts, pa.string())})

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = aligner(*files.value)
        for batch in _small(batches, 8):
            yield _record(batch.columns[:3], [make.fragment(t) for t in batch.column(3).to_pylist()])

    def compose(batches: Iterator[pa.RecordBatch], close: bool) -> Iterator[pa.RecordBatch]:
        make = aligner(*files.value)
        for batch in _small(batches, 1):
            parts = [Fragment(p["head"], _aligned(p) if p["closed"] else None, p["tail"]) for p in batch.column(3)[0].as_py()]
            whole = make.compose(parts)
            if close:
                found = make.close(whole)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(1), **_columns([found])})
            else:
                yield _record(batch.columns[:3], [whole])

    keys, parts = "row long, doc_id long, part long", "closed boolean, head string, tail string, " + BODY
    longest = long.agg(F.max(F.octet_length("text"))).first()[0]
    done = short.mapInArrow(align_short, f"doc_id long, {BODY}")
    if longest is None:
        return done
    tree = (long.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(cut, keys + ", text string")
            .repartition("row", "part").mapInArrow(fragments, f"{keys}, {parts}"))
    rounds = math.ceil(math.log(longest / size + 1, fan)) or 1
    for turn in range(rounds, 0, -1):
        group = tree.groupBy("row", "doc_id", F.floor(F.col("part") / fan).alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("part", *tree.columns[3:]))).alias("parts"))
        tree = group.mapInArrow(partial(compose, close=turn == 1), f"doc_id long, {BODY}" if turn == 1 else f"{keys}, {parts}")
    return done.unionAll(tree)


def _record(keys: list[pa.Array], found: list[Fragment]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        **dict(zip(("row", "doc_id", "part"), keys)), "closed": pa.array([f.body is not None for f in found]),
        "head": pa.array([f.head for f in found], pa.string()), "tail": pa.array([f.tail for f in found], pa.string()),
        **_columns([f.body or Aligned() for f in found])})


def _small(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def weigh_links(aligned: DataFrame, blocks: int) -> DataFrame:
    """Replace pairs and times by how usual the links of each row are in all rows together.

    The count of a pair of ids is the number of links between them anywhere.  Adds n_links,
    n_best (links whose count is the highest that their id of b has; ties count) and count_sum
    (over links).  Other columns stay; ``aligned`` needs doc_id.  Rows are dealt into ``blocks``,
    which count their pairs before they ask for those of all rows.
    """
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times")]
    dealt = aligned.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("_block"), *(f.name for f in kept),
                           "pairs", "times").repartitionById(blocks, "_block")

    def flat(table: pa.Table, name: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table.column(name).chunks)])

    def count(table: pa.Table) -> pa.Table:
        pairs, times = tally(flat(table, "pairs"), flat(table, "times"))
        return pa.table({"_block": pa.array(np.full(len(pairs), table.column("_block")[0].as_py()), pa.int32()), "pair": pairs, "n": times})

    def weigh(table: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pairs, times = flat(table, "pairs"), flat(table, "times")
        at = np.searchsorted(counts.column("pair").to_numpy(), pairs)
        lengths = np.concatenate([c.value_lengths().to_numpy() for c in table.column("pairs").chunks])
        row = np.repeat(np.arange(table.num_rows), lengths)

        def per_row(values: np.ndarray) -> pa.Array:
            total = np.append(0, np.cumsum(values))
            ends = np.cumsum(lengths)
            return pa.array(total[ends] - total[ends - lengths], pa.int64())

        best, all_counts = (counts.column(c).to_numpy() for c in ("best", "count"))
        if not len(row):
            best, all_counts, at = np.zeros(1, bool), np.zeros(1, np.int64), row
        return pa.table({**{f.name: table.column(f.name) for f in kept}, "n_links": per_row(times),
                         "n_best": per_row(times * best[at]), "count_sum": per_row(times * all_counts[at])})

    counted = dealt.groupBy("_block").applyInArrow(count, "_block int, pair long, n long")
    counts = counted.groupBy("pair").agg(F.sum("n").alias("count"))
    tops = counts.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("count").alias("top"))
    ranked = counts.join(tops, F.shiftright("pair", 32) == F.col("b")).select(
        F.col("pair").alias("_pair"), "count", (F.col("count") == F.col("top")).alias("best"))
    answers = counted.join(ranked, F.col("pair") == F.col("_pair")).select("_block", "pair", "count", "best")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return dealt.groupBy("_block").cogroup(answers.repartitionById(blocks, "_block").groupBy("_block")).applyInArrow(
        weigh, kinds + ", n_links long, n_best long, count_sum long")


def block_count(docs: DataFrame, block_bytes: int = BLOCK) -> int:
    """Blocks for :func:`weigh_links`, in proportion to the text alone: each block asks for all of
    its pairs, so that more blocks for the same text would only repeat common pairs."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(size / block_bytes))
