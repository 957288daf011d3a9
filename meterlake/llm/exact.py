"""Exact deduplication: radix tries own the distinct texts.

Texts are dealt out by length and content hash.  Every task inserts whole byte strings into a
compressed radix trie, whose terminal nodes hold the id that stays and the number of rows, so
texts are equal only if all their bytes are.  Tasks first do this for the rows they read, and
send each distinct text on once: a text that fills a third of the corpus costs the receiving
task one row for each sending task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task's trie is emitted and started afresh beyond this many bytes of text.
TRIE_BYTES = 64 << 20
# Bytes of text in a record batch that a task returns.
BATCH_BYTES = 8 << 20


class Node:
    __slots__ = ("edges", "owner", "rows", "digest")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.owner: int | None = None
        self.rows = 0
        self.digest = b""


def common_prefix(label: bytes, data: bytes, at: int) -> int:
    """How many bytes of ``label`` equal those of ``data`` from ``at`` on."""
    low, high = 0, min(len(label), len(data) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if data[at + low:at + middle] == label[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A Patricia trie over byte strings: each edge carries a run of bytes."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.root, self.size, self.terminals = Node(), 0, []

    def terminal(self, data: bytes) -> Node:
        """The node at which ``data`` ends, made if there is none."""
        node, at = self.root, 0
        while at < len(data):
            edge = node.edges.get(data[at])
            if edge is None:
                leaf = Node()
                node.edges[data[at]] = (data[at:], leaf)
                return leaf
            label, child = edge
            if data.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = common_prefix(label, data, at)
            fork = Node()
            fork.edges[label[shared]] = (label[shared:], child)
            node.edges[data[at]] = (label[:shared], fork)
            node, at = fork, at + shared
        return node

    def add(self, data: bytes, digest: bytes, owner: int | None, rows: int) -> None:
        node = self.terminal(data)
        if not node.rows:
            node.digest = digest
            self.terminals.append((node, data))
            self.size += len(data) + 400
        node.rows += rows
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case and all else unchanged; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct texts of the rows a task reads, with the largest id and the row count."""
    trie = Trie()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = normalised(text.as_py())
            trie.add(data, hashlib.sha256(data).digest(), doc_id, 1)
            if trie.size > TRIE_BYTES:
                yield from _emit(trie, with_text=True)
    yield from _emit(trie, with_text=True)


def _merged_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of the texts of one partition, whose rows come ordered by length and hash.

    Equal texts lie next to each other, so once a new length or hash begins, all that the trie
    holds is complete and may leave memory.
    """
    trie, last = Trie(), None
    for batch in batches:
        owners, counts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for digest, data, owner, rows in zip(batch.column(0).to_pylist(), batch.column(1), owners, counts):
            if trie.size > TRIE_BYTES and digest != last:
                yield from _emit(trie, with_text=False)
            data, last = data.as_py(), digest
            trie.add(data, digest, owner, rows)
    yield from _emit(trie, with_text=False)


def _emit(trie: Trie, with_text: bool) -> Iterator[pa.RecordBatch]:
    """The terminals' contents in bounded batches; the trie is empty afterwards."""
    found, start, size = trie.terminals, 0, 0
    for i, (_, data) in enumerate(found):
        size += len(data) if with_text else 100
        if size >= BATCH_BYTES or i + 1 == len(found):
            part, start, size = found[start:i + 1], i + 1, 0
            columns = {"digest": pa.array([n.digest for n, _ in part], pa.binary())}
            if with_text:
                columns["data"] = pa.array([d for _, d in part], pa.binary())
            columns["owner"] = pa.array([n.owner for n, _ in part], pa.int64())
            columns["rows"] = pa.array([n.rows for n, _ in part], pa.int64())
            if with_text:
                columns["length"] = pa.array([len(d) for _, d in part], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)
    trie.clear()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256(normalised(t.as_py())).digest() for t in batch.column(1)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "digest": pa.array(found, pa.binary())})


def text_owners(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: digest (SHA-256), owner (largest doc_id) and rows."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    texts = rows.mapInArrow(_distinct_texts, "digest binary, data binary, owner long, rows long, length long")
    dealt = texts.repartition("length", "digest").sortWithinPartitions("length", "digest")
    return dealt.select("digest", "data", "owner", "rows").mapInArrow(
        _merged_texts, "digest binary, owner long, rows long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal but for the case of A-Z.

    Returns a row for each input row: doc_id, keep_id (the largest doc_id of the group, which
    stays), group_size, kept and text_sha256 of the normalised text.  A null text counts as
    empty.  A null doc_id never stays while its group has another; in a group of null ids only,
    all rows are kept, as they can't be told apart.  Rows that repeat a doc_id and text count
    singly in group_size and share their decision.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digests, "doc_id long, digest binary")
    owners = text_owners(docs)
    return rows.join(owners, "digest").select(
        "doc_id", F.col("owner").alias("keep_id"), F.col("rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("owner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
