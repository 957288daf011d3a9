"""Byte-level BPE: texts to token ids and back, by overlapping chunks.

A text is cut into overlapping chunks, which tasks split into pre-tokens independently.  A
chunk may begin inside a pre-token, so its first pieces can be wrong; but what the split
pattern matches depends only on the text that follows, so from the first boundary that two
neighbouring chunks share, they agree.  Stitching changes over from one chunk to the next
there.  Every piece is then encoded by itself.  Texts of one chunk need no stitching and never
leave the task that read them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is split into pre-tokens; the vocabulary was made with this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters in a chunk, and how many of them the next chunk repeats.
CHUNK, OVERLAP = 32_768, 512
# A match may depend on this many characters after its end.
AHEAD = 2
# Pieces whose ids a task remembers, and rows in a batch that it returns.
REMEMBERED, ROWS = 400_000, 500


class Codec:
    """Encodes and decodes pieces by the ranks of a tiktoken file."""

    def __init__(self, ranks_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        # Texts are split before, so this pattern takes whatever it is given as one piece.
        self.bpe = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, list[int]] = {}

    def encode(self, pieces: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self.bpe.encode_ordinary(piece)
        return list(map(self.known.__getitem__, pieces))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def pieces(self, text: str, complete: bool) -> list[str]:
        """The pre-tokens from the start of ``text``; unless the text is complete, without
        those at its end that more text could change."""
        found = self.split.findall(text)
        end = len(text)
        while found and not complete and end > len(text) - AHEAD:
            end -= len(found.pop())
        return found


@lru_cache(maxsize=1)
def codec(ranks_file: bytes) -> Codec:
    return Codec(ranks_file)


def chunks(text: str, size: int, overlap: int) -> list[str]:
    """Pieces of ``text``, each ``size`` long and repeating in front ``overlap`` characters
    of the one before."""
    step = size - overlap
    return [text[at:at + size] for at in range(0, max(1, len(text) - overlap), step)]


def stitch(code: Codec, parts: list[tuple[str, list[str]]], size: int, overlap: int) -> list[str]:
    """The pre-tokens of a text from its chunks, each with the pre-tokens found in it alone.

    The time taken grows with the length of the text, however long its pre-tokens are.
    """
    done: list[str] = []
    text, pieces, begin = *parts[0], 0
    # Text from ``begin`` on that has yet to be split: what was left open, then what followed it.
    waiting: list[str] = []
    for number, (more, theirs) in enumerate(parts[1:], 1):
        complete, start = number + 1 == len(parts), number * (size - overlap)
        if not waiting:
            ours = begin + np.cumsum([0, *map(len, pieces)])
            other = start + np.cumsum([0, *map(len, theirs)])
            shared = np.intersect1d(ours, other)
            if len(shared):
                done += pieces[:int(np.searchsorted(ours, shared[0]))]
                pieces, begin = theirs[int(np.searchsorted(other, shared[0])):], int(shared[0])
                text = more[begin - start:]
                continue
            # A pre-token longer than the overlap: split the two chunks' text together.
            done += pieces
            waiting, begin = [text[int(ours[-1]) - begin:]], int(ours[-1])
        waiting.append(more[overlap:])
        # Open text is split again only once it has doubled, so each character is split a few times at most.
        if complete or start + len(more) - begin >= 2 * len(waiting[0]):
            text, waiting = "".join(waiting), []
            pieces = code.pieces(text, complete)
    return done + pieces


def encode_documents(docs: DataFrame, ranks_file: bytes, chunk: int = CHUNK, overlap: int = OVERLAP,
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and ids (array of int) of every whole text, special tokens being ordinary text.

    A null or empty text has no ids.  Each input row gives one row, repeated rows too, in no
    certain order.  ``carried`` names columns of whole numbers to return between the two.
    """
    keys = ["doc_id", *carried]
    kinds = ", ".join(f"{key} long" for key in keys)
    ranks = docs.sparkSession.sparkContext.broadcast(ranks_file)
    rows = docs.select(*(F.col(key).cast("long") for key in keys), F.coalesce("text", F.lit("")).alias("text"))
    short, long = rows.where(F.length("text") <= chunk), rows.where(F.length("text") > chunk)

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codec(ranks.value)
        for batch in _small(batches):
            ids = [_flat(code.encode(code.pieces(t.as_py(), True))) for t in batch.column(len(keys))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], [*keys, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            for row, text, *values in zip(*(c.to_pylist() for c in batch.columns)):
                found = chunks(text, chunk, overlap)
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row] * len(found), pa.int64()),
                    **{key: pa.array([value] * len(found), pa.int64()) for key, value in zip(keys, values)},
                    "part": pa.array(range(len(found)), pa.int32()), "last": pa.array([i + 1 == len(found) for i in range(len(found))]),
                    "text": pa.array(found, pa.string())})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codec(ranks.value)
        for batch in _small(batches):
            found = [[*map(len, code.pieces(text, last))] for text, last in zip(*(batch.column(c).to_pylist() for c in ("text", "last")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "lengths"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codec(ranks.value)
        for batch in _small(batches, 8):
            ids = []
            for parts in batch.column(len(keys)).to_pylist():
                split_up = [(p["text"], _by_length(p["text"], p["lengths"])) for p in parts]
                ids.append(_flat(code.encode(stitch(code, split_up, chunk, overlap))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], [*keys, "ids"])

    columns = f"row long, {kinds}, part int, last boolean, text string"
    parts = (long.select(F.monotonically_increasing_id().alias("row"), "text", *keys).mapInArrow(cut, columns)
             .repartition("row", "part").mapInArrow(split, columns + ", lengths array<int>"))
    whole = parts.groupBy("row", *keys).agg(F.sort_array(F.collect_list(F.struct("part", "text", "lengths"))).alias("parts"))
    return (short.mapInArrow(encode_short, f"{kinds}, ids array<int>")
            .unionAll(whole.select(*keys, "parts").mapInArrow(join, f"{kinds}, ids array<int>")))


def decode_documents(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with data, the bytes that the ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = codec(ranks.value)
        for batch in _small(batches):
            data = [code.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")


def digests(decoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the comma-joined ids and of the decoded bytes."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def _small(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int32)


def _by_length(text: str, lengths: list[int]) -> list[str]:
    ends = np.cumsum(lengths).tolist()
    return [text[end - n:end] for end, n in zip(ends, lengths)]
