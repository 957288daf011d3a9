import base64
import hashlib
import os
import random

import pytest
import tiktoken

from meterlake.llm import bpe
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("whole", pat_str=bpe.SPLIT, mergeable_ranks=merges, special_tokens={})


def scraps(rng, n):
    return "".join(rng.choice(["a", "bc", " ", "  ", "\n", "'ll", "'s", "'", "12", "é", "漢", "!", "'r", "e", "́"]) for _ in range(n))


def test_stitched_pieces_are_those_of_the_whole_text(ranks):
    code, rng = bpe.Codec(ranks), random.Random(1)
    for _ in range(4000):
        text, size, overlap = scraps(rng, rng.randrange(60)), rng.choice([8, 12, 20]), rng.choice([1, 3, 6])
        cut = bpe.chunks(text, size, overlap)
        parts = [(c, code.pieces(c, i + 1 == len(cut))) for i, c in enumerate(cut)]
        assert bpe.stitch(code, parts, size, overlap) == code.split.findall(text)


def test_a_long_word_is_split_a_few_times_at_most(ranks):
    class Counting(bpe.Codec):
        split_characters = 0

        def pieces(self, text, complete):
            self.split_characters += len(text)
            return super().pieces(text, complete)

    code = Counting(ranks)
    text = "so " + "a" * 300_000 + " it goes on " * 2_000 + "é" * 50_000
    cut = bpe.chunks(text, 1_000, 50)
    parts = [(c, code.pieces(c, i + 1 == len(cut))) for i, c in enumerate(cut)]
    code.split_characters = 0
    assert bpe.stitch(code, parts, 1_000, 50) == code.split.findall(text)
    assert code.split_characters < 5 * len(text)


def test_round_trip_equals_the_library(spark, ranks, library):
    rng = random.Random(2)
    texts = [scraps(rng, rng.randrange(400)) for _ in range(150)] + [None, "", "<|endoftext|>", "a" * 5000, " " * 3000, "x y" * 900]
    ids = [*range(len(texts) - 2), None, 0]
    encoded = bpe.encode_documents(documents(spark, texts, ids=ids), ranks, chunk=100, overlap=10)
    rows = bpe.decode_documents(encoded, ranks).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ids, bytes(r.data)) for r in rows) == sorted(
        (i is None, i or 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in zip(ids, texts))


def test_digests(spark, ranks, library):
    row = bpe.digests(bpe.decode_documents(bpe.encode_documents(documents(spark, ["Hello, world"]), ranks), ranks)).first()
    ids = library.encode_ordinary("Hello, world")
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(b"Hello, world").hexdigest()
    assert bpe.encode_documents(documents(spark, []), ranks).collect() == []
