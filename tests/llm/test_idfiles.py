import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import idfiles
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


@pytest.mark.parametrize("n", [0, 1, 4095, 4096, 4097, 20_000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 1 << 16, n), rng.zipf(1.4, n) % 49_408, np.full(n, 7), np.arange(n) % 5):
        ids = ids.astype(np.uint16)
        counts, blocks, sums = idfiles.encode_ids(ids)
        assert np.array_equal(idfiles.decode_ids(counts, blocks, sums, n), ids)


def test_carry_runs_through_full_words():
    lanes = idfiles.Lanes(1)
    lanes.out[0, :4] = [5, 0xFFFF, 0xFFFF, 0x10003]
    lanes.at += 4
    assert np.frombuffer(lanes.finish()[0], "<u2").tolist() == [6, 0, 0, 3, 0, 0, 0, 0]


def test_repetition_is_cheap_and_damage_is_found():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_408, 100), 400).astype(np.uint16)
    counts, blocks, sums = idfiles.encode_ids(ids)
    assert sum(map(len, blocks)) < len(ids) * 2 / 5
    blocks[2] = blocks[2][:50] + bytes([blocks[2][50] ^ 1]) + blocks[2][51:]
    with pytest.raises(ValueError, match="block 2 is damaged"):
        idfiles.decode_ids(counts, blocks, sums, len(ids))


def test_words_in_use_are_asked_for_once(tokenizer, monkeypatch):
    monkeypatch.setattr(idfiles, "REMEMBERED", 40)
    encoder, asked = idfiles.WordEncoder(tokenizer), []
    library = encoder.library

    class Listening:
        def encode_batch_fast(self, texts, **options):
            asked.extend(word for text in texts for word in text.lower().split())
            return library.encode_batch_fast(texts, **options)

    encoder.library = Listening()
    for i in range(100):
        text = f"Sea sea, SEA! word{i} été"
        assert encoder(text).tolist() == library.encode(text, add_special_tokens=False).ids + [2]
    assert asked.count("sea") == asked.count("été") == 1


def test_texts_are_tokenised_together(tokenizer, monkeypatch):
    monkeypatch.setattr(idfiles, "TOGETHER", 4000)
    encoder, calls = idfiles.WordEncoder(tokenizer), []
    library = encoder.library

    class Listening:
        def encode_batch_fast(self, texts, **options):
            calls.append(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.library = Listening()
    texts = [f"Harbour{chr(97 + i % 26)}{chr(97 + i // 26)}, no. {i}\n" for i in range(300)] + [None, "", "sea " * 2000, "", "end"]
    found = [ids.tolist() for ids in encoder.documents(pa.array(texts))]
    assert found == [library.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    assert len(calls) <= 10


def test_word_ids_are_those_of_the_whole_text(tokenizer, monkeypatch):
    monkeypatch.setattr(idfiles, "REMEMBERED", 300)
    encoder, rng = idfiles.WordEncoder(tokenizer), random.Random(7)
    parts = [*" \n.,;:!?'|-", "  ", "Ship", "sea", "s", "É", "ß", "ÿ", "İ", "µ", "ª", "×", "e", "\u0301", "Я", "\u0958", "7", "²", "\u00a0", "Σ"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert encoder(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_files_hold_the_library_ids_in_order(spark, scratch, tokenizer, monkeypatch):
    monkeypatch.setattr(idfiles, "GROUP", 3000)
    rng = random.Random(4)
    parts = ["Ship", "sea", " ", "\n", "\t", " ", "'ll", "ΣΑΣ", "é", "é", "|", "42", "漢字", "!?", "\x85", "a|b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)] + [None, "", "long " * 20_000]
    ids = rng.sample(range(-1000, 1000), len(texts))
    idfiles.write_ids(documents(spark, texts, ids=ids), tokenizer, f"{scratch}/ids")
    rows = {r.doc_id: r for r in idfiles.read_ids(spark, f"{scratch}/ids").collect()}
    library, start = Tokenizer.from_str(tokenizer), 0
    for i, text in sorted(zip(ids, texts)):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (rows[i].start, rows[i].ids) == (start, want)
        start += len(want)


def test_digests_empty_table_and_repeated_rows(spark, scratch, tokenizer):
    idfiles.write_ids(documents(spark, []), tokenizer, f"{scratch}/none")
    assert idfiles.digests(idfiles.read_ids(spark, f"{scratch}/none")).collect() == []
    idfiles.write_ids(documents(spark, ["sea", "sea", None], ids=[1, 1, None]), tokenizer, f"{scratch}/some")
    rows = idfiles.digests(idfiles.read_ids(spark, f"{scratch}/some")).collect()
    end = zlib.crc32(np.array([2], "<u4").tobytes())
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in rows) == [(0, None, 1), (1, 1, 2), (3, 1, 2)]
    assert {r.ids_crc32 for r in rows if r.doc_id is None} == {end}
