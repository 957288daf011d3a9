import hashlib
import os
import random
from collections import Counter

import pytest

from meterlake.llm import alignment
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def make(files):
    return alignment.Aligner(*files)


def scraps(rng, n):
    return "".join(rng.choice(["the", "bc", " ", " ", " ", "  ", "\n", " 'll", "'s", "12", "é", "漢字", "!?", "́", "🙂", "ing",
                               " ", "\x1f", "<s>", "<0x41>", "<|endoftext|>"]) for _ in range(n))


def plain(make, text):
    """Groups and links of a whole text, from the definition."""
    whole = (" " + text).encode()
    a, b = make.a.encode(" " + text, add_special_tokens=False).ids, make.b.encode(text)
    sides = []
    for ids, tokens in ((a, make.a_tokens.bytes), (b, make.b_tokens.bytes)):
        spans, at = [], 0
        for i in ids:
            spans.append((at, at + len(tokens[i]), i))
            at += len(tokens[i])
        if not text or b"".join(tokens[i] for i in ids) != whole:
            return None
        sides.append(spans)
    ends = sorted({end for _, end, _ in sides[0]} & {end for _, end, _ in sides[1]})
    groups = ";".join("|".join(",".join(str(i) for s, e, i in side if first <= s and e <= last) for side in sides)
                      for first, last in zip([0, *ends], ends))
    return len(a), len(b), groups, Counter((i, j) for s, e, i in sides[0] for t, f, j in sides[1] if s < f and t < e)


def test_alignment_of_parts_is_that_of_the_whole_text(make):
    rng = random.Random(4)
    for _ in range(1500):
        text = scraps(rng, rng.randrange(1, 25))
        want = plain(make, text)
        size = rng.choice([4, 7, 20])
        parts = [make.fragment(t) for t in alignment.ranges(" " + text, size)]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 3] = [make.compose(parts[at:at + 3])]
        for found in (make.close(parts[0]), make.align([" " + text])[0]):
            links = {(p & 0xFFFFFFFF, p >> 32): n for p, n in zip(found.pairs.tolist(), found.times.tolist())}
            assert (found.n_a, found.n_b, found.groups, links) == want
            assert found.n_groups == found.groups.count(";") + 1


def test_documents_and_their_links(spark, files, make):
    rng = random.Random(5)
    texts = [scraps(rng, rng.randrange(1, 120)) for _ in range(60)] + [None, "", "lone ▁ mark", " ", "x" * 900, "a b " * 300] * 2
    ids = [*range(len(texts) - 2), None, 0]
    found = alignment.align_documents(documents(spark, texts, ids=ids), *files, size=100, fan=3)
    rows = alignment.weigh_links(found, 3).collect()
    wants = [plain(make, t or "") for t in texts]
    counts = sum((w[3] for w in wants if w), Counter())
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(n, top.get(b, 0))
    expected = []
    for i, w in zip(ids, wants):
        a, b, groups, links = w or (0, 0, "", Counter())
        expected.append((i, a, b, groups, sum(links.values()), sum(n for p, n in links.items() if counts[p] == top[p[1]]),
                         sum(n * counts[p] for p, n in links.items())))
    got = [(r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r.whole for r in rows if not r.n_a} == {False}
    empty = alignment.align_documents(documents(spark, []), *files)
    assert alignment.weigh_links(empty, 2).collect() == []


def test_blocks_follow_the_text_not_the_partitions(spark):
    docs, usual = documents(spark, ["é" * 50, None, "b" * 101]), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert alignment.block_count(docs, 100) == 3
            assert alignment.block_count(docs.where("text is null"), 100) == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_job_returns_digests(spark, make, scratch):
    from meterlake.llm import jobs
    documents(spark, ["Hello, world", None]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.aligned_tokens(spark, scratch).collect()}
    assert rows[0].groups_sha256 == hashlib.sha256(plain(make, "Hello, world")[2].encode()).hexdigest()
    assert rows[1].groups_sha256 == "" and rows[1].n_links == 0
