import hashlib
import random
from collections import defaultdict

import pytest

from meterlake.llm import exact
from tests.llm.rows import documents


def expected(texts, ids):
    groups = defaultdict(list)
    for i, t in zip(ids, texts):
        groups[(t or "").encode().lower()].append(i)
    out = []
    for text, members in groups.items():
        keep = max((m for m in members if m is not None), default=None)
        out += [(m, keep, len(members), m == keep, hashlib.sha256(text).hexdigest()) for m in members]
    return sorted(out, key=repr)


@pytest.mark.parametrize("budget", [1 << 26, 50])
def test_groups(spark, monkeypatch, budget):
    monkeypatch.setattr(exact, "TRIE_BYTES", budget)
    rng = random.Random(3)
    texts = ["".join(rng.choice("abAÉé ") for _ in range(rng.randrange(6))) for _ in range(900)]
    texts += [None, "", "x" * 300_000, "X" * 300_000, "x" * 300_001, "İ", "i̇"] + ["copy"] * 500
    ids = rng.sample(range(-5000, 5000), len(texts))
    ids[5] = ids[700] = None
    got = exact.exact_duplicates(documents(spark, texts, ids=ids)).collect()
    assert sorted(map(tuple, got), key=repr) == expected(texts, ids)


def test_trie_tells_prefixes_apart():
    trie = exact.Trie()
    for i, data in enumerate([b"abc", b"ab", b"abd", b"", b"abc", b"b", b"abcdef"]):
        trie.add(data, data, i, 1)
    assert {d: (n.owner, n.rows) for n, d in trie.terminals} == {
        b"abc": (4, 2), b"ab": (1, 1), b"abd": (2, 1), b"": (3, 1), b"b": (5, 1), b"abcdef": (6, 1)}


def test_empty_table_and_repeated_rows(spark):
    assert exact.exact_duplicates(documents(spark, [])).collect() == []
    rows = exact.exact_duplicates(documents(spark, ["a", "a"], ids=[1, 1])).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in rows] == [(1, 2, True)] * 2
