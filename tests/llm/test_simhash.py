import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterlake.llm import simhash
from meterlake.llm.components import connected_components
from tests.llm.rows import documents


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    found = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in found]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
def test_trees_connect_exactly_the_close_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    prints = set()
    for _ in range(150):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(7))}) for _ in range(4)}
    prints = sorted(prints)
    ids = rng.sample(range(10_000), len(prints))
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in zip(ids, prints)]
    links = simhash.close_links(spark.createDataFrame(rows, "id long, fingerprint long"), max_bits).collect()
    close = [(a, b) for a, p in zip(ids, prints) for b, q in zip(ids, prints) if a < b and (p ^ q).bit_count() <= max_bits]
    assert plain_components(ids, [(r.a, r.b) for r in links]) == plain_components(ids, close)


def test_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(30)]
    texts = base + [b + "\x0b LAST" for b in base] + [None, "", " \n", "One", "one", "É é", "ab " * 40_000]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts), 4, 4).collect()}
    prints = [plain_fingerprint(t, 4) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in rows.items()} == plain_components(range(len(texts)), pairs)
    odd = simhash.near_duplicates(documents(spark, ["a b", "a b", "c"], ids=[None, 4, None]), 4, 4).collect()
    assert sorted(str(r.component_id) for r in odd) == ["4", "4", "None"]
    assert simhash.near_duplicates(documents(spark, []), 4, 4).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(9)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9), (3, None)]
    pairs += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    known = [p for p in pairs if None not in p]
    want = plain_components({n for p in known for n in p}, known)
    assert got == {n: c for n, c in want.items() if n != c}
