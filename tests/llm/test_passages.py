import random
from collections import Counter

import numpy as np
import pytest

from meterlake.llm import passages
from tests.llm.rows import documents


def plainly_removed(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if d else 0
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), runs))
    return out


def test_longest_matches():
    rng = random.Random(1)
    for _ in range(300):
        texts = [bytes(rng.choices([0, 1, 97, 255], k=rng.randrange(1, 30))) for _ in range(rng.randrange(1, 8))]
        texts += rng.choices(texts, k=2)
        want = []
        for a, s in enumerate(texts):
            for i in range(len(s)):
                best = 0
                for b, t in enumerate(texts):
                    for j in range(len(t)):
                        n = 0
                        while (a, i) != (b, j) and i + n < len(s) and j + n < len(t) and s[i + n] == t[j + n]:
                            n += 1
                        best = max(best, n)
                want.append(best)
        got = passages.longest_matches(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]))
        assert got.tolist() == want


@pytest.mark.parametrize("length, named", [(40, 800_000), (64, 800_000), (40, 200)])
def test_exactly_the_repeated_bytes_go(spark, monkeypatch, length, named):
    monkeypatch.setattr(passages, "STRETCH", 700)
    monkeypatch.setattr(passages, "INDEXED", 3000)
    monkeypatch.setattr(passages, "NAMED", named)
    rng = random.Random(length)
    fresh = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    common = [fresh(n) for n in (length - 6, length - 1, length, 90, 300, 900)]
    texts = [fresh(rng.randrange(200)) + rng.choice(common) + fresh(rng.randrange(90)) + rng.choice(common) for _ in range(120)]
    texts += [None, "", "x" * 500, "ab" * 300, texts[0], texts[1] + "!", fresh(5000)]
    ids = [*range(len(texts))]
    rows = {r.doc_id: r for r in passages.remove_repeats(documents(spark, texts, ids=ids), length).collect()}
    want = plainly_removed(texts, length)
    assert [(bytes(rows[i].data), rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) for i in ids] == want


def test_empty_and_repeated_rows(spark):
    assert passages.remove_repeats(documents(spark, [])).collect() == []
    text = "".join(map(str, range(300)))
    rows = passages.remove_repeats(documents(spark, [text, text, "z" * 399], ids=[1, 1, None])).collect()
    assert sorted((r.n_removed, r.n_spans) for r in rows) == [(0, 0), (len(text), 1), (len(text), 1)]
