import math
import random
from collections import Counter

import pytest

from meterlake.llm import language
from tests.llm.rows import documents


def plain_scores(texts):
    rows = [["<b>", *(t or "").lower().split(), "<e>"] for t in texts]

    def grams(row, n):
        return Counter(zip(*(row[i:] for i in range(n))))

    counts = {n: sum((grams(r, n) for r in rows), Counter()) for n in (1, 2, 3)}
    total = sum(len(r) - 1 for r in rows)
    out = {}
    for i, r in enumerate(rows):
        own, score = {n: grams(r, n) for n in (2, 3)}, 0.0
        for at in range(1, len(r)):
            factor = 1.0
            for n in (3, 2):
                gram = tuple(r[at + 1 - n:at + 1]) if at + 1 >= n else None
                if gram and counts[n][gram] > own[n][gram]:
                    score += math.log(factor * (counts[n][gram] - own[n][gram]) / counts[n - 1][gram[:-1]])
                    break
                factor *= 0.4 if gram else 1
            else:
                score += math.log(factor * counts[1][r[at],] / total)
        out[i] = (len(r) - 2, score, score / (len(r) - 1))
    return out


@pytest.mark.parametrize("size", [2_000, 10_000_000])
def test_scores_equal_a_plain_count(spark, size):
    rng = random.Random(size)
    vocabulary = ["the", "The", "sea", "é", "ship", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(vocabulary, range(65, 0, -1), k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", " \n", "sea " * 30_000, texts[3], texts[3]]
    got = {r.doc_id: (r.n_words, r.log_score, r.mean_log_score) for r in language.backoff_scores(documents(spark, texts), size).collect()}
    want = plain_scores(texts)
    assert got.keys() == want.keys()
    assert all(got[i] == pytest.approx(want[i]) for i in want)


def test_words_found_nowhere_else_score_lowest_in_a_large_vocabulary(spark):
    # Made-up words: 80,000 different ones, each in one document, beside text that recurs.
    texts = [" ".join(f"x{i}y{j}" for j in range(200)) for i in range(400)] + ["the ship went out to sea again"] * 20
    rows = language.backoff_scores(documents(spark, texts)).collect()
    usual = min(r.mean_log_score for r in rows if r.doc_id >= 400)
    assert max(r.mean_log_score for r in rows if r.doc_id < 400) < usual - 5


def test_empty_and_repeated_ids(spark):
    assert language.backoff_scores(documents(spark, [])).collect() == []
    rows = language.backoff_scores(documents(spark, ["a b", "a b", "c"], ids=[1, 1, None])).collect()
    assert {r.doc_id: r.n_words for r in rows} == {1: 4, None: 1}
