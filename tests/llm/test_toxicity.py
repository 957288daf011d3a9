import random

import numpy as np

from meterlake.llm import toxicity
from tests.llm.rows import documents

WORDS = "the sun rose over a quiet harbour while small boats left for open water".split()


def corpus(n, seed):
    """Made-up texts; the toxic third of them holds one of two insults."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(rng.randrange(5, 120))]
        toxic = int(i % 3 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Idiot!", "scum,"])
        texts.append(" ".join(words))
        labels.append(toxic)
    return texts, labels


def test_held_out_accuracy_and_odd_rows(spark):
    texts, toxic = corpus(1500, 1)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*enumerate(toxic[:1000]), (None, 1), (5, None), (1001, 7)], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels)
    assert 0 < np.count_nonzero(weights) < 500
    scores = {r.doc_id: r.score for r in toxicity.score(docs, weights).collect()}
    wrong = sum((scores[i] >= toxicity.REJECT_FROM) != toxic[i] for i in range(1000, 1500))
    assert len(scores) == 1500 and wrong <= 5
    odd = documents(spark, [None, "", "scum " * 50_000, "water"], ids=[1, 2, None, 4])
    found = {r.doc_id: r.score for r in toxicity.score(odd, weights).collect()}
    assert found[1] == found[2] < toxicity.REJECT_FROM < found[None]
    clean = toxicity.clean_documents(odd, weights)
    assert clean.schema == odd.schema and {r.doc_id for r in clean.collect()} == {1, 2, 4}


def test_without_labels_nothing_is_rejected(spark):
    docs = documents(spark, ["a", "b"])
    weights = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not weights.any()
    assert [r.score for r in toxicity.score(docs, weights).collect()] == [0.5, 0.5]
    assert toxicity.score(documents(spark, []), weights).collect() == []
