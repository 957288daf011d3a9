import math
import random

import pytest

from meterlake.llm import mixing
from tests.llm.rows import documents


def test_every_prefix_stays_within_a_block():
    rng = random.Random(1)
    for _ in range(60):
        shares = [rng.randrange(1, 10 ** rng.randrange(1, 7)) for _ in range(rng.randrange(1, 30))]
        done = [0] * len(shares)
        slots = mixing.schedule(shares, [10**9] * len(shares))
        for slot in range(400):
            source, block, release, deadline, at = next(slots)
            assert at == slot and block == done[source] and release <= slot < deadline
            done[source] += 1
            assert all(abs(n * sum(shares) - (slot + 1) * share) < sum(shares) for n, share in zip(done, shares))


def test_places_equal_a_plain_version(spark):
    sources = ["a"] * 700 + ["b"] * 200 + [None] * 90 + [""] * 10
    rows = mixing.mix_order(documents(spark, ["t"] * 1000, sources), block_rows=4).collect()
    assert len({(r.slot, r.place) for r in rows}) == len(rows) == 1000
    sizes = {s: sources.count(s) for s in set(sources)}
    weight = {s: n ** 0.5 / sum(m ** 0.5 for m in sizes.values()) for s, n in sizes.items()}
    waiting = {(s, b): (math.floor(b / weight[s]), math.ceil((b + 1) / weight[s])) for s, n in sizes.items() for b in range(-(-n // 4))}
    want, slot = {}, 0
    while waiting:
        may_run = [(due, s is not None, s or "", b) for (s, b), (release, due) in waiting.items() if release <= slot]
        if may_run:
            _, named, s, b = min(may_run)
            want[s if named else None, b] = (slot, *waiting.pop((s if named else None, b)))
        slot += 1
    assert {(r.source, r.block): (r.slot, r.release, r.deadline) for r in rows} == want
    assert all(abs(r.target_weight - weight[r.source]) < 1e-12 for r in rows)


def test_thousands_of_sources_and_small_weights(spark):
    names = [f"site {i}" for i in range(5000)]
    docs = documents(spark, ["t"] * 15_000, names + ["large"] * 10_000)
    weights = dict.fromkeys(names, 0.0001) | {"large": 0.5}
    rows = mixing.mix_order(docs, weights, block_rows=1).collect()
    assert len(rows) == 15_000 and all(abs(r.target_weight - 0.0001) < 1e-12 for r in rows if r.source != "large")
    order = [r.source for r in sorted(rows, key=lambda r: r.slot)]
    assert len(set(order[:10_000])) == 5001
    done = 0
    for n, source in enumerate(order[:10_000], 1):
        done += source == "large"
        assert abs(done - n / 2) < 1 + 1e-9  # weights are rounded in the 13th digit


def test_blocks_grow_with_the_table(spark):
    rows = mixing.mix_order(documents(spark, ["t"] * 1000, ["a", "b"] * 500), block_rows=2, blocks=10).collect()
    assert {r.slot for r in rows} == set(range(10)) and {r.place for r in rows} == set(range(100))


def test_given_weights_rule_the_start(spark):
    docs = documents(spark, [str(i) for i in range(600)], ["a", "b", "c"] * 200)
    mixed = [r.source for r in mixing.mix_documents(docs, {"a": 6, "b": 3, "c": 1}).collect()]
    assert len(mixed) == 600
    block = mixing.BLOCK_ROWS
    for n in range(1, 300):
        assert abs(mixed[:n].count("a") - 0.6 * n) < 2 * block
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_order(docs, {"a": 1.0, "b": 1.0})


def test_empty_null_and_repeated_rows(spark):
    assert mixing.mix_order(documents(spark, [])).collect() == []
    odd = documents(spark, [None, "x", "x", "y"], [None, "a", "a", "a"], ids=[None, 1, 1, 2])
    assert mixing.mix_documents(odd).count() == 4
    assert mixing.mix_order(odd).count() == 3
