import numpy as np
import pytest

from meterlake.llm import embeddings
from tests.llm.test_simhash import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int, copies long"


def check(spark, rows):
    """Compare with all pairs of cosines in double precision."""
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, _, _ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)]
    pairs = []
    for size in {len(v) for _, v in good}:
        ids = [i for i, v in good if len(v) == size]
        units = np.array([v / np.linalg.norm(v) for _, v in good if len(v) == size])
        pairs += [(ids[a], ids[b]) for a, b in np.argwhere(units @ units.T >= 0.95) if a != b]
    want = plain_components([r[0] for r in rows], pairs)
    links = dict.fromkeys(want, 0)
    for a, _ in pairs:
        links[a] += 1
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (links[i], c, i == c) for i, c in want.items()}


@pytest.mark.parametrize("leaf", [40, 10_000])
def test_links_twins_clusters_and_odd_vectors(spark, monkeypatch, leaf):
    monkeypatch.setattr(embeddings, "LEAF", leaf)
    monkeypatch.setattr(embeddings, "PART", 60)
    rng = np.random.default_rng(leaf)
    base = rng.standard_normal((700, 24))
    near = base[:60] + 0.04 * rng.standard_normal((60, 24))
    cluster = base[99] + 0.05 * rng.standard_normal((150, 24))
    vectors = [v.tolist() for v in np.concatenate([base, near, near[:9] * 3, cluster])] + [base[5].tolist()] * 20
    vectors += [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    ids = rng.permutation(len(vectors)).tolist()
    check(spark, [(i, v, i % 3, 1) for i, v in zip(ids, vectors)])


def test_recall_sees_lost_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((1000, 24))
    vectors = np.concatenate([base, base[:150] + 0.01, base[999] + 0.01 * rng.standard_normal((400, 24))])
    placed = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "id long, copies long, vector array<double>")
    group = [999, *range(1150, 1550)]
    found = [(i, 400) for i in group]
    assert embeddings._recall(placed, spark.createDataFrame(found, "id long, n long"), 0.95) == 0
    found += [(i, 1) for i in [*range(150), *range(1000, 1150)]]
    assert embeddings._recall(placed, spark.createDataFrame(found, "id long, n long"), 0.95) == 1


def test_empty_table_and_null_ids(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = embeddings.near_duplicates(spark.createDataFrame([(None, [1.0], 1, 1), (4, [1.0], 1, 1)], SCHEMA)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, [
        spark.createDataFrame([(None, 0, None, False)], "vec_id long, n_links long, component_id long, kept boolean").first(),
        spark.createDataFrame([(4, 0, 4, True)], "vec_id long, n_links long, component_id long, kept boolean").first()]))
