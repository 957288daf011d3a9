import numpy as np
import pytest

from meterlake.llm import whitening

KINDS = "vec_id long, embedding array<float>, x string, n long"


def embeddings(spark, vectors):
    """A table with two extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], KINDS)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_eigenpairs_equal_those_of_numpy(size):
    rng = np.random.default_rng(size)
    for kind in range(4):
        a = rng.standard_normal((size, size))
        matrix = [a @ a.T, np.diag(np.arange(size) // 2 * 1.0), np.ones((size, size)), np.zeros((size, size))][kind]
        t, q = whitening.tridiagonal(matrix)
        assert np.allclose(q @ t @ q.T, matrix, atol=1e-12 * size * max(1, np.abs(matrix).max()))
        n = min(4, size)
        values = whitening.leading_eigenvalues(t, n)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:n], atol=1e-12 * size * max(1, np.abs(matrix).max()))
        if kind < 3:
            vectors = q @ whitening.eigenvectors(t, values)
            assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-10)
            assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * size * np.abs(matrix).max())


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 8)) * np.arange(1, 9)).astype(np.float32).tolist()
    vectors += vectors[:1] * 50 + [None, [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")], [-0.0] * 8]
    table = embeddings(spark, vectors)
    model = whitening.fit(table)
    rows = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    used = [i for i in range(len(vectors)) if i not in range(350, 354)]
    assert sorted(rows) == used

    x = np.floor(256 * np.array([vectors[i] for i in used], float)).astype(int)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    assert model.n == n and model.identity_error < 1e-10
    values, basis = np.linalg.eigh(np.cov(different.T, bias=True))
    white = (x - sums / n) @ basis[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([rows[i].whitened for i in used])
    assert np.allclose(np.abs(got), np.abs(white), atol=1e-9)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum())
    assert [rows[i].deviation for i in used] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]


def test_few_odd_and_huge_vectors(spark):
    empty = embeddings(spark, [])
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).collect() == []
    assert whitening.fit(embeddings(spark, [None, []])) is None
    one = embeddings(spark, [[1.0, 2.0]] * 3)
    assert [r.whitened for r in whitening.whiten(one, whitening.fit(one)).collect()] == [[]] * 3
    line = embeddings(spark, [[1.0, 1.0], [3.0, 3.0], [2.0], [2e12, 0.0]])
    model = whitening.fit(line)
    rows = whitening.whiten(line, model).orderBy("vec_id").collect()
    assert all(len(r.whitened) == len(model.eigenvalues) for r in rows)
    assert rows[3].deviation is None
