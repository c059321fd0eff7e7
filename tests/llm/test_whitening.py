"""Whitened embeddings equal those of a dense eigensolver and have the identity as covariance."""

import math

import numpy as np
import pytest

from clickscope.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, white string, n int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "clash", 1, "clash") for k, v in vectors], SCHEMA).repartition(3)


def check(rows, vectors: dict, wanted: int = 8):
    """Compare result rows with numpy's eigenvectors; ``vectors`` holds the usable ones by id."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for v in vectors.values()])
    n, size = x.shape
    mean = x.mean(axis=0)
    matrix = (x - mean).T @ (x - mean) / n
    values, directions = np.linalg.eigh(matrix)
    keep = [k for k in range(size)[::-1] if values[k] > 1e-12 * values.sum()][:wanted]
    want = (x - mean) @ directions[:, keep] / np.sqrt(values[keep])
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    place = {i: k for k, i in enumerate(vectors)}
    got = np.full(want.shape, np.nan)
    for r in rows:
        k = place[r["vec_id"]]
        got[k, r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (n, exact[k])
        assert math.isclose(r["explained"], values[keep[r["component"] - 1]] / values.sum(), rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
    assert len(rows) == got.size
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got - want * signs).max() < 1e-6


def test_odd_vectors(spark):
    pick = np.random.default_rng(3)
    good = {k: [float(c) for c in pick.standard_normal(5) * [1, 2, 3, 4, 5]] for k in range(40)}
    good[40] = good[39]
    odd = [(50, None), (51, []), (52, [1.0, None, 2.0, 3.0, 4.0]), (53, [1.0, float("nan"), 2.0, 3.0, 4.0]),
           (54, [float("inf")] * 5), (55, [1.0, 2.0]), (56, [3e38] * 5)]
    check(whitening.whiten(table(spark, [*good.items(), *odd])).collect(), good)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(k, [0.5, 0.25]) for k in range(9)]])
def test_no_variance_gives_no_rows(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).collect() == []


def test_dependent_dimensions_are_left_out(spark):
    good = {k: [float(k), 2.0 * k, float(k % 3)] for k in range(30)}
    rows = whitening.whiten(table(spark, good.items())).collect()
    assert {r["component"] for r in rows} == {1, 2}
    check(rows, good)


@pytest.mark.parametrize("values", [[9, 8, 7, 6, 5, 4, 3, 2, 1, 0.5], [5.0] * 11 + [1.0], list(range(1, 41)), [1e6, 1e6 - 1e-3, 3, 2, 1e-3]])
def test_contours_miss_no_eigenvalue(values):
    values = np.array(values, float)
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix, 20)
    assert np.allclose(found, sorted(values)[::-1][:20], rtol=1e-9, atol=1e-9 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * values.max())


def test_pivots_count_eigenvalues():
    swap = np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 2]])
    assert [whitening.count_above(swap, s) for s in (-2, -0.5, 0, 1.5, 3)] == [3, 2, 2, 1, 0]


def test_job_whitens_the_whole_table(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    check(queries.whitened_embeddings(spark, sf0001).collect(), {r["vec_id"]: r["embedding"] for r in stored})
