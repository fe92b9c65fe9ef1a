"""Whitened vectors against numpy. All vectors are made up for the test."""

import numpy as np

from celltrace.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], 1) for i, v in vectors], "id long, vector array<long>, index int")


def test_whitened_vectors_equal_those_of_numpy(spark):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 100).astype(int) + 100_000
    matrix[200:] = matrix[200]  # a very common vector
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5]), (903, [1, 2])]
    rows, fit = whitening.whiten(table(spark, [*enumerate(matrix), *odd]).repartition(7), components=3, block_rows=16)
    centred = matrix - matrix.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = {r.id: r.whitened for r in rows.collect()}
    assert sorted(got) == list(range(300))
    assert np.allclose(np.abs([got[i] for i in range(300)]), np.abs(want), atol=1e-9)
    assert (fit.n, fit.sums) == (300, matrix.sum(axis=0).tolist())
    assert np.allclose(fit.variances, values[:-4:-1]) and np.isclose(fit.total, values.sum()) and fit.identity_error < 1e-9


def test_dimensions_without_variance_give_no_component(spark):
    rows, fit = whitening.whiten(table(spark, [(1, [5, 7, 0]), (1, [5, 7, 0]), (None, [5, 9, 0])]))
    assert len(fit.variances) == 1 and sorted(len(r.whitened) for r in rows.collect()) == [1, 1, 1]
    rows, fit = whitening.whiten(table(spark, [(1, [5, 7]), (2, [5, 7])]))
    assert fit.variances == [] and [r.whitened for r in rows.collect()] == [[], []]


def test_no_vectors(spark):
    rows, fit = whitening.whiten(table(spark, [(1, None)]))
    assert fit.n == 0 and rows.count() == 0 and rows.columns == ["id", "vector", "whitened"]
