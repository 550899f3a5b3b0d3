"""Whitening and its eigenpairs against numpy."""

import math
from collections import defaultdict

import numpy as np
import pytest

from uploadpulse.llm import queries, whitening

SPECTRA = {"falling": 1 / np.arange(1, 201) ** 0.5, "ties": np.r_[np.ones(20), np.linspace(0.9, 0.1, 180)], "low rank": np.r_[3, 2, 1, np.zeros(197)], "small": np.array([2.0, 1.0])}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs(name):
    spectrum = SPECTRA[name]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, len(spectrum), 8)
    assert np.allclose(values, spectrum[:8], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_minres_solves():
    rng = np.random.default_rng(2)
    matrix = np.diag(np.r_[-2.0, -1.0, np.linspace(1, 3, 10)])
    right = rng.standard_normal((12, 3))
    assert np.allclose(matrix @ whitening.minres(lambda block: matrix @ block, right, 12), right)


def test_whitened_vectors(spark, folder, tables):
    vectors = {row["vec_id"]: [math.floor(1024 * float(np.float32(x))) + 100_000 for x in row["embedding"]] for row in tables["embeddings"]
               if row["embedding"] and len(row["embedding"]) == 8 and all(x is not None and math.isfinite(x) for x in row["embedding"])}
    x = np.array(list(vectors.values()), float)
    n, values = len(x), np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    sums = [sum(column) for column in zip(*vectors.values())]
    found = defaultdict(dict)
    for row in queries.whitened_vectors(spark, folder).collect():
        found[row.vec_id][row.component] = row
    assert set(found) == set(vectors) and all(set(rows) == set(range(1, 9)) for rows in found.values())
    for i, rows in found.items():
        assert {row.deviation for row in rows.values()} == {sum((n * value - total) ** 2 for value, total in zip(vectors[i], sums))}
    first = found[0]
    assert first[1].n == n and first[1].identity_error < 1e-10
    assert np.allclose([first[k].explained for k in range(1, 9)], values / values.sum())
    whitened = np.array([[found[i][k].whitened for k in range(1, 9)] for i in vectors])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(8), atol=1e-9)


def test_equal_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(5)], "id long, vector array<double>")
    fitted = whitening.fit(rows, "vector", 2)
    assert (fitted.n, fitted.components.shape, fitted.total_variance) == (5, (3, 0), 0)
    assert [row[0] for row in rows.select(whitening.transform(rows.vector, fitted)).collect()] == [[]] * 5
