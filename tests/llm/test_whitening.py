"""Whitened components against a direct eigendecomposition, and odd rows."""

import math

import numpy as np
import pytest

from turnstile.llm import whitening

DDL = "vec_id long, embedding array<float>, n long"


def direct(vectors):
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    apart = (n * distinct - sums) / n
    values, base = np.linalg.eigh(apart.T @ apart / n)
    values, base = values[::-1][:16], base[:, ::-1][:, :16]
    return n, ((n * x - sums) ** 2).sum(axis=1), (n * x - sums) / n @ base / np.sqrt(values), values / np.trace(apart.T @ apart / n)


@pytest.mark.parametrize("length", [5, 40])
def test_matches_direct_decomposition(spark, length):
    vectors = np.random.default_rng(1).standard_normal((400, length)).astype(np.float32)
    vectors[300:] = vectors[0]  # copies count once
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [None] * length, 0), (902, [math.nan] * length, 0), (903, [math.inf] * length, 0), (904, [], 0), (905, [1.0], 0)]
    got = whitening.whitened(spark.createDataFrame(rows, DDL).repartition(4)).orderBy("vec_id", "component").toPandas()
    n, deviation, white, explained = direct(vectors)
    k = min(16, length)
    assert got["vec_id"].tolist() == np.repeat(np.arange(400), k).tolist()
    assert (got["n"] == n).all() and n == 300
    assert (got["deviation"].to_numpy().reshape(-1, k)[:, 0] == deviation).all()
    mine = got["whitened"].to_numpy().reshape(-1, k)
    assert np.abs(mine * np.sign((mine * white).sum(axis=0)) - white).max() < 1e-9
    assert np.abs(got["explained"].to_numpy()[:k] - explained).max() < 1e-12
    assert got["identity_error"].max() < 1e-10


def test_products_search_a_long_vector():
    """The solver works from products alone and meets a direct solution, close eigenvalues included."""
    x = np.random.default_rng(2).standard_normal((900, 200))
    x -= x.mean(axis=0)
    values, vectors = whitening.leading_pairs(lambda block: x.T @ (x @ block) / len(x), 200, 16)
    true, base = np.linalg.eigh(x.T @ x / len(x))
    assert np.abs(values - true[::-1][:16]).max() < 1e-12
    assert np.abs(np.abs((vectors * base[:, ::-1][:, :16]).sum(axis=0)) - 1).max() < 1e-12


def test_tables_without_variance(spark):
    assert whitening.whitened(spark.createDataFrame([], DDL)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], DDL)).count() == 0
    line = whitening.whitened(spark.createDataFrame([(i, [float(i), 2.0 * i], 0) for i in range(9)] + [(None, [0.0, 0.0], 0)], DDL))
    assert [r.component for r in line.collect()] == [1] * 10  # one direction has all the variance


def test_deviation_past_a_long_is_null(spark):
    rows = [(i, [float(i % 2) * 2e7, float(i)], 0) for i in range(4)]
    assert {r.deviation for r in whitening.whitened(spark.createDataFrame(rows, DDL)).collect()} != {None}
    rows = [(i, [float(i % 2) * 2e8, float(i)], 0) for i in range(4)]
    assert {r.deviation for r in whitening.whitened(spark.createDataFrame(rows, DDL)).collect()} == {None}
