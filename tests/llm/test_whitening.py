import numpy as np
import pytest

from tickframe.llm.vectors import integer_vectors
from tickframe.llm.whitening import fit_whitening, squared_deviations, whiten, whitening_job


def whitened(spark, x, components):
    table = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, x array<int>").repartition(3)
    model = fit_whitening(table, components, x.shape[1])
    rows = whiten(table, model, x.shape[1]).orderBy("vec_id").collect()
    assert [int(r.deviation) for r in rows] == ((len(x) * x - x.sum(0)).astype(object) ** 2).sum(1).tolist()
    return model, np.array([r.whitened for r in rows], float)


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(1)
    x = np.rint(random.normal(size=(400, 6)) * [90, 40, 20, 10, 5, 3] @ random.normal(size=(6, 6))).astype(int) + 10**6
    model, found = whitened(spark, x, 4)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    np.testing.assert_allclose(model.variance, values, rtol=1e-9)
    expected = (x - x.mean(0)) @ vectors / np.sqrt(values)
    np.testing.assert_allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-7)
    assert model.identity_error < 1e-10
    assert model.total_variance == pytest.approx(np.trace(np.cov(x.T, bias=True)))


def test_small_variances_keep_their_digits(spark):
    """One dimension varies ten million times as much as another."""
    random = np.random.default_rng(2)
    wide, narrow = random.integers(-10**7, 10**7, 500), random.integers(-1, 2, 500)
    model, found = whitened(spark, np.column_stack((wide, narrow, wide + narrow * 2)), 3)
    assert (model.variance > 0).sum() == 2  # the third dimension follows from the others
    assert model.identity_error < 1e-6
    assert np.isnan(found[:, 2]).all() and not np.isnan(found[:, :2]).any()


@pytest.mark.parametrize("x", [np.zeros((0, 3), int), np.full((5, 3), 7), np.array([[1, 2, 3], [1, 2, 5]])])
def test_few_or_equal_vectors(spark, x):
    model, found = whitened(spark, x, 3)
    used = int((model.variance > 0).sum())
    assert used == (1 if len(x) == 2 else 0)
    if len(x):
        assert np.isnan(found[:, used:]).all()
        np.testing.assert_allclose(np.abs(found[:, :used]), 1)


def test_deviations_beyond_64_bits():
    x = np.array([[3_000_000, -5], [0, 5]])
    total = squared_deviations(x, 10**12, np.array([3, 0])).to_pylist()
    assert [int(v) for v in total] == [(3 * 10**18 - 3) ** 2 + 25 * 10**24, 9 + 25 * 10**24]


def test_rows_that_do_not_count(spark):
    rows = [(1, [0.5, -0.01], "made up"), (None, [1.0, 2.0], "x"), (2, None, ""), (3, [1.0], ""), (4, [None, 1.0], ""),
            (5, [float("nan"), 1.0], ""), (6, [float("-inf"), 1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")
    assert sorted(map(tuple, integer_vectors(table, 2).collect()), key=str) == [(1, [32, -1]), (None, [64, 128])]


def test_job_on_odd_rows(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").collect()
    rows = whitening_job(spark, odd).collect()
    assert len(rows) == 32 * len(table)
    assert {r.n for r in rows} == {len(table)} and max(r.identity_error for r in rows) < 1e-4
    x = np.floor(64 * np.array([r.embedding for r in table]))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    explained = {r.component: r.explained for r in rows}
    np.testing.assert_allclose([explained[i + 1] for i in range(32)], values[:32] / values.sum(), rtol=1e-6)
