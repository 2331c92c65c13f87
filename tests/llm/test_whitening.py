"""Whitening against numpy's eigenvectors, with copies, repeated values and odd rows."""

import numpy as np
import pytest

from marquee.llm.whitening import orthogonal_columns, pivoted_cholesky, principal_axes, whiten

SCHEMA = "vec_id long, embedding array<double>, x string"


def rows_of(vectors):
    return [(i, v if v is None else [float(c) for c in v], "kept apart") for i, v in enumerate(vectors)]


def test_matches_numpy(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) / 4
    vectors = np.concatenate([base, base[:30], np.repeat(base[:1], 50, axis=0)])
    odd = [None, [float("nan")] * 6, [0.1] * 5 + [float("inf")]]
    frame = spark.createDataFrame(rows_of([*vectors, *odd]) + [(999, [None] * 6, "x")], SCHEMA).repartition(5)
    got = whiten(frame).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(vectors) and set(got["n"]) == {len(fit)}
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    for k, part in got.groupby("component"):
        want = (x - fit.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(part["whitened"]), np.abs(want), atol=1e-10)
        assert abs(np.corrcoef(part["whitened"], want)[0, 1]) > 1 - 1e-12
        assert (part["deviation"].to_numpy() == deviation).all()
        assert np.allclose(part["explained"], values[-k] / values.sum())
    assert got["identity_error"].max() < 1e-10


def test_directions_without_variance_and_short_vectors(spark):
    # The third component repeats the first, and the last vector lacks its end, which counts as 0.
    frame = spark.createDataFrame(rows_of([[1, 0, 1], [0, 1, 0], [2, 5, 2], [0, 0]]), SCHEMA)
    got = whiten(frame).toPandas()
    assert sorted(set(got["component"])) == [1, 2] and len(got) == 8
    assert got["explained"].groupby(got["vec_id"]).sum().tolist() == pytest.approx([1.0] * 4)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2], [1, 2]]])
def test_nothing_to_scale(spark, vectors):
    assert whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).count() == 0


def test_very_large_components(spark):
    got = whiten(spark.createDataFrame(rows_of([[1e300, 0], [0, 1], [-1e300, 3]]), SCHEMA)).toPandas()
    assert len(got) == 6 and np.isfinite(got["whitened"]).all() and got["deviation"].max() == 2**63 - 1


def test_factor_and_rotations():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(9, 5))
    a = a @ a.T
    factor = pivoted_cholesky(a)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, a)
    columns = orthogonal_columns(factor)
    products = columns.T @ columns
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-12) and np.allclose(columns @ columns.T, a)
    values, axes = principal_axes(a)
    assert np.allclose(a @ axes, axes * values) and (np.diff(values) <= 0).all()
