"""Near-equal vectors against all cosines: no false link, and at least nine in ten true ones."""

import numpy as np

from marquee.llm.vectors import dedup_vectors


def test_recall_and_precision(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 32))
    noisy = [base[rng.integers(150)] + rng.normal(size=32) * rng.choice([0, 0.05, 0.15, 0.3]) for _ in range(450)]
    x = np.concatenate([base, noisy]).astype(np.float32).astype(float)
    labels = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 3, []]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None, "x")]
    got = {r.vec_id: r for r in dedup_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, class string")).collect()}
    assert len(got) == len(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum() > 100
    for i in range(len(x)):
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
    for r in rows[len(x) :]:
        assert (got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (0, r[0], True)


def test_rare_lengths_link_too(spark):
    rng = np.random.default_rng(4)
    usual = [(i, v.tolist(), 1) for i, v in enumerate(rng.normal(size=(50, 16)))]
    short = rng.normal(size=5)
    rare = [(100, short.tolist(), 1), (101, short.tolist(), 1), (102, (2 * short).tolist(), 1), (103, [*short.tolist(), 0.0], 1), (104, [3.0], 1)]
    got = {r.vec_id: r for r in dedup_vectors(spark.createDataFrame(usual + rare, "vec_id long, embedding array<double>, label int")).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(100, 105)] == [(2, 100)] * 3 + [(0, 103), (0, 104)]
    assert all(got[i].n_links == 0 for i in range(50))


def test_empty_table(spark):
    assert dedup_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
