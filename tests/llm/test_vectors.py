"""Hard negatives and whitening on small made-up vectors, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import hard_negatives, spectrum, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)


def brute_negatives(rows, k, percent):
    usable = {(i, label, tuple(int(np.floor(256 * float(x))) for x in v)) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:k]:
            fitting = [x for x in scored if x[2] != label and -percent * positive <= -100 * x[0] <= -100 * positive][:k]
            out |= {(anchor, i, rank, x[1], -positive, -x[0]) for rank, x in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 50)
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(size=6) + (i % 3)]) for i in range(300)]
    rows += [(i, i % 3, [1.0] * 6) for i in range(300, 380)]  # many ties
    rows += [rows[0], rows[0], (400, None, [1.0] * 6), (401, 1, None), (402, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (410, 1, [float("nan")] * 6), (420, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), (430, 1, [2.0, 1.0]), (440, 2, []), (450, 0, [0.0] * 6)]
    found = hard_negatives.hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0, k=4, percent=70).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_negatives(rows, 4, 70)


def test_no_vectors_give_no_negatives(spark):
    found = hard_negatives.hard_negatives(vectors(spark, [(0, 1, None)]), F.lit(True))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"] and not found.collect()


def test_walk_ends_before_the_list_does():
    rng = np.random.default_rng(5)
    near, far = rng.normal(size=(500, 8)) + 9, (rng.normal(size=(20000, 8)) - 9)
    group = hard_negatives.CandidateGroup(np.arange(20500), np.zeros(20500, np.int64), np.floor(10 * np.vstack([near, far])))
    group.sort_for(np.ones(8) / 8**0.5, 0.1)
    group.vectors[group.order[2000:]] = 1e6  # would win, were they read
    member, other, score = group.walk(np.array([-1]), np.array([0]), np.full((1, 8), 50.0), np.array([[-np.inf]]), np.array([[np.inf]]), True, 5)
    assert len(other) == 5 and (other < 500).all()


def test_pivots_count_negative_eigenvalues():
    rng = np.random.default_rng(7)
    for size in (1, 2, 5, 30):
        for _ in range(10):
            m = rng.normal(size=(size, size))
            m = m + m.T
            np.fill_diagonal(m, m.diagonal() * rng.integers(0, 2))  # some zeros on the diagonal
            assert spectrum.negative_pivots(m) == (np.linalg.eigvalsh(m) < 0).sum()


def test_eigenpairs_of_close_and_equal_eigenvalues():
    axes = np.linalg.qr(np.random.default_rng(8).normal(size=(12, 12)))[0]
    true = np.array([9, 5, 5, 5, 4 + 1e-9, 4, 3, 2, 1, 0.5, 0, 0])
    matrix = axes @ np.diag(true) @ axes.T
    values, found = spectrum.leading_eigenpairs((matrix + matrix.T) / 2, 12)
    assert np.allclose(values, true[:10], atol=1e-12)
    assert np.allclose(found @ found.T, np.eye(10), atol=1e-7)
    assert np.abs(matrix @ found.T - found.T * values).max() < 1e-10


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(9)
    mix = rng.normal(size=(5, 5))
    rows = [(i, 0, [float(x) for x in mix @ rng.normal(size=5)]) for i in range(200)]
    odd = [(500, 0, None), (501, 0, [None] * 5), (502, 0, [float("nan")] * 5), rows[3]]
    table = vectors(spark, rows + odd)
    got = whitening.whiten(table, whitening.fit_whitening(table, components=3, offset=100_000)).toPandas()
    x = np.floor(1024 * np.array([r[2] for r in [*rows, rows[3]]], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 3 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    deviation = {i: int(((n * v - sums) ** 2).sum()) for i, v in zip(range(200), x)}
    assert all(deviation[i] == d for i, d in zip(got.vec_id, got.deviation))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in (1, 2, 3):
        own = got[got.component == c].drop_duplicates("vec_id").sort_values("vec_id")
        true = (x[:200] - sums / n) @ axes[:, -c] / values[-c] ** 0.5
        assert np.allclose(np.abs(own.whitened), np.abs(true), atol=1e-9)
        assert np.allclose(own.explained, values[-c] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    for rows in ([(1, 0, None)], [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 2.0])], [(1, 0, [])]):
        table = vectors(spark, rows)
        assert not whitening.whiten(table, whitening.fit_whitening(table)).collect()


def test_deviations_beyond_a_long_are_null(spark):
    table = vectors(spark, [(1, 0, [3e30, 0.0]), (2, 0, [0.0, 1.0]), (3, 0, [0.0, 0.0])])
    got = whitening.whiten(table, whitening.fit_whitening(table, components=1)).collect()
    assert len(got) == 3 and all(r.deviation is None for r in got)
