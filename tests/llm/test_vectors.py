"""Whitening against numpy's singular value decomposition, vector codes against exhaustive search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedpulse.llm import vector_codes, whitening
from feedpulse.llm.vectors import fixed_point


def table(spark, vectors, labels=None):
    """Embeddings with a column that is named like an internal one."""
    rows = [(i, v, labels[i] if labels else i % 3, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, point string").repartition(3)


def made_up(n: int, dim: int, seed: int = 4) -> np.ndarray:
    """Correlated vectors in eighths, which floats hold exactly."""
    rng = np.random.default_rng(seed)
    return np.round(8 * rng.normal(size=(n, dim)) @ rng.normal(size=(dim, dim))) / 8


ODD = [None, [1.0, None, 2.0, 0.5], [math.nan] * 4, [0.0, math.inf, 0.0, 0.0]]


def test_unusable_vectors_are_left_out(spark):
    kept = fixed_point(table(spark, [*ODD, [0.5, -0.3, 0.0, 2.0]]), 10, 100).collect()
    assert [(r["vec_id"], r["point"]) for r in kept] == [(4, [105, 96, 100, 120])]


def test_whitening_matches_the_singular_vectors(spark):
    vectors = made_up(200, 6)
    vectors[:, 5] = vectors[:, 0] + vectors[:, 1]  # one dimension depends on others
    vectors[:50] = vectors[50]  # repeated rows
    points = fixed_point(table(spark, [*vectors.tolist()]), 8, 100_000)
    model = whitening.fit(points, 8)
    whole = (8 * vectors).astype(int) + 100_000
    left, spread, _ = np.linalg.svd(whole - whole.mean(axis=0), full_matrices=False)
    assert model.n == 200 and model.axes.shape == (6, 5)
    assert np.allclose(model.explained, (spread ** 2 / (spread ** 2).sum())[:5])
    assert whitening.identity_error(points, model) < 1e-9
    for row in whitening.whiten(points, model).collect():
        assert np.allclose(np.abs(row["whitened"]), np.abs(left[row["vec_id"], :5]) * math.sqrt(200), atol=1e-9)
        assert row["deviation"] == sum((200 * int(x) - int(s)) ** 2 for x, s in zip(whole[row["vec_id"]], whole.sum(axis=0)))


def test_deviations_use_all_of_their_64_bits():
    """One far number in many dimensions fits, though its square times their number would not."""
    model = whitening.Whitening(1, np.zeros(64, np.int64), np.zeros((64, 0)), np.zeros(0))
    largest = math.isqrt(2 ** 63 - 1)
    points = np.zeros((2, 64), np.int64)
    points[0, 3], points[1, 5] = largest, -7
    assert model.deviations(points).tolist() == [largest ** 2, 49]
    for far in ([largest + 1], [largest, largest], [largest] * 3, [largest] * 4):
        points[1, :len(far)] = far
        with pytest.raises(OverflowError, match="64 bits"):
            model.deviations(points)


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 5, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_whitening_of_tables_without_spread(spark, vectors, components):
    points = fixed_point(table(spark, vectors), 8)
    model = whitening.fit(points, 8)
    assert model.axes.shape[1] == components and whitening.identity_error(points, model) < 1e-9
    assert sorted(len(r["whitened"]) for r in whitening.whiten(points, model).collect()) == [components] * len(vectors)


@pytest.mark.parametrize("spread", [2, 50, 1 << 25])
def test_search_trees_find_the_nearest_entry_and_the_first_of_equals(spread):
    rng = np.random.default_rng(spread)
    for size in (1, 4, 5, 16, 90):
        entries = rng.integers(-spread, spread, (2, size, 3))
        points = np.concatenate([rng.integers(-spread, spread, (500, 6)), entries.transpose(1, 0, 2).reshape(size, 6)])
        numbers, best = vector_codes.Codebooks.of(entries).nearest(points)
        for p in range(2):
            apart = ((points[:, None, 3 * p:3 * p + 3] - entries[p]) ** 2).sum(axis=2)
            assert (numbers[:, p] == apart.argmin(axis=1)).all() and (best[:, p] == apart.min(axis=1)).all()


def test_search_trees_leave_out_branches(monkeypatch):
    compared = []
    exact = vector_codes.squared_distances
    monkeypatch.setattr(vector_codes, "squared_distances", lambda p, e: compared.append(len(p) * len(e)) or exact(p, e))
    rng = np.random.default_rng(1)
    centres = rng.integers(-10_000, 10_000, (10, 3))
    entries = (centres[:, None] + rng.integers(-50, 50, (10, 10, 3))).reshape(1, 100, 3)
    books = vector_codes.Codebooks.of(entries)
    compared.clear()
    books.nearest(entries[0] + 1)
    assert sum(compared) < 100 * 100 / 2


def test_codes_match_plain_training(spark):
    vectors = made_up(300, 8)
    vectors[100:200] = vectors[0]
    rows = [*vectors.tolist(), None]
    points = fixed_point(table(spark, rows, [None if i % 4 == 0 else i % 4 for i in range(301)]), 16)
    books = vector_codes.train(points, parts=4, entries=6, rounds=3)
    whole = np.floor(16 * vectors).astype(int).reshape(300, 4, 2)
    want = whole[:6].transpose(1, 0, 2).copy()

    def assigned():
        return np.stack([((whole[:, p, None] - want[p]) ** 2).sum(axis=2) for p in range(4)], axis=1)

    for _ in range(3):
        numbers = assigned().argmin(axis=2)
        for p in range(4):
            for k in range(6):
                if (numbers[:, p] == k).any():
                    want[p, k] = whole[numbers[:, p] == k, p].sum(axis=0) // (numbers[:, p] == k).sum()
    assert (books.entries == want).all()
    coded = vector_codes.encode(points, books).collect()
    assert {(r["vec_id"], *r["codes"], r["error"]) for r in coded} == {
        (i, *a.argmin(axis=1).tolist(), int(a.min(axis=1).sum())) for i, a in enumerate(assigned())}


def test_codes_of_small_tables(spark):
    assert vector_codes.encode(fixed_point(table(spark, []), 16), vector_codes.train(fixed_point(table(spark, []), 16))).count() == 0
    points = fixed_point(table(spark, [[1.0] * 8, [2.0] * 8]), 16)
    assert vector_codes.train(points).entries.shape == (8, 2, 1)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.train(points, parts=3)
    with pytest.raises(ValueError, match="different lengths"):
        vector_codes.train(fixed_point(table(spark, [[1.0] * 8, [2.0] * 7]), 16))
