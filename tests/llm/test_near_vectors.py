"""Linked vectors against all cosines. All vectors are made up."""

from __future__ import annotations

import numpy as np

from gridlens.llm import near_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long")


def test_groups_against_all_cosines(spark, monkeypatch):
    """Small parts, so that full cells are cut and groups span several."""
    for name, size in (("CELL", 8), ("MEMBERS", 20), ("VISITORS", 30)):
        monkeypatch.setattr(near_vectors, name, size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 12))
    vectors = centres[rng.integers(0, 150, 900) ** 2 // 150] + rng.normal(size=(900, 12)) * rng.choice([0, 0.05, 0.25], (900, 1))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = near_vectors.groups(table(spark, [(i, v.tolist(), 1) for i, v in enumerate(vectors)]), recall=1.0).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links <= linked.sum(1)).all() and got.n_links.sum() >= 0.98 * linked.sum()
    a, b = np.nonzero(linked)
    want = near_vectors.smallest_reachable(a, b, 900)
    assert (got.component_id == want).mean() > 0.98 and (got.kept == (got.component_id == got.index)).all()


def test_unusable_and_equal_vectors(spark):
    rows = [(0, None, 1), (1, [0.0, 0.0], 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [1.0, float("inf")], 1), (5, [], 1),
            (6, [3.0, 4.0], 1), (7, [3.0, 4.0], 1), (8, [3.0, 4.1], 1), (9, [-3.0, -4.0], 1), (10, [1e300, 1e300 * 4 / 3], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.groups(table(spark, rows)).collect()}
    assert got == {i: (0, i, True) for i in (0, 1, 2, 3, 4, 5, 9)} | {i: (3, 6, i == 6) for i in (6, 7, 8, 10)}
    assert near_vectors.groups(table(spark, [])).count() == 0 and near_vectors.groups(table(spark, rows[:3])).count() == 3
