"""Embedding links against the cosines of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from giftwright.llm.embedding_links import hash_shape, near_duplicates

VECTORS = "vec_id long, embedding array<float>"


def _by_all_pairs(rows: list[tuple], cosine: float) -> dict[int, tuple]:
    sound = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i][1], np.float32).astype(float) for i in sound}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = {i: [j for j in sound if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in sound}
    found = {}
    for i, (key, _) in enumerate(rows):
        reached, open_rows = {i}, [i]
        while open_rows:
            fresh = [j for j in links.get(open_rows.pop(), []) if j not in reached]
            reached.update(fresh)
            open_rows += fresh
        root = min(rows[j][0] for j in reached)
        found[key] = (len(links.get(i, [])), root, root == key)
    return found


def _rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [*rng.standard_normal((150, 16))]
    for spread, n in ((0.1, 120), (0.25, 60)):  # one dense group and one whose ends are not linked to each other
        rows += [*(rng.standard_normal(16) + spread * rng.standard_normal((n, 16)))]
    rows += [rows[0], rows[0], 3 * rows[1], 1e-20 * rows[2], 1e18 * rows[2]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0], [2.0], [-1.0]]
    values = [*(v.tolist() for v in rows), *odd]
    return [(int(i), v) for i, v in zip(rng.permutation(len(values)), values)]


@pytest.mark.parametrize("block", [16, 2048])  # small blocks cut every crowded bucket into parts and balls
def test_links_are_those_of_all_pairs(spark, block):
    rows = _rows()
    vectors = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 as node", "'x' as ball", "2 as component_id")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicates(vectors, recall=0.999999, block=block).collect()}
    assert got == _by_all_pairs(rows, 0.9)


def test_rows_without_an_id_are_kept_alone(spark):
    rows = [(None, [1.0, 2.0]), (4, [1.0, 2.0]), (9, [1.0, 2.0])]
    got = {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {(None, 0, None, True), (4, 1, 4, True), (9, 1, 4, False)}


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_tables_reach_the_wanted_recall():
    """Pairs of exactly the least cosine share a bucket as often as promised."""
    rng = np.random.default_rng(1)
    tables, projections = hash_shape(100_000, 0.9, 0.95, 256)
    met = 0
    for _ in range(2000):
        first = rng.standard_normal((tables, projections))
        second = 0.9 * first + np.sqrt(1 - 0.81) * rng.standard_normal((tables, projections))
        shift = rng.random((tables, projections))
        met += (np.floor(first / 2 + shift) == np.floor(second / 2 + shift)).all(axis=1).any()
    assert 0.93 < met / 2000 < 0.98
