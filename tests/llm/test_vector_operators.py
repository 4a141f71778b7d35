"""Hard negatives and near-duplicate vectors against brute force, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kursmart.llm.hard_negatives import hard_negatives, tile
from kursmart.llm.similar_vectors import similar_vector_groups

SCHEMA = "vec_id long, embedding array<double>, label int, id int, n string"
ODD = [
    (900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] + [1.0] * 15, 1), (903, [math.inf] + [1.0] * 15, 1),
    (904, [None] + [1.0] * 15, 1), (905, [1.0, 2.0], 1), (906, [], 1), (None, [0.5] * 16, 1),
]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], SCHEMA).repartition(3)


def as_rows(vectors: np.ndarray, labels) -> list:
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]


def plain_negatives(rows) -> set:
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    found = set()
    for anchor, point, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(p @ point), i, same) for i, p, same in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)}
    return found


def test_hard_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[200:400] = vectors[200]  # copies: equal scores everywhere
    rows = as_rows(vectors, rng.integers(0, 3, 600))
    wanted = plain_negatives(rows)
    odd = [*ODD[:1], *ODD[2:], (950, [1.0] * 16, None), rows[7]]  # a zero vector takes part here
    for sizes in ({}, {"shard_rows": 150, "leaf": 8}):
        found = hard_negatives(table(spark, rows + odd), "id % 10 = 0", **sizes)
        assert {tuple(r) for r in found.collect()} == wanted
    assert hard_negatives(table(spark, ODD[:1]), "id % 10 = 0").count() == 0


def test_tiles_hold_every_row_once():
    points = np.random.default_rng(1).normal(size=(1000, 3))
    tiles = tile(points, 50)
    assert sorted(np.concatenate(tiles).tolist()) == list(range(1000)) and max(map(len, tiles)) <= 50


def plain_links(vectors: np.ndarray, bound: float):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= bound
    group = np.arange(len(units))
    while True:
        lower = np.array([group[row].min() for row in linked])
        if (lower == group).all():
            return linked.sum(axis=1) - 1, group
        group = lower


def around(rng, centre: np.ndarray, n: int, cosine: float) -> np.ndarray:
    """``n`` unit vectors at that cosine from ``centre``."""
    off = rng.normal(size=(n, len(centre)))
    off -= (off @ centre)[:, None] * centre
    return cosine * centre + math.sqrt(1 - cosine**2) * off / np.linalg.norm(off, axis=1, keepdims=True)


def test_similar_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    vectors = np.concatenate([
        around(rng, centres[0], 300, 0.985),  # one knot
        around(rng, centres[0], 60, 0.93),  # around it, linked with some of its members
        around(rng, centres[1], 150, 0.96),  # loose: some pairs linked, some not
        np.repeat(centres[2:3], 100, axis=0) * rng.uniform(0.1, 9, (100, 1)),  # copies of any length
        rng.normal(size=(200, 16)),
    ])
    links, group = plain_links(vectors, 0.9)
    found = similar_vector_groups(table(spark, as_rows(vectors, np.zeros(len(vectors))) + ODD[:-1] + ODD[:1]))
    found = {r.vec_id: tuple(r)[1:] for r in found.collect()}
    assert [found.pop(i) for i, _, _ in ODD[:-1]] == [(0, i, True) for i, _, _ in ODD[:-1]]
    assert len(found) == len(vectors)
    got = np.array([found[i][0] for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum()
    assert (got[:300] == links[:300]).mean() > 0.95 and (got[510:610] == 99).all()
    same = [found[i][1] == group[i] and found[i][2] == (group[i] == i) for i in range(len(vectors))]
    assert np.mean(same) > 0.99


def test_pairs_at_the_bound_are_rarely_missed(spark):
    rng = np.random.default_rng(6)
    one = rng.normal(size=(2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = np.concatenate([around(rng, v, 1, c) for v, c in zip(one, np.tile([0.9001, 0.8999], 1000))])
    found = similar_vector_groups(table(spark, as_rows(np.concatenate([one, other]), np.zeros(4000)))).collect()
    links = {r.vec_id: r.n_links for r in found}
    assert sum(links[i] for i in range(0, 2000, 2)) >= 970 and not any(links[i] for i in range(1, 2000, 2))


def test_vectors_without_partner(spark):
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (3, None, 1)]
    found = similar_vector_groups(table(spark, rows)).collect()
    assert sorted(map(tuple, found), key=repr) == [(3, 0, 3, True), (None, 0, None, True), (None, 0, None, True)]
    assert similar_vector_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("dimensions", [1, 2, 3])
def test_few_dimensions(spark, dimensions):
    vectors = np.random.default_rng(7).normal(size=(60, dimensions))
    links, _ = plain_links(vectors, 0.9)
    found = {r.vec_id: r.n_links for r in similar_vector_groups(table(spark, as_rows(vectors, np.zeros(60)))).collect()}
    assert sum(found.values()) >= 0.97 * links.sum()
