"""Vector codes and clusters against plain Python, on rows made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from loxlake.llm.clusters import choose_pivots, cluster_vectors, distances, lower_bounds, nearest_centroids
from loxlake.llm.vector_codes import SlicedCodebook, encode_vectors, fit_codebooks
from loxlake.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int, cluster string, vector int"
ODD = [(900, None, 1), (901, [float("nan")] + [0.0] * 7, 1), (902, [math.inf] + [0.0] * 7, 1), (903, [None] + [0.0] * 7, 1),
       (904, [0.5] * 7, 1), (905, [], 1)]


def _rows(count, seed=5):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [float(np.float32(rng.gauss(x, 0.2))) for x in rng.choice(centres)], i % 3) for i in range(count)]
    return rows + [(count + i, rows[i][1], None) for i in range(10)]  # equal vectors


def _table(spark, rows):
    return spark.createDataFrame([(*x, "other", 1, "other", 2) for x in rows], SCHEMA).repartition(4)


def _nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, x)), i) for i, x in enumerate(entries))


def _moved(points, entries):
    found = [_nearest(x, entries)[1] for x in points]
    for i in set(found):
        own = [x for x, y in zip(points, found) if y == i]
        entries[i] = [sum(x) // len(own) for x in zip(*own)]


def test_codes_equal_plain_python(spark):
    rows = _rows(150)
    whole = {i: [math.floor(1024 * x) for x in vector] for i, vector, _ in rows}
    expected = {i: [[], 0] for i in whole}
    books = []
    for part in range(4):
        points = [whole[i][2 * part:2 * part + 2] for i in sorted(whole)]
        book = [list(x) for x in points[:20]]
        for _ in range(3):
            _moved(points, book)
        books.append(book)
        for i, point in zip(sorted(whole), points):
            distance, entry = _nearest(point, book)
            expected[i][0].append(entry)
            expected[i][1] += distance
    vectors = whole_vectors(_table(spark, rows + ODD), 8, 1024, vec_id="vec_id", label="label", vector="embedding")
    codebooks = fit_codebooks(vectors, parts=4, entries=20, rounds=3)
    assert codebooks.tolist() == books
    got = encode_vectors(vectors, codebooks).collect()
    assert {r.vec_id: [list(r.code), r.error] for r in got} == expected
    assert {r.vec_id: r.label for r in got} == {i: label for i, _, label in rows}


def test_codebook_search_equals_measuring_all_entries():
    rng = np.random.default_rng(2)
    for count in (1, 3, 64, 65, 256):
        entries = rng.integers(-40, 40, (count, 4))
        entries[count // 2] = entries[0]  # a tie
        points = np.concatenate([rng.integers(-90, 90, (300, 4)), entries])
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        nearest, distance = SlicedCodebook(entries).nearest(points)
        assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_python(spark):
    rows = _rows(200, seed=6)
    whole = {i: [math.floor(64 * x) for x in vector] for i, vector, _ in rows}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    centroids = [list(whole[i]) for i in first]
    for _ in range(3):
        _moved(list(whole.values()), centroids)
    found = cluster_vectors(_table(spark, rows + ODD), centroids=6, components=8)
    assert found.centroids.tolist() == centroids
    assert {r.vec_id: (r.distance, r.cluster) for r in found.members.collect()} == {i: _nearest(x, centroids) for i, x in whole.items()}


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-300, 300, (16, 8))
    points = np.concatenate([centroids[rng.integers(0, 16, 500)] + rng.integers(-20, 20, (500, 8)), centroids])
    pivots = choose_pivots(centroids)
    to_pivots = distances(points, pivots)
    bounds, true = lower_bounds(to_pivots, centroids, pivots), distances(points, centroids)
    assert (bounds <= true).all()
    assert (bounds <= true.min(axis=1)[:, None]).mean() < 0.5
    nearest, distance = nearest_centroids(points, to_pivots, centroids, pivots)
    every = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


@pytest.mark.parametrize("rows", [[], ODD, [(None, [1.0] * 8, 1), (None, [1.0] * 8, 1), (3, [1e30] * 8, None)]])
def test_few_odd_and_huge_vectors(spark, rows):
    kept = 3 if rows and rows[0][0] is None else 0
    table = _table(spark, rows)
    vectors = whole_vectors(table, 8, 1024, vec_id="vec_id", vector="embedding")
    coded = encode_vectors(vectors, fit_codebooks(vectors)).collect()
    members = cluster_vectors(table, components=8).members.collect()
    assert len(coded) == len(members) == kept
    assert all(r.error == 0 for r in coded) and all(r.distance == 0 for r in members)
