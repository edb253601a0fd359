"""The exact search against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from batchgate.llm import exact_search


def brute(ids, vectors, queries, k=5):
    scores = vectors @ vectors.T
    out = []
    for i in np.flatnonzero(queries):
        order = [j for j in np.lexsort((ids, -scores[i])) if ids[j] != ids[i]][:k]
        out += [(int(ids[i]), rank, int(ids[j]), int(scores[i, j])) for rank, j in enumerate(order, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [50_000, 90])
def test_search_equals_brute_force(spark, block):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + 0.1 * rng.normal(size=(900, 8))
    vectors[200:600:2] = vectors[200]  # a large group of equal vectors
    made = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.5, None] * 4), (1100, [float("nan")] * 8), (1150, [1.0]), (1200, []), (None, [1.0] * 8), (1250, [float("inf")] * 8)]
    frame = spark.createDataFrame(made + odd + made[:60], "vec_id long, embedding array<double>").repartition(4)
    found = exact_search.best_matches(frame, frame.where("vec_id % 50 = 0"), block=block).collect()
    whole = np.floor(256 * vectors).astype(np.int64)
    assert sorted(map(tuple, found)) == brute(np.arange(900), whole, np.arange(900) % 50 == 0)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0]), (50, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = exact_search.best_matches(frame, frame).collect()
    assert len(found) == 6 and {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in (0, 1, 50) for b in (0, 1, 50) if a != b}
    assert exact_search.best_matches(frame.limit(0), frame).count() == 0 == exact_search.best_matches(frame, frame.limit(0)).count()


def test_large_numbers_stay_exact():
    rng = np.random.default_rng(1)
    points = rng.integers(-(2**28), 2**28, (300, 5))
    pair = exact_search.DualSearch(np.arange(300), points, np.arange(300), points, np.full(300, -np.inf))
    assert sorted(zip(*map(np.ndarray.tolist, pair.results()))) == sorted((q, v, s) for q, _, v, s in brute(np.arange(300), points, np.ones(300, bool)))


def test_tree_covers_and_separates_its_points():
    points = np.random.default_rng(3).normal(size=(3000, 3))
    tree = exact_search.CoverTree(points, leaf=20)
    assert sorted(tree.order) == list(range(3000))
    for i, children in enumerate(tree.children):
        own = points[tree.order[tree.first[i] : tree.last[i]]]
        assert np.linalg.norm(own - tree.centre[i], axis=1).max() <= tree.radius[i] + 1e-12
        if children:
            apart = np.linalg.norm(tree.centre[children][:, None] - tree.centre[children], axis=2)
            assert apart[~np.eye(len(children), dtype=bool)].min() >= tree.radius[children].max() - 1e-12


def test_clustered_vectors_are_mostly_skipped():
    rng = np.random.default_rng(7)
    points = (rng.normal(size=(40, 16))[np.arange(8000) % 40] * 300 + rng.normal(size=(8000, 16)) * 5).round().astype(np.int64)
    pair = exact_search.DualSearch(np.arange(8000), points, np.arange(0, 8000, 50), points[::50], np.full(160, -np.inf))
    assert pair.compared < 0.2 * 8000 * 160
