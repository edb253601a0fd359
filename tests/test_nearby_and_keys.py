"""Nearest places and smallest keys against brute force over made-up rows."""

import itertools
import math
import random

import pytest

from batchgate.operators.key_search import key_candidates
from batchgate.operators.nearby import RADIUS, nearest_within
from batchgate.plans import tree_keys


def metres(a, b):
    """Distance through the angle between two directions, by another formula than the library's."""
    def direction(p):
        lon, lat = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    chord = math.dist(direction(a), direction(b))
    return 2 * RADIUS * math.asin(min(1, chord / 2))


def test_nearest_places_match_brute_force(spark):
    rng = random.Random(3)
    step = 20 / 111_000  # about 20 metres of latitude

    def around(lon, lat):
        x = lon + rng.uniform(-step, step) / max(math.cos(math.radians(lat)), 1e-6)
        return ((x + 180) % 360 - 180, max(-90.0, min(90.0, lat + rng.uniform(-step, step))))

    centres = [(4.8, 45.7), (180.0, 10.0), (0.0, 0.0), (30.0, 89.9999), (-70.0, -90.0)]
    places = [around(*c) for c in centres for _ in range(60)]
    points = [around(*c) for c in centres for _ in range(60)] + places[:20] + places[:20]
    odd = [(None, 1.0), (float("nan"), 1.0), (181.0, 0.0), (4.8, 91.0), (float("inf"), 0.0)]
    held = spark.createDataFrame([(i, *p) for i, p in enumerate(places + places[:30] + odd)], "place_id long, lon double, lat double")
    got = {(r.lon, r.lat): r for r in nearest_within(spark.createDataFrame(points + odd, "lon double, lat double"), held, 5.0).collect()}
    want = {p: min((metres(p, q), i) for i, q in enumerate(places)) for p in set(points)}
    want = {p: best for p, best in want.items() if best[0] <= 5.0}
    assert set(got) == set(want) and len(want) > 50
    for p, (distance, place) in want.items():
        assert got[p].distance_m == pytest.approx(distance, abs=1e-6)
        assert metres(p, places[got[p].place_id % len(places)]) == pytest.approx(distance, abs=1e-6)
    assert all(got[p].distance_m == 0 and got[p].place_id == i for i, p in enumerate(places[:20]))


def smallest_by_hand(rows, names):
    keys = []
    for size in range(1, len(names) + 1):
        for s in itertools.combinations(sorted(names), size):
            if any(set(k) <= set(s) for k in keys):
                continue
            held = [v for r in rows if None not in (v := tuple(r[names.index(c)] for c in s))]
            if len(held) == len(set(held)):
                keys.append(s)
    return {(k, sum(any(r[names.index(c)] is None for c in k) for r in rows)) for k in keys}


@pytest.mark.parametrize("n_rows", [0, 1, 12, 40])
def test_smallest_keys_match_brute_force(spark, n_rows):
    rng = random.Random(n_rows)
    names = ["d", "b", "a", "c"]
    rows = [(rng.choice(["x", "X", "x ", None]), rng.randrange(5), rng.choice([None, 1.5, 2.5, 0.0]), rng.randrange(9)) for _ in range(n_rows)]
    table = spark.createDataFrame(rows, "d string, b int, a double, c long")
    got = {(tuple(r.key_columns), r.n_without_key) for r in key_candidates(table, names).collect()}
    assert got == smallest_by_hand(rows, names)


def test_equal_numbers_clash_whatever_their_sign_or_form(spark):
    nan = float("nan")
    for pair in ([(0.0, 1), (-0.0, 2)], [(nan, 1), (nan, 2)]):
        got = key_candidates(spark.createDataFrame(pair, "x double, y int"), ["x", "y"]).collect()
        assert [tuple(r) for r in got] == [(["y"], 0)]
    twice = spark.createDataFrame([(1, "a")] * 2, "x int, y string")
    assert key_candidates(twice, ["x", "y"]).collect() == []


def test_jobs_on_odd_rows(spark, odd):
    near = tree_keys.nearby_stored_trees(spark, odd).collect()
    assert len({(r.upload_id, r.row_no) for r in near}) == len(near) and all(0 <= r.distance_m <= 5 for r in near)
    keys = {(r.table_name, tuple(r.key_columns)) for r in tree_keys.target_key_candidates(spark, odd).collect()}
    assert not any(a[0] == b[0] and set(a[1]) < set(b[1]) for a in keys for b in keys)
