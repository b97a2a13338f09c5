"""The search for similar entities against a comparison of all pairs."""

import random

import pytest

from fiscalis.operators.models import PROFILE
from fiscalis.operators.peers import nearest_peers, scale_profiles


def brute_force(rows, k):
    want = {}
    for year, code, *own in rows:
        others = sorted((sum((a - b) ** 2 for a, b in zip(own, other)) ** 0.5, peer)
                        for y, peer, *other in rows if y == year and peer != code)
        want.update({(year, code, i): found for i, found in enumerate(others[:k], 1)})
    return want


def check(spark, rows, **options):
    frame = spark.createDataFrame(rows, "year int, entity_code string, " + ", ".join(f"{f} double" for f in PROFILE))
    got = {(r.year, r.entity_code, r.position): (r.distance, r.peer_code)
           for r in nearest_peers(frame, ["year"], **options).collect()}
    want = brute_force(rows, options.get("k", 5))
    assert got.keys() == want.keys()
    for key, (distance, code) in want.items():
        assert got[key][1] == code and got[key][0] == pytest.approx(distance, abs=1e-12)


def test_all_pairs_agree_over_many_cells(spark):
    rng = random.Random(5)
    rows = [(2020, f"{i:04}", rng.gauss(0, 1), rng.expovariate(1), rng.gauss(0, 1) ** 3) for i in range(600)]
    rows += [(2021, f"{i:04}", rng.random(), rng.random(), 0.0) for i in range(150)]
    check(spark, rows, cell_size=8)


def test_equal_profiles_ties_and_small_scopes(spark):
    rng = random.Random(6)
    rows = [(2020, f"c{i:03}", 1.0, 2.0, 3.0) for i in range(120)]  # one profile shared by most
    rows += [(2020, f"g{i:03}", float(rng.randrange(4)), float(rng.randrange(4)), 0.0) for i in range(80)]
    rows += [(2021, "a", 0.0, 0.0, 0.0), (2021, "b", 1.0, 0.0, 0.0), (2021, "c", -1.0, 0.0, 0.0), (2022, "alone", 0.0, 0.0, 0.0)]
    check(spark, rows, cell_size=4)
    check(spark, rows, k=2)


def test_no_profiles(spark):
    check(spark, [])


def test_features_that_never_vary_are_ignored(spark):
    rows = [(2020, "a", 0.1, 10.0, 5.0), (2020, "b", 0.1, 20.0, 5.0), (2021, "a", 3.0, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "year int, entity_code string, " + ", ".join(f"{f} double" for f in PROFILE))
    got = {(r.year, r.entity_code): tuple(r[f] for f in PROFILE) for r in scale_profiles(frame, ["year"]).collect()}
    assert got == {(2020, "a"): (0.0, 2.0, 0.0), (2020, "b"): (0.0, 4.0, 0.0), (2021, "a"): (0.0, 0.0, 0.0)}
