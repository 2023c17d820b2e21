"""Neighbours, least squares and the jobs on log error, against plain computations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.operators import neighbours
from prepkit.operators.neighbours import nearest_points
from prepkit.operators.regression import fit_least_squares
from prepkit.plans import log_error as le


def test_nearest_points_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    rng = np.random.default_rng(5)
    at = np.unique(np.concatenate([rng.normal(0, 1, (300, 2)).round(2), rng.integers(0, 6, (60, 2)), [[1e9, -1e9]]]), axis=0)
    asked = np.concatenate([at[::7], [[50.0, 50.0]]])
    points, queries = (spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(t)], "id long, a double, b double")
                       for t in (at, asked))
    for k in (1, 4):
        found = {}
        for r in nearest_points(queries, points, "id", ["a", "b"], k).collect():
            found.setdefault(r["key"], []).append((r["distance2"], r["near"]))
        for i, q in enumerate(asked):
            distance = ((q - at) ** 2).sum(axis=1)
            assert [n for _, n in sorted(found[i])] == sorted(range(len(at)), key=lambda j: (distance[j], j))[:k]


def metres(a, b):
    (p, q), (r, s) = ([math.radians(x / 1e6) for x in place] for place in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def test_nearest_homes_with_a_crowded_place_and_a_remote_home(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 10)
    rng = random.Random(2)
    homes = {i: (34_000_000 + rng.randrange(5000), -118_000_000 + rng.randrange(5000)) for i in range(120)}
    homes |= {200 + i: (34_000_100, -118_000_100) for i in range(50)} | {999: (-89_000_000, 61_000_000)}
    rows = [(p * 10, p, float(a), float(b), p / 10) for p, (a, b) in homes.items()]
    rows += [(p * 10 + 1, p, 0.0, 0.0, None) for p in range(5)]
    found = {}
    for r in le.nearest_homes(spark.createDataFrame(rows, "id long, parcelid long, latitude double, longitude double, logerror double")).collect():
        found.setdefault(r.parcelid, {})[r.rank] = r
        assert r.neighbour_parcelid != r.parcelid and r.neighbour_logerror == pytest.approx(r.neighbour_parcelid / 10)
        assert r.distance_m == pytest.approx(metres(homes[r.parcelid], homes[r.neighbour_parcelid]), rel=1e-6)
    for p, place in homes.items():
        nearest = sorted(metres(place, other) for q, other in homes.items() if q != p)[:5]
        assert [found[p][i].distance_m for i in range(1, 6)] == pytest.approx(nearest, rel=1e-6)
        assert len({r.neighbour_parcelid for r in found[p].values()}) == 5


def test_two_homes_have_one_neighbour_each(spark):
    rows = [(1, 7, 1e6, 1e6, None), (2, 8, 2e6, 1e6, 0.5)]
    found = le.nearest_homes(spark.createDataFrame(rows, "id long, parcelid long, latitude double, longitude double, logerror double"))
    assert sorted((r[0], r[1], r[2], r[4]) for r in found.collect()) == [(7, 1, 8, 0.5), (8, 1, 7, None)]


def test_least_squares_equal_numpy_even_with_dependent_features(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(1e6, 1e5, 200), rng.normal(0, 1e-3, 200)
    y = 3e-6 * a - 40 * b + rng.normal(0, 0.1, 200)
    df = spark.createDataFrame(np.column_stack([a, b, 2 * a - 1, np.full(200, 5.0), y]).tolist(), "a double, b double, c double, d double, y double")
    want = np.column_stack([a, b, np.ones(200)]) @ np.linalg.lstsq(np.column_stack([a, b, np.ones(200)]), y, rcond=None)[0]
    for features in (["a", "b"], ["a", "b", "c", "d"]):
        model = fit_least_squares(df, "y", features)
        assert [r[0] for r in df.select(model.predict()).collect()] == pytest.approx(want.tolist(), abs=1e-8)
    assert df.select(fit_least_squares(df.limit(0), "y", ["a"]).predict()).first()[0] is None


def test_error_model_laws(spark, sf001):
    out = le.error_model(spark, sf001)
    rows = out.filter("split = 'train'")
    assert rows.agg(F.sum(F.col("logerror") - F.col("predicted"))).first()[0] == pytest.approx(0, abs=1e-8)
    again = fit_least_squares(rows, "logerror", le.HOME_FEATURES)
    assert rows.agg(F.max(F.abs(again.predict() - F.col("predicted")))).first()[0] < 1e-9
    quality = {r["split"]: r for r in le.error_model_quality(out).collect()}
    assert quality["train"].predicted <= quality["train"].baseline and len(quality) == 3


def test_questions_by_hand(spark):
    schema = "taxvaluedollarcnt double, yearbuilt double, bedroomcnt double, bathroomcnt double, county string, logerror double"
    rows = [(1.0, 2000.0, 3.0, 1.0, "Orange", 1.0), (2.0, 1990.0, 2.0, 2.0, "Orange", 2.0),
            (3.0, 1980.0, 2.0, 2.0, "Ventura", 4.0), (4.0, 1970.0, 4.0, 3.0, "Ventura", 6.0)]
    found = {r.comparison: r for r in le.questions(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 7
    price = found["price"]
    assert (price.n_a, price.n_b, price.mean_a, price.mean_b) == (2, 2, 5.0, 1.5)
    assert price.t == pytest.approx(3.5 / math.sqrt(1.25)) and 0 < price.p < 1
    assert (found["bed_bath"].n_a, found["bed_bath"].n_b, found["bed_bath"].t) == (1, 2, None)
    assert (found["los_angeles_orange"].n_a, found["los_angeles_orange"].mean_a) == (0, None)
    empty = le.questions(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 7 and {(r.n_a, r.n_b, r.mean_a) for r in empty} == {(0, 0, None)}
