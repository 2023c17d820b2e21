"""Skewed groups and randomized properties."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepkit.operators import features, missing
from prepkit.operators.quantiles import exact_quantiles_long


def test_hot_group_quantiles_exact(spark):
    rng = np.random.default_rng(11)
    hot = rng.lognormal(size=6000).round(4)
    cold = [rng.normal(size=50).round(4) for _ in range(60)]
    rows = [("hot", float(v)) for v in hot] + [(f"g{i}", float(v)) for i, c in enumerate(cold) for v in c]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.5, 0.97]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles_long(df, ["g"], "v", probs).collect()}
    for q in probs:
        assert got[("hot", q)] == pytest.approx(float(np.quantile(hot, q)), abs=1e-12)
        for i, c in enumerate(cold):
            assert got[(f"g{i}", q)] == pytest.approx(float(np.quantile(c, q)), abs=1e-12)


def test_mode_with_hot_value(spark):
    rows = [("x",)] * 3000 + [("y",)] * 2999 + [(None,)] * 4000
    row = missing.modes(spark.createDataFrame(rows, "c string"), ["c"]).first()
    assert (row["value"], row["count"]) == ("x", 3000)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=0, max_value=300), repeats=st.integers(min_value=1, max_value=20),
       seed=st.integers(min_value=0, max_value=10_000))
def test_split_sizes_property(spark, n, repeats, seed):
    df = spark.createDataFrame([(i % repeats, i % 7) for i in range(n)], "a int, b int")
    out = features.split_three_way(df, seed=seed)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    train, val, test = features.split_sizes(n)
    assert counts.get("train", 0) == train and counts.get("validate", 0) == val and counts.get("test", 0) == test
    assert sorted(tuple(r)[:2] for r in out.collect()) == sorted((i % repeats, i % 7) for i in range(n))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_scalers_round_trip(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    mm = features.fit_min_max(df, ["x"])
    std = features.fit_standard(df, ["x"])
    scaled = mm.transform(df)
    assert scaled.agg(F.min("x"), F.max("x")).first()[0] >= -1e-12
    for model in (mm, std):
        back = sorted(r[0] for r in model.inverse_transform(model.transform(df)).collect())
        assert back == pytest.approx(sorted(values), rel=1e-9, abs=1e-6)
