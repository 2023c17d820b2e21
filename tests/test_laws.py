"""Properties that hold whatever the data: exact split sizes and reproducibility, k-means
optimality conditions, nearest-neighbour fills against brute force, ranks, densities."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prepkit.operators import distributions, features, hypothesis, impute, profile
from prepkit.operators.ranking import average_ranks, global_positions
from prepkit.operators.timelines import MOST_STRETCHES, overlapping_pairs, stretch_level


def test_split_exact_sizes_and_partition_independent(spark):
    # Made-up rows with many exact repeats so that a cut can fall inside a run of equal rows.
    rows = [(i % 37, float(i % 5)) for i in range(1003)]
    df = spark.createDataFrame(rows, "a int, b double")
    a = features.split_three_way(df, seed=7)
    b = features.split_three_way(df.repartition(13).orderBy(F.rand(1)), seed=7)
    n_train, n_val, n_test = features.split_sizes(1003)
    for out in (a, b):
        counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert counts == {"train": n_train, "validate": n_val, "test": n_test}
    ka = sorted(tuple(r) for r in a.collect())
    kb = sorted(tuple(r) for r in b.collect())
    assert ka == kb


def test_split_unique_key_membership_is_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in features.split_three_way(df, seed=1, cols=["k"]).collect()}
    b = {r["k"]: r["split"] for r in features.split_three_way(df.repartition(7), seed=1, cols=["k"]).collect()}
    assert a == b
    c = {r["k"]: r["split"] for r in features.split_three_way(df, seed=2, cols=["k"]).collect()}
    assert a != c


def test_sample_rows_exact_and_reproducible(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r[0] for r in features.sample_rows(df, 15, 3, "k").collect())
    b = sorted(r[0] for r in features.sample_rows(df.repartition(9), 15, 3, "k").collect())
    assert a == b and len(set(a)) == 15


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 400
    feats = rng.integers(0, 40, size=(n, 3))
    age = rng.integers(18, 70, size=n).astype(float)
    missing_age = rng.random(n) < 0.3
    split = np.where(rng.random(n) < 0.6, "train", "test")
    rows = [(i, None if missing_age[i] else float(age[i]), *map(int, feats[i]), str(split[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "rid long, age double, f0 long, f1 long, f2 long, split string")
    out = {r["rid"]: r["age"] for r in impute.knn_impute(df, "age", ["f0", "f1", "f2"], "rid").collect()}
    donors = [i for i in range(n) if split[i] == "train" and not missing_age[i]]
    for i in range(n):
        if not missing_age[i]:
            assert out[i] == age[i]
            continue
        d = [(((feats[i] - feats[j]) ** 2).sum(), j) for j in donors]
        assert out[i] == age[min(d)[1]]


def test_average_ranks_and_spearman_match_pandas(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 5.0, 3.0, 1.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["v"]: r["r"] for r in average_ranks(df, "v", "r").collect()}
    expect = dict(zip(vals, pd.Series(vals).rank(method="average")))
    assert got == expect
    pairs = [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, 5.0), (5.0, 6.0), (None, 1.0)]
    pdf = spark.createDataFrame(pairs, "a double, b double")
    r = hypothesis.correlation(pdf, [("a", "b")]).first()
    p = pd.DataFrame(pairs, columns=["a", "b"]).dropna()
    assert r["n"] == 6
    assert r["pearson"] == pytest.approx(p.a.corr(p.b))
    assert r["spearman"] == pytest.approx(p.a.rank().corr(p.b.rank()))


def test_global_positions_total_order(spark):
    df = spark.range(2000).select(((F.col("id") * 7919) % 2000).alias("k"))
    out = global_positions(df.repartition(11), [F.col("k")]).collect()
    assert sorted((r["position"], r["k"]) for r in out) == [(i + 1, i) for i in range(2000)]


def test_density_within_one_percent_of_exact(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(50, 10, size=3000).round(3)
    df = spark.createDataFrame([(int(i % 2), float(v)) for i, v in enumerate(vals)], "g int, v double")
    out = distributions.grouped_density(df, "g", "v").collect()
    for g in (0, 1):
        x = vals[np.arange(len(vals)) % 2 == g]
        h = x.std(ddof=1) * len(x) ** (-0.2)
        for r in (r for r in out if r["g"] == g):
            exact = np.exp(-0.5 * ((r["x"] - x) / h) ** 2).sum() / (len(x) * h * np.sqrt(2 * np.pi))
            assert r["density"] == pytest.approx(exact, rel=0.01)


def test_approx_distinct_close_to_exact(spark, sf001):
    from prepkit.sources.tables import read_table

    props = read_table(spark, sf001, "properties_2017")
    exact = {r[0]: r[1] for r in profile.distinct_counts(props).collect()}
    approx = {r[0]: r[1] for r in profile.approx_distinct_counts(props).collect()}
    for c, n in exact.items():
        if n <= 1:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.1 * n


def test_joint_distribution_marginals_sum_to_rows(spark):
    df = spark.createDataFrame([(i % 2, float(i % 17), float(i % 11)) for i in range(300)], "g int, x double, y double")
    out = distributions.joint_distribution(df, "g", "x", "y", bins=10)
    cells = out.filter("x_bin IS NOT NULL AND y_bin IS NOT NULL").groupBy("g").agg(F.sum("count").alias("n"))
    assert {r["g"]: r["n"] for r in cells.collect()} == {0: 150, 1: 150}
    xm = out.filter("y_bin IS NULL").groupBy("g").agg(F.sum("count").alias("n"))
    assert {r["g"]: r["n"] for r in xm.collect()} == {0: 150, 1: 150}


def test_a_long_row_covers_few_stretches_of_time(spark):
    lasting = spark.range(38).select(F.pow(F.lit(2.0), F.col("id")).alias("s")).unionByName(spark.range(1).select(F.lit(0.0).alias("s")))
    found = lasting.select("s", stretch_level(F.col("s")).alias("level")).collect()
    month = 30 * 86_400
    assert max(r["s"] / (month * MOST_STRETCHES ** r["level"]) for r in found) <= MOST_STRETCHES
    assert all(r["level"] == 0 for r in found if r["s"] <= MOST_STRETCHES * month)


def test_overlapping_rows_of_any_length_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    begins = pd.Timestamp("2001-01-01") + pd.to_timedelta(rng.integers(0, 3_000, 240), "D")
    ends = begins + pd.to_timedelta(rng.choice([0, 1, 45, 250, 2_000, 20_000, -3], 240), "D")
    keys = [None if i % 17 == 0 else 1 if i % 3 else i % 7 for i in range(240)]
    rows = [(k, i, a.to_pydatetime(), None if i % 19 == 0 else b.to_pydatetime()) for i, (k, a, b) in enumerate(zip(keys, begins, ends))]
    rows += rows[:20]
    spans = spark.createDataFrame(rows, "k long, id long, a timestamp_ntz, b timestamp_ntz")
    expected = sorted((x[0], x[1], y[1], max(x[2], y[2]), min(x[3], y[3])) for x in rows for y in rows
                      if x[0] is not None and x[0] == y[0] and x[1] < y[1] and x[3] and y[3]
                      and x[2] <= x[3] and y[2] <= y[3] and x[2] <= y[3] and y[2] <= x[3])
    assert sorted(map(tuple, overlapping_pairs(spans, "k", "id", "a", "b").collect())) == expected and expected
    assert overlapping_pairs(spans.filter("k = 99"), "k", "id", "a", "b").count() == 0
