"""Small inputs with answers worked out by hand or by the textbook formulas."""

import math

import pytest
from pyspark.sql import functions as F

from prepkit.functions.special import f_upper_p, t_two_sided_p
from prepkit.operators import distributions, features, hypothesis, missing, outliers
from prepkit.operators.quantiles import exact_quantiles, exact_quantiles_long, quantile_values


def test_interpolated_quartile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "x double")
    assert quantile_values(df, "x", [0.25]) == [1.75]


def test_quantiles_match_sorted_values(spark):
    import numpy as np

    vals = np.random.default_rng(3).normal(size=30_000).round(3)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], probs).collect()}
    for q in probs:
        assert got[q] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)


@pytest.mark.parametrize("vals", [
    [7.0] * 990 + [float(i) for i in range(10)],
    [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, 1e-9, -3.5, 2.0, float("inf")],
    [1.0 + i * 2.0 ** -52 for i in range(50)] + [1e9],
    [-float(i) for i in range(5000)],
    [42.0],
], ids=["one value fills 99%", "extremes", "neighbouring doubles", "all distinct", "single"])
def test_quantiles_of_uneven_values(spark, vals):
    df = spark.createDataFrame([("g", v) for v in vals] + [("g", None), ("g", float("nan")), ("h", 1.0)], "g string, v double")
    ordered, n = sorted(vals), len(vals)
    probs = [i / (n - 1) for i in range(0, n, max(1, n // 9))] if n > 1 else [0.0, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles_long(df, ["g"], "v", probs).filter("g = 'g'").collect()}
    for q in probs:
        at = q * (n - 1)
        low = math.floor(at)
        want = ordered[low] if at == low else ordered[low] + (at - low) * (ordered[low + 1] - ordered[low])
        assert got[q] == want


def test_correlation_with_ties(spark):
    # Ranks of x: 1.5, 1.5, 3, 4, 5; of y: 1, 2.5, 2.5, 5, 4.
    rows = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 9.0), (4.0, 4.0), (None, 1.0), (5.0, None)]
    got = hypothesis.correlation(spark.createDataFrame(rows, "x double, y double"), [("x", "y"), ("x", "x")]).collect()
    assert [r["n"] for r in got] == [5, 6]
    assert got[0]["spearman"] == pytest.approx(7.75 / 9.5)
    assert got[1]["spearman"] == pytest.approx(1.0) and got[1]["pearson"] == pytest.approx(1.0)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "g string")
    row = missing.modes(df, ["g"]).first()
    assert (row["value"], row["count"]) == ("a", 2)


def test_sparse_threshold_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, None), (5, None)], "k int, x double")
    report, kept = missing.sparse_column_report(df, 0.5)
    assert report.filter("attribute = 'x'").first()["threshold"] == 2
    assert kept == ["k", "x"]


def test_remove_outliers_fences_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "x double")
    assert sorted(r[0] for r in outliers.remove_outliers(df, ["x"], 1.5).collect()) == [1, 2, 3, 4]
    const = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert outliers.remove_outliers(const, ["x"], 1.5).count() == 0
    box = distributions.box_stats(df, ["x"], whis=1.5).first()
    assert box["upper_whisker"] == 7.0 and box["outliers"] == 0


def test_cap_keeps_nulls(spark):
    df = spark.createDataFrame([(5.0,), (20.0,), (None,)], "x double")
    out = outliers.cap_values(df, "x", 10, "c").select("c").collect()
    assert [r[0] for r in out] == [5.0, 10.0, None]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 5, 6, 10, 11]], "x double")
    out = features.bin_by_edges(df, "x", [0, 5, 10]).orderBy("x").select("label").collect()
    assert [r[0] for r in out] == [None, "(0, 5]", "(5, 10]", "(5, 10]", None]


def test_one_hot_drops_first_category(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, c string")
    out = features.one_hot(df, "c").orderBy("id")
    assert out.columns == ["id", "b"]
    assert [r["b"] for r in out.collect()] == [1, 0, 0, 1]


def test_min_max_fit_on_train_not_clipped(spark):
    train = spark.createDataFrame([(10.0, 3.0), (20.0, 3.0)], "x double, c double")
    model = features.fit_min_max(train, ["x", "c"])
    other = spark.createDataFrame([(25.0, 3.0)], "x double, c double")
    row = model.transform(other).first()
    assert row["x"] == 1.5 and row["c"] == 0.0


def test_standard_scaler_uses_population_sigma(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    model = features.fit_standard(df, ["x"])
    vals = [r[0] for r in model.transform(df).orderBy("x").collect()]
    assert vals == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    back = [r[0] for r in model.inverse_transform(model.transform(df)).orderBy("x").collect()]
    assert back == pytest.approx([1.0, 2.0, 3.0])


def test_histogram_edges_are_explicit(spark):
    df = spark.createDataFrame([(i / 100.0,) for i in range(11)], "x double")
    h = distributions.histogram(df, ["x"], bins=20)
    nonempty = sorted(r["bin"] for r in h.filter("count > 0").collect())
    assert nonempty == [0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 19]
    assert h.agg(F.sum("count")).first()[0] == 11


A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10, 12]


@pytest.fixture(scope="module")
def two_groups(spark):
    rows = [("a", float(v)) for v in A] + [("b", float(v)) for v in B]
    return spark.createDataFrame(rows, "g string, x double")


def test_levene(two_groups):
    r = hypothesis.levene_test(two_groups, "x", F.col("g") == "a", F.col("g") == "b").first()
    assert r["w"] == pytest.approx(4.230174, abs=1e-6) and r["p"] == pytest.approx(0.069848, abs=1e-6)


def test_student_and_welch(two_groups):
    s = hypothesis.t_test(two_groups, "x", F.col("g") == "a", F.col("g") == "b", equal_var=True).first()
    assert (s["t"], s["df"]) == (pytest.approx(-2.215647, abs=1e-6), 9.0)
    assert s["p"] == pytest.approx(0.053946, abs=1e-6)
    w = hypothesis.t_test(two_groups, "x", F.col("g") == "a", F.col("g") == "b", equal_var=False).first()
    assert w["t"] == pytest.approx(-2.376354, abs=1e-6) and w["df"] == pytest.approx(6.972256, abs=1e-6)
    assert w["p"] == pytest.approx(0.049284, abs=1e-6)


def test_selected_t_test_follows_levene(two_groups):
    r = hypothesis.variance_checked_t_test(two_groups, "x", F.col("g") == "a", F.col("g") == "b").first()
    assert r["equal_var"] is True and r["df"] == 9.0


def test_small_groups_give_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, x double")
    r = hypothesis.t_test(df, "x", F.col("g") == "a", F.col("g") == "b", equal_var=True).first()
    assert r["t"] is None and r["p"] is None


def test_p_value_helpers():
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert f_upper_p(0.0, 1, 5) == 1.0
    assert math.isclose(t_two_sided_p(2.0, 1e6), 0.0455, abs_tol=1e-4)


def test_multi_key_join_null_rule(spark):
    from prepkit.operators.relational import multi_key_join

    a = spark.createDataFrame([(1, None, "x"), (2, 5, "y")], "k1 int, k2 int, va string")
    b = spark.createDataFrame([(1, None, "p"), (2, 5, "q")], "k1 int, k2 int, vb string")
    assert multi_key_join(a, b, ["k1", "k2"]).count() == 1
    merged = multi_key_join(a, b, ["k1", "k2"], null_keys_match=True)
    assert sorted(r["vb"] for r in merged.collect()) == ["p", "q"]
    assert merged.columns == ["k1", "k2", "va", "vb"]


def test_attach_sum_cast_and_expression_filter(spark):
    from prepkit.functions.columns import cast_columns
    from prepkit.operators.profile import column_sums
    from prepkit.operators.relational import attach_columns, filter_expr

    df = spark.createDataFrame([(1, "3"), (2, "x"), (3, None)], "k int, t string")
    extra = spark.createDataFrame([(1, 10.0)], "k int, z double")
    att = attach_columns(df, extra, "k").orderBy("k").collect()
    assert [r["z"] for r in att] == [10.0, None, None]
    assert column_sums(extra.filter("z > 100"), ["z"]).first()["total"] == 0
    lenient = cast_columns(df, {"t": "bigint"}, lenient=True).orderBy("k").collect()
    assert [r["t"] for r in lenient] == [3, None, None]
    assert filter_expr(df, "k >= 2").count() == 2


def test_relational_helpers(spark):
    from prepkit.operators import relational as R

    df = spark.createDataFrame([(1, 2.0, "2017-01-02"), (1, 3.0, "2017-01-05"), (1, 4.0, "2017-01-05"),
                                (2, None, "2017-02-01")], "`Sepal.Length` int, `Petal.Width` double, d string")
    assert R.normalize_names(df).columns == ["sepal_length", "petal_width", "d"]
    with pytest.raises(KeyError):
        R.drop_columns(df, ["nope"])
    assert R.drop_columns(df, ["nope", "d"], missing_ok=True).columns == ["Sepal.Length", "Petal.Width"]
    named = R.normalize_names(df)
    top = {r["sepal_length"]: r["d"] for r in R.latest_by_group_max(named, ["sepal_length"], "d").collect()}
    assert top == {1: "2017-01-05", 2: "2017-02-01"}
    latest = R.latest_rows_per_key(named, "sepal_length", "d", cutoff="2017-01-31")
    assert sorted(r["petal_width"] for r in latest.collect()) == [3.0, 4.0]
    one = R.latest_per_key(named, "sepal_length", "d", ties="one", tiebreak=["petal_width"])
    assert sorted((r["sepal_length"], r["petal_width"]) for r in one.collect())[0] == (1, 3.0)
