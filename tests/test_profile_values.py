"""Profiles, cleaning rules and clusters of small tables whose whole result is known."""

from collections import defaultdict
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from prepkit.functions.columns import date_text_to_int
from prepkit.operators import distributions, features, hypothesis, missing, profile
from prepkit.operators.quantiles import saved_values
from prepkit.plans import shoppers as sh
from prepkit.session import checkpoint_dir


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def gaps(spark):
    return spark.createDataFrame([(1.0, "x", 1), (float("nan"), None, 1), (None, None, 2), (4.0, "y", None)],
                                 "a double, b string, c long")


def test_missing_cells_by_column_row_and_pattern(gaps):
    assert rows_of(missing.nulls_by_column(gaps)) == [("a", 2, 0.5), ("b", 2, 0.5), ("c", 1, 0.25)]
    assert rows_of(missing.nulls_by_row(gaps)) == [(2, 2, pytest.approx(2 / 3)), (1, 1, pytest.approx(1 / 3)), (0, 1, 0.0)]
    assert sorted(rows_of(missing.null_patterns(gaps))) == [("", 0, 1), ("a,b", 2, 2), ("c", 1, 1)]


def test_column_info_counts_values(gaps):
    assert rows_of(profile.column_info(gaps)) == [(1, "a", "double", 2, 4), (2, "b", "string", 2, 4), (3, "c", "bigint", 3, 4)]


def test_dates_as_whole_numbers(spark):
    dates = spark.createDataFrame([("2017-01-31",), (None,)], "d string")
    assert rows_of(dates.select(date_text_to_int(F.col("d")))) == [(20170131,), (None,)]


def test_statistics_of_columns(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (4, float("nan")), (None, None)], "n long, `odd.name` double")
    assert rows_of(profile.describe(df)) == [
        ("n", 4, 2.5, pytest.approx((5 / 3) ** 0.5), 1.0, 1.75, 2.5, 3.25, 4.0), ("odd.name", 0, *[None] * 7)]


def test_statistics_read_a_saved_table_in_place_and_settled_columns_once(spark, tmp_path, monkeypatch):
    rows = [(i % 2, None if i % 5 == 0 else i * 1.37, None) for i in range(20_000)]
    spark.createDataFrame([*rows, *rows], "few long, many double, none double").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    expected, passes = rows_of(profile.describe(table)), []

    def read(df, cols, saved):
        passes.append(cols)
        return saved_values(df, cols, saved)

    def refuse(*args):
        raise AssertionError("the table is already saved")
    monkeypatch.setattr(profile, "saved_values", read)
    monkeypatch.setattr(profile, "save_table", refuse)
    assert rows_of(profile.describe(table, saved=True)) == [(a, n, *map(pytest.approx, x)) if n else (a, n, *x)
                                                            for a, n, *x in expected]
    assert expected[0][:2] == ("few", 40_000) and expected[1][:2] == ("many", 32_000) and expected[2] == ("none", 0, *[None] * 7)
    assert passes[0] == ["few", "many", "none"] and passes[1:] and all(p == ["many"] for p in passes[1:])


def test_summary_writes_every_value_in_the_form_of_its_type(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (2, 2.0, None), (3, None, "b")], "n long, x double, t string")
    found = defaultdict(dict)
    for section, attribute, item, value in rows_of(profile.summarize(df)):
        found[section, attribute][item] = value
    statistics = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    assert found == {
        ("shape", ""): {"rows": "3", "columns": "3"},
        ("info", "n"): {"data_type": "bigint", "non_null": "3"},
        ("info", "x"): {"data_type": "double", "non_null": "2"},
        ("info", "t"): {"data_type": "string", "non_null": "2"},
        ("distinct", "n"): {"n_distinct": "3"}, ("distinct", "x"): {"n_distinct": "1"}, ("distinct", "t"): {"n_distinct": "2"},
        ("describe", "n"): dict(zip(statistics, ["3", "2.0", "1.0", "1.0", "1.5", "2.0", "2.5", "3.0"])),
        ("describe", "x"): dict(zip(statistics, ["2", "2.0", "0.0", *["2.0"] * 5])),
        ("values", "n"): {"1": "1", "2": "1", "3": "1"},
        ("values", "x"): {"2.0": "2", "null": "1"},
        ("values", "t"): {"a": "1", "b": "1", "null": "1"},
    }


def test_summary_counts_different_values_without_caching_the_table(spark, monkeypatch):
    df = spark.sql("""select * from values (1L, 0.0D, 1.50, true, date'2020-01-01', array('a, b')), (1L, -0.0D, 1.5, false, null, array('a', 'b')),
                      (2L, double('nan'), 2.5, true, date'2020-01-02', null) as t(n, x, m, b, d, a)""")

    def refuse(*args):
        raise AssertionError("a cached table spills to disk")
    monkeypatch.setattr(type(df), "persist", refuse)
    found = {r["attribute"]: r["value"] for r in profile.summarize(df, max_distinct=0).filter("section = 'distinct'").collect()}
    assert found == {"n": "2", "x": "1", "m": "2", "b": "2", "d": "2", "a": "2"}


def test_equal_quartile_edges_give_the_lowest_bin(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (2.0,), (3.0,), (None,)], "x double")
    assert sorted(rows_of(features.quantile_bins(df, "x")), key=repr) == [(1.0, 1)] * 3 + [(2.0, 3), (3.0, 4), (None, None)]


def test_boxes_and_intervals_of_groups(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [(None, 7.0), ("b", None)], "g string, x double")
    assert sorted(rows_of(distributions.grouped_box_stats(df, "g", "x")), key=repr) == [
        ("a", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), (None, 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0)]
    pairs = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", None)], "g string, x double")
    assert sorted(rows_of(distributions.group_mean_ci(pairs, [F.col("g")], "x").select("g", "n", "mean", "ci_low", "ci_high"))) == [
        ("a", 2, 2.0, pytest.approx(0.04), pytest.approx(3.96)), ("b", 1, 5.0, None, None)]


def test_variance_between_three_groups(spark):
    rows = [(g, float(v)) for g, first in (("a", 1), ("b", 2), ("c", 5)) for v in range(first, first + 3)]
    df = spark.createDataFrame(rows + [(None, 9.0), ("a", None)], "g string, x double")
    # squares: 26 between and 6 within the groups; with two groups more than one, p has a closed form
    assert rows_of(hypothesis.one_way_anova(df, "g", "x")) == [(3, 9, pytest.approx(13), 2.0, 6.0, pytest.approx((1 + 13 / 3) ** -3))]


def test_sparse_columns_go_before_sparse_rows(spark):
    df = spark.createDataFrame([(1, 1, 1, 1), (2, None, None, None), (3, 3, None, None), (None, 4, 4, None)],
                               "a long, b long, c long, d long")
    kept = missing.handle_missing(df)
    assert kept.columns == ["a", "b", "c"]
    assert sorted(rows_of(kept), key=repr) == [(1, 1, 1), (3, 3, None), (None, 4, 4)]


@pytest.fixture(scope="module")
def five_groups(spark, tmp_path_factory):
    """A folder with shoppers in five groups far from each other."""
    folder = str(tmp_path_factory.mktemp("shoppers"))
    places = [(20, 20), (20, 80), (50, 50), (80, 20), (80, 80)]
    rows = [(100 * g + i, "Male", 30 + i, income + i % 3, score + i % 2) for g, (income, score) in enumerate(places) for i in range(12)]
    spark.createDataFrame(rows, "customer_id long, gender string, age long, annual_income long, spending_score long") \
        .write.parquet(f"{folder}/mall_customers.parquet")
    return folder


def test_clusters_of_shoppers_are_their_groups(spark, five_groups):
    groups = defaultdict(list)
    for r in sh.customer_wrangle(spark, five_groups).filter("split = 'train'").collect():
        groups[r.customer_id // 100].append((r.age, r.annual_income, r.spending_score))
    means = {(len(g), *(round(sum(c) / len(g), 9) for c in zip(*g))) for g in groups.values()}
    profiles = sh.cluster_profile(spark, five_groups).collect()
    assert {(r["size"], *(round(r[c], 9) for c in ("age", "annual_income", "spending_score"))) for r in profiles} == means
    assert sorted(r["count"] for r in sh.scaling_effect(spark, five_groups).collect()) == sorted(map(len, groups.values()))
    points = sh.cluster_scatter(spark, five_groups).filter("k = 5").collect()
    assert len(points) == sum(map(len, groups.values()))
    for p in points:
        _, income, score = zip(*groups[p.customer_id // 100])
        assert p.centre_income == pytest.approx(sum(income) / len(income)) and p.centre_score == pytest.approx(sum(score) / len(score))


def test_a_cluster_needs_a_shared_folder():
    cluster = MagicMock()
    cluster.conf.get.return_value = cluster.sparkContext.getCheckpointDir.return_value = None
    cluster.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster)
