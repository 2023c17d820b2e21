"""Inputs that a limit or a shortcut would get wrong, and jobs checked on rows made up here."""

import datetime

import pytest
from pyspark.sql import functions as F

from prepkit.operators import features, profile
from prepkit.plans import property_profile as pp
from prepkit.plans import shoppers as sh
from prepkit.plans import survey as sv
from prepkit.sources.files import csv_scan
from prepkit.sources.tables import LOOKUPS


def test_one_hot_has_a_column_for_each_of_many_categories(spark):
    df = spark.range(1100).select("id", F.format_string("c%04d", "id").alias("c"))
    encoded = features.one_hot(df, "c")
    assert encoded.columns[1:] == [f"c{i:04d}" for i in range(1, 1100)]


def test_crosstab_fills_every_combination_of_many_values(spark):
    df = spark.range(10_001).select((F.col("id") % 2).alias("a"), F.col("id").alias("b"))
    counts = profile.crosstab(df, "a", "b")
    assert counts.agg(F.count("*"), F.sum("count")).first()[:] == (20_002, 10_001)


def test_approximate_distinct_counts_see_empty_text(spark):
    df = spark.createDataFrame([("", None), ("", None)], "a string, b string")
    assert {r[0]: r[1] for r in profile.approx_distinct_counts(df).collect()} == {"a": 1, "b": 0}


def test_csv_columns_are_whole_numbers_or_text(spark, tmp_path):
    path = str(tmp_path / "in.csv")
    with open(path, "w") as f:
        f.write("n,price,day,flag,name\n1,1.5,2017-01-02,true, x\n,2,2017-01-03,false,\n")
    df = csv_scan(spark, path)
    assert [t for _, t in df.dtypes] == ["bigint", "string", "string", "string", "string"]
    assert df.first()[:] == (1, "1.5", "2017-01-02", "true", " x")


@pytest.mark.parametrize("job", [pp.single_unit_lenient, sh.filter_bin])
def test_filters_reach_the_scan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().toString()
    assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan


@pytest.fixture(scope="module")
def homes(spark, tmp_path_factory):
    """Two homes of which one was sold twice and entered twice, and codes for some of them."""
    base = str(tmp_path_factory.mktemp("homes"))
    keys = ", ".join(f"{key} long" for _, key, _ in LOOKUPS)
    homes = [(1, 10, 5.0, 6.0, *[1] * 7), (2, 20, 5.0, 6.0, *[None] * 7), (3, 30, None, 6.0, *[1] * 7)]
    spark.createDataFrame(homes, f"id long, parcelid long, latitude double, longitude double, {keys}") \
        .write.parquet(f"{base}/properties_2017.parquet")
    sales = [(10, 0.1, "2017-03-01"), (10, 0.1, "2017-05-01"), (10, 0.2, "2017-02-01"), (10, 0.3, "2018-01-02"),
             (20, 0.4, "2017-01-01"), (20, 0.4, "2017-01-01"), (30, 0.5, "2017-01-01"), (40, 0.6, "2017-01-01")]
    spark.createDataFrame(sales, "parcelid long, logerror double, transactiondate string") \
        .write.parquet(f"{base}/predictions_2017.parquet")
    for table, key, description in LOOKUPS:
        spark.createDataFrame([(1, table)], f"{key} long, {description} string").write.parquet(f"{base}/{table}.parquet")
    deliveries = [(7, 1, 20, 0.5, "2017-01-01"), (8, 1, 20, None, "2017-02-30"), (9, 1, None, 0.5, "2017-01-01")]
    spark.createDataFrame(deliveries, "line_id long, batch_no long, parcelid long, logerror double, transactiondate string") \
        .write.parquet(f"{base}/sale_deliveries.parquet")
    return base


def test_year_quarantine_keeps_original_text(spark, tmp_path):
    schema = "Respondent long, Age1stCode string, YearsCode string, YearsCodePro string"
    spark.createDataFrame([(1, "10", "Older than 85", None), (2, "ten", "5", "1")], schema).write.parquet(f"{tmp_path}/dev_survey.parquet")
    spark.createDataFrame([(3, "10", " 5", None)], schema).write.parquet(f"{tmp_path}/paper_survey.parquet")
    rows = sorted(map(tuple, sv.year_quarantine(spark, str(tmp_path)).collect()))
    assert rows == [("dev_survey", 2, "ten", "5", "1"), ("paper_survey", 3, "10", " 5", None)]


def test_filter_text_splits_shoppers(spark, sf001):
    both = [sh.filter_expr(spark, sf001, f"is_male == {v}").count() for v in (0, 1)]
    assert min(both) > 0 and sum(both) == sh.customer_wrangle(spark, sf001).count()
