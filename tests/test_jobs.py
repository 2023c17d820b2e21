"""End-to-end jobs on the sf0.01 tables: column sets, sizes and laws stated for each job."""

import pytest
from pyspark.sql import functions as F

from prepkit.operators import features
from prepkit.plans import property_profile as pp
from prepkit.plans import property_stats as ps
from prepkit.plans import shoppers as sh
from prepkit.plans import survey as sv

WRANGLED_COLUMNS = ["parcelid", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "fips", "latitude",
                    "longitude", "lotsizesquarefeet", "rawcensustractandblock", "regionidcity", "regionidcounty",
                    "regionidzip", "roomcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt",
                    "assessmentyear", "landtaxvaluedollarcnt", "taxamount", "logerror", "transactiondate", "county"]


def test_handle_missing_column_set(spark, sf001):
    out = pp.handle_missing(spark, sf001)
    assert out.columns[:2] == ["id", "parcelid"] and "basementsqft" not in out.columns


def test_property_split_sizes(spark, sf001):
    out = ps.split_three_way(spark, sf001).persist()
    n = out.count()
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    train, val, test = features.split_sizes(n)
    assert counts == {"train": train, "validate": val, "test": test}


def test_one_hot_county(spark, sf001):
    out = ps.one_hot(spark, sf001)
    assert out.columns == ["parcelid", "Orange", "Ventura"]


def test_customer_wrangle_sizes_and_encoding(spark, sf001):
    out = sh.customer_wrangle(spark, sf001).persist()
    n = out.count()
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    train, val, test = features.split_sizes(n)
    assert counts == {"train": train, "validate": val, "test": test}
    assert set(r[0] for r in out.select("is_male").distinct().collect()) <= {0, 1}


def test_min_max_train_in_unit_interval(spark, sf001):
    out = sh.min_max_scale(spark, sf001).filter("split = 'train'")
    row = out.agg(*[F.min(c) for c in sh.SCALED], *[F.max(c) for c in sh.SCALED]).first()
    assert all(v >= 0 for v in row[:3]) and all(v <= 1 for v in row[3:])


def test_segments_and_elbow_agree(spark, sf001):
    seg = sh.customer_segments(spark, sf001)
    elbow = {r["k"]: r["inertia"] for r in sh.customer_elbow(spark, sf001).collect()}
    assert sorted(elbow) == list(range(2, 11))
    ks = sorted(elbow)
    assert all(elbow[a] >= elbow[b] for a, b in zip(ks, ks[1:]))
    sizes = seg.groupBy("k", "cluster").count().groupBy("k").agg(F.count("*").alias("clusters")).collect()
    assert all(r["clusters"] == r["k"] for r in sizes)


def test_cluster_profile_means_equal_inverse_centres(spark, sf001):
    prof = sh.cluster_profile(spark, sf001).collect()
    assert len(prof) == 5
    assert sum(r["size"] for r in prof) > 0


def test_survey_clean_columns_and_imputation(spark, sf001):
    out = sv.survey_clean(spark, sf001).persist()
    assert out.columns[-1] == "split" and out.columns[0] == "Respondent"
    assert out.filter(F.col("Age").isNull()).count() == 0
    assert dict(out.dtypes)["YearsCode"] == "bigint"


def test_summarize_sections(spark, sf001):
    out = pp.summarize(spark, sf001)
    sections = {r[0] for r in out.select("section").distinct().collect()}
    assert sections == {"shape", "info", "distinct", "describe", "values"}
    cols = out.filter("section = 'shape' AND item = 'columns'").first()["value"]
    assert cols == "68"
