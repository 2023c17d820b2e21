"""Statistics over acquired and cleaned properties: quartile bins, encoding, the exact
split, grouped box plots and intervals, two-county tests, ANOVA and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import distributions, features, hypothesis
from prepkit.plans.property import property_acquire, property_wrangle
from prepkit.sources.tables import read_table

SPLIT_SEED = 123
COUNTY_A, COUNTY_B = 6037, 6059
CORRELATION_PAIRS = [("calculatedfinishedsquarefeet", "taxvaluedollarcnt"), ("bedroomcnt", "taxvaluedollarcnt"),
                     ("yearbuilt", "logerror")]


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    props = read_table(spark, base_dir, "properties_2017").select("id", "taxvaluedollarcnt")
    return features.quantile_bins(props, "taxvaluedollarcnt", "quartile")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """County of cleaned properties as 0/1 columns (first sorted county dropped)."""
    cleaned = property_wrangle(spark, base_dir).select("parcelid", "county")
    return features.one_hot(cleaned, "county")


def split_three_way(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned properties with an exact 60/20/20 train/validate/test label."""
    cleaned = property_wrangle(spark, base_dir)
    return features.split_three_way(cleaned, seed=SPLIT_SEED).select("parcelid", "logerror", "transactiondate", "split")


def property_parts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned train, validate and test properties as three DataFrames."""
    cleaned = property_wrangle(spark, base_dir)
    return features.split_parts(features.split_three_way(cleaned, seed=SPLIT_SEED))


def _sold(spark: SparkSession, base_dir: str) -> DataFrame:
    return property_acquire(spark, base_dir, descriptions=[]).filter(F.col("logerror").isNotNull())


def grouped_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.grouped_box_stats(_sold(spark, base_dir), "fips", "logerror", whis=1.5)


def group_mean_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    sold = _sold(spark, base_dir)
    month = F.month(F.try_to_date("transactiondate", "yyyy-MM-dd")).alias("month")
    return distributions.group_mean_ci(sold, [F.col("fips"), month], "logerror") \
        .select("fips", "month", "n", "mean", "ci_low", "ci_high")


def levene_test(spark: SparkSession, base_dir: str) -> DataFrame:
    acq = property_acquire(spark, base_dir, descriptions=[])
    return hypothesis.levene_test(acq, "logerror", F.col("fips") == COUNTY_A, F.col("fips") == COUNTY_B)


def student_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    acq = property_acquire(spark, base_dir, descriptions=[])
    return hypothesis.t_test(acq, "logerror", F.col("fips") == COUNTY_A, F.col("fips") == COUNTY_B, equal_var=True)


def welch_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    acq = property_acquire(spark, base_dir, descriptions=[])
    return hypothesis.t_test(acq, "logerror", F.col("fips") == COUNTY_A, F.col("fips") == COUNTY_B, equal_var=False)


def one_way_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.one_way_anova(property_acquire(spark, base_dir, descriptions=[]), "fips", "logerror")


def correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return hypothesis.correlation(property_acquire(spark, base_dir, descriptions=[]), CORRELATION_PAIRS)
