"""Shopper jobs: cached acquire, outlier removal, encoding, exact-size splits, scaling,
segmentation with k-means, and the tests and charts that describe the segments."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.columns import prefix_label
from prepkit.operators import distributions, features, hypothesis, kmeans, outliers, relational
from prepkit.session import checkpoint_dir
from prepkit.sources.cache import cached_acquire
from prepkit.sources.tables import read_table

SPLIT_SEED = 123
KMEANS_SEED = 42
# Columns filtered in this order, each against the fences of annual income.
OUTLIER_COLS = ["age", "spending_score", "annual_income"]
SCALED = ["age", "annual_income", "spending_score"]
SEGMENT_FEATURES = ["annual_income", "spending_score"]
SEGMENT_KS = list(range(2, 11))
# Right-closed age bin edges and the single interval kept by the bin filter.
AGE_EDGES = [0, 20, 30, 40, 50, 60, 70]
AGE_INTERVAL = (0, 40)


def default_cache_path(spark: SparkSession, base_dir: str, table: str = "mall_customers") -> str:
    """A cache location in the shared checkpoint folder, one per source folder."""
    digest = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/acquire-cache/{table}-{digest}"


def acquire_shoppers(spark: SparkSession, base_dir: str, cache_path: str | None = None) -> DataFrame:
    """The shopper table through the cache (the source is read only on a miss)."""
    return cached_acquire(spark, lambda: read_table(spark, base_dir, "mall_customers"),
                          cache_path or default_cache_path(spark, base_dir))


def cached_acquire_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquire_shoppers(spark, base_dir)


def wrangle_shoppers(shoppers: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Income-anchored outlier removal, ``is_male`` from the trimmed, case-folded gender,
    and an exact-size 60/20/20 split keyed on ``customer_id``."""
    kept = outliers.remove_outliers(shoppers, OUTLIER_COLS, 1.5, fence_col="annual_income")
    enc = kept.withColumn("is_male", F.coalesce((F.lower(F.trim("gender")) == "male").cast("int"), F.lit(0))) \
        .drop("gender")
    split = features.split_three_way(enc, seed=seed, cols=["customer_id"])
    return split.select("customer_id", "age", "annual_income", "spending_score", "is_male", "split")


def customer_wrangle(spark: SparkSession, base_dir: str) -> DataFrame:
    return wrangle_shoppers(acquire_shoppers(spark, base_dir))


def filter_expr(spark: SparkSession, base_dir: str, expression: str = "is_male == 1") -> DataFrame:
    """Cleaned shoppers for whom a condition given as text is true."""
    return relational.filter_expr(customer_wrangle(spark, base_dir), expression).drop("split")


def customer_parts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train, validate and test shoppers as three DataFrames."""
    return features.split_parts(customer_wrangle(spark, base_dir))


def min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, income and score scaled with limits fitted on the training split only."""
    prepared = customer_wrangle(spark, base_dir)
    model = features.fit_min_max(prepared.filter(F.col("split") == "train"), SCALED)
    return model.transform(prepared).select("customer_id", *SCALED, "is_male", "split")


def bin_by_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    shoppers = read_table(spark, base_dir, "mall_customers")
    return features.bin_by_edges(shoppers, "age", AGE_EDGES).select(
        "customer_id", "age", "bin_index", "bin_lower", "bin_upper", "label")


def filter_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    shoppers = read_table(spark, base_dir, "mall_customers")
    return shoppers.filter(features.in_interval("age", *AGE_INTERVAL))


def joint_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.joint_distribution(customer_wrangle(spark, base_dir), "is_male", "annual_income",
                                            "spending_score", bins=10)


def grouped_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.grouped_density(customer_wrangle(spark, base_dir), "is_male", "spending_score")


def spending_gender_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-variance test of spending score by gender, then the t-test it selects."""
    shoppers = customer_wrangle(spark, base_dir)
    return hypothesis.variance_checked_t_test(shoppers, "spending_score", F.col("is_male") == 0, F.col("is_male") == 1)


def _scaled_train(spark: SparkSession, base_dir: str):
    train = customer_wrangle(spark, base_dir).filter(F.col("split") == "train").drop("split")
    scaler = features.fit_min_max(train, SEGMENT_FEATURES)
    return train, scaler.transform(train), scaler


def _segment_models(spark: SparkSession, base_dir: str, ks=SEGMENT_KS):
    train, scaled, scaler = _scaled_train(spark, base_dir)
    models = kmeans.fit_kmeans(scaled, SEGMENT_FEATURES, ks, seed=KMEANS_SEED)
    return train, scaled, scaler, models


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """(customer_id, k, cluster) for training shoppers at every k from 2 to 10."""
    _, scaled, _, models = _segment_models(spark, base_dir)
    return kmeans.assign_many(scaled, models, ["customer_id"])


def customer_elbow(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, _, models = _segment_models(spark, base_dir)
    return spark.createDataFrame([(k, float(m.inertia)) for k, m in sorted(models.items())], "k int, inertia double")


def cluster_profile(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Size and unscaled mean age, income and score of each of ``k`` segments."""
    train, scaled, _, models = _segment_models(spark, base_dir, [k])
    labels = models[k].assign(scaled).select("customer_id", "cluster")
    joined = train.join(labels, "customer_id")
    return joined.groupBy(prefix_label(F.col("cluster")).alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), F.avg("age").alias("age"), F.avg("annual_income").alias("annual_income"),
        F.avg("spending_score").alias("spending_score"))


def scaling_effect(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Counts of the raw-feature labelling against the scaled-feature labelling."""
    train, scaled, _, models = _segment_models(spark, base_dir, [k])
    raw_model = kmeans.fit_kmeans(train, SEGMENT_FEATURES, [k], seed=KMEANS_SEED)[k]
    raw = raw_model.assign(train, "raw_cluster").select("customer_id", "raw_cluster")
    sc = models[k].assign(scaled, "scaled_cluster").select("customer_id", "scaled_cluster")
    return raw.join(sc, "customer_id").groupBy("raw_cluster", "scaled_cluster").agg(F.count(F.lit(1)).alias("count"))


def cluster_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training shopper at each k with its cluster label and the cluster centre, both
    in original income and score units (the points and centres of the segment charts)."""
    train, scaled, scaler, models = _segment_models(spark, base_dir)
    labels = kmeans.assign_many(scaled, models, ["customer_id"])
    centres = []
    for k, m in models.items():
        for j, c in enumerate(m.centers):
            lo_i, hi_i = scaler.mins["annual_income"], scaler.maxs["annual_income"]
            lo_s, hi_s = scaler.mins["spending_score"], scaler.maxs["spending_score"]
            centres.append((k, j, lo_i + c[0] * (hi_i - lo_i), lo_s + c[1] * (hi_s - lo_s)))
    cdf = spark.createDataFrame(centres, "k int, cluster int, centre_income double, centre_score double")
    pts = labels.join(train.select("customer_id", "annual_income", "spending_score"), "customer_id") \
        .join(cdf, ["k", "cluster"])
    return pts.select("k", prefix_label(F.col("cluster")).alias("cluster"), "customer_id", "annual_income",
                      "spending_score", "centre_income", "centre_score")


def hierarchical_clusters(spark: SparkSession, base_dir: str, max_leaves: int = 10) -> DataFrame:
    """Top-down splits of the scaled training shoppers into up to ten segments: one row per
    node with its parent, depth, the leaf count after its split, size, within-cluster sum of
    squares and centre (scaled units)."""
    _, scaled, _ = _scaled_train(spark, base_dir)
    nodes = kmeans.bisecting_hierarchy(scaled, SEGMENT_FEATURES, max_leaves, seed=KMEANS_SEED)
    rows = [(n["node_id"], n["parent_id"], n["depth"], n["leaves"], n["size"], n["sse"], *map(float, n["centre"]))
            for n in nodes]
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, leaves int, size bigint, sse double, "
                                       "annual_income double, spending_score double")


# --- reference SQL (DuckDB) for the tests ------------------------------------------------

YOUNG_SHOPPERS_SQL = "SELECT * FROM mall_customers WHERE age > 0 AND age <= 40"

AGE_BINS_SQL = """
WITH b AS (SELECT customer_id, age,
  CASE WHEN age > 0 AND age <= 20 THEN 0 WHEN age > 20 AND age <= 30 THEN 1 WHEN age > 30 AND age <= 40 THEN 2
       WHEN age > 40 AND age <= 50 THEN 3 WHEN age > 50 AND age <= 60 THEN 4 WHEN age > 60 AND age <= 70 THEN 5 END
  AS bin_index FROM mall_customers)
SELECT customer_id, age, CAST(bin_index AS INTEGER) AS bin_index,
       CASE WHEN bin_index IS NOT NULL THEN CAST(([0, 20, 30, 40, 50, 60])[bin_index + 1] AS DOUBLE) END AS bin_lower,
       CASE WHEN bin_index IS NOT NULL THEN CAST(([20, 30, 40, 50, 60, 70])[bin_index + 1] AS DOUBLE) END AS bin_upper,
       CASE WHEN bin_index IS NOT NULL
            THEN (['(0, 20]', '(20, 30]', '(30, 40]', '(40, 50]', '(50, 60]', '(60, 70]'])[bin_index + 1] END AS label
FROM b
"""

CACHED_SHOPPERS_SQL = "SELECT * FROM mall_customers"
