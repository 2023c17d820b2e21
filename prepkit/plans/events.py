"""Jobs on user events and orders: sessions, figures for ranges of days, orders open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.timelines import overlapping_pairs
from prepkit.session import scratch_path
from prepkit.sources.tables import read_table
from prepkit.sources.versions import VersionedTable
from prepkit.streaming.user_sessions import run_until_caught_up

# Sizes of the stored summaries: about 0.8% error for users, and 0.2% of all ranks for values.
USERS_LOG_SIZE = 14
VALUES_SIZE = 1_600


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of all events, merged from a stream into a table in the shared scratch folder."""
    return run_until_caught_up(spark, base_dir, scratch_path(spark, "user-sessions"), "events.parquet").current()


class DailySummaries:
    """One small row per day, from which the figures of any range of days are merged."""

    def __init__(self, spark: SparkSession, root: str):
        self.days = VersionedTable(spark, root, "day date, events long, users binary, n_values long, measured binary")

    def add(self, events: DataFrame) -> None:
        """Summarize every day in ``events``, which must hold all events of these days."""
        rows = events.filter("ts is not null").select(F.to_date("ts").alias("day"), "user_id", "value")
        self.days.publish(rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", USERS_LOG_SIZE).alias("users"),
            F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", VALUES_SIZE).alias("measured"))
            .withColumn("part", F.unix_date("day")))

    def add_day(self, events: DataFrame, day: str) -> None:
        """Summarize one day. The condition on ``ts`` reaches the scan, so other days are not read."""
        start = F.lit(day).cast("timestamp_ntz")
        self.add(events.filter((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY"))))

    def report(self, ranges: DataFrame) -> DataFrame:
        """Events, distinct users and typical values for each (first_day, last_day)."""
        covered = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
        merged = covered.join(self.days.current(), "day").groupBy("first_day", "last_day").agg(
            F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"), F.sum("n_values").alias("n"),
            F.kll_merge_agg_double("measured").alias("measured"))
        quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("measured", F.lit(q))).alias(f"q{q * 100:.0f}")
                     for q in (0.5, 0.95)]
        return ranges.join(merged, ["first_day", "last_day"], "left").select(
            "first_day", "last_day", F.coalesce("events", F.lit(0)).alias("events"),
            F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("distinct_users"), *quantiles)


def event_ranges(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Figures for the ``days`` days up to each day, merged from stored daily summaries."""
    summaries = DailySummaries(spark, scratch_path(spark, "daily-summaries"))
    summaries.add(read_table(spark, base_dir, "events"))
    span = summaries.days.current().agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null")
    last = span.select(F.explode(F.sequence("a", "b")).alias("last_day"))
    return summaries.report(last.select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day"))


def overlapping_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's orders that were open at the same time, from order date to last shipment."""
    shipped = read_table(spark, base_dir, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")) \
        .agg(F.max("l_shipdate").alias("shipped"))
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate").join(shipped, "o_orderkey")
    return overlapping_pairs(orders, "o_custkey", "o_orderkey", "o_orderdate", "shipped").select(
        "o_custkey", F.col("first").alias("first_orderkey"), F.col("second").alias("second_orderkey"),
        F.col("start").alias("overlap_start"), F.col("end").alias("overlap_end"))


OPEN_TOGETHER_SQL = """
WITH open AS (
  SELECT o_orderkey, o_custkey, o_orderdate AS a, max(l_shipdate) AS b FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  GROUP BY ALL HAVING o_orderdate <= max(l_shipdate))
SELECT x.o_custkey, x.o_orderkey AS first_orderkey, y.o_orderkey AS second_orderkey,
       greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM open x JOIN open y ON x.o_custkey = y.o_custkey AND x.o_orderkey < y.o_orderkey AND x.a <= y.b AND y.a <= x.b
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 6 HOUR AS goes_on FROM e),
n AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM n GROUP BY user_id, session
"""
