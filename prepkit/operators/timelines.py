"""Joins and groupings along time that need neither a range join nor one task per key.

Rows are first reduced to the distinct moments or stretches of time of each key. Their number is bounded by
the time that the table covers, however many rows a key has, and only they are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.session import save_table

BUCKET_DAYS = 30
# A row that lasts longer than so many stretches is entered into stretches so many times as long.
MOST_STRETCHES = 8


def previous_dates(left: DataFrame, right: DataFrame, key: str, date: str, name: str) -> DataFrame:
    """(key, date, name): for each key and date of ``left``, the key's last earlier date in ``right``."""
    asked = left.select(key, date, F.lit(None).cast("date").alias("_known")).filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    known = right.select(key, date, F.col(date).alias("_known")).filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    days = asked.unionByName(known).groupBy(key, date).agg(
        F.max("_known").alias("_known"), F.max(F.col("_known").isNull()).alias("_asked"))
    before = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn(name, F.max("_known").over(before)).filter(F.col("_asked") & F.col(name).isNotNull()) \
        .select(key, date, name)


def stretch_level(seconds: Column, days: int = BUCKET_DAYS) -> Column:
    """The level of the stretches into which a row that lasts ``seconds`` is entered. Those of level 0 last
    ``days`` days, those of each further level ``MOST_STRETCHES`` times as long as the ones before."""
    # The logarithm of no duration is null, which greatest() leaves out.
    return F.greatest(F.lit(0), F.ceil(F.log(float(MOST_STRETCHES), seconds / (days * 86_400))) - 1).cast("int")


def overlapping_pairs(spans: DataFrame, key: str, id_col: str, start: str, end: str, days: int = BUCKET_DAYS) -> DataFrame:
    """(key, first, second, start, end) of every two rows of a key that share a moment, borders included.

    The row that starts later starts within the other. So the earlier row is entered into all stretches of
    time that it covers and the later one only into that of its start, where they meet exactly once.

    Stretches last ``days`` days, and longer for longer rows, so no row covers more than a few of them. The
    later row is entered once for each level of stretches in use; these are one or two for rows of similar
    length, and few for any. The valid rows are saved, since both sides and the list of levels need them.
    """
    def seconds(moment: str) -> Column:
        return F.unix_seconds(F.col(moment).cast("timestamp"))

    def bucket(moment: str) -> Column:
        return F.floor(seconds(moment) / (days * 86_400 * F.pow(F.lit(MOST_STRETCHES), F.col("_level"))))

    valid = save_table(spans.filter(F.col(key).isNotNull() & (F.col(start) <= F.col(end))).select(
        key, id_col, start, end, stretch_level(seconds(end) - seconds(start), days).alias("_level")), "spans")
    levels = F.array(*[F.lit(r["_level"]) for r in valid.select("_level").distinct().collect()]).cast("array<int>")

    earlier = valid.select(F.col(key), F.col(id_col).alias("_a"), F.col(start).alias("_start"), F.col(end).alias("_end"),
                           "_level", F.explode(F.sequence(bucket(start), bucket(end))).alias("_bucket"))
    later = valid.drop("_level").withColumn("_level", F.explode(levels)).select(
        F.col(key), F.col(id_col).alias("_b"), F.col(start).alias("_begins"), F.col(end).alias("_ends"),
        "_level", bucket(start).alias("_bucket"))
    order = (F.col("_start") < F.col("_begins")) | ((F.col("_start") == F.col("_begins")) & (F.col("_a") < F.col("_b")))
    return earlier.join(later, [key, "_level", "_bucket"]).filter((F.col("_begins") <= F.col("_end")) & order).select(
        key, F.least("_a", "_b").alias("first"), F.greatest("_a", "_b").alias("second"),
        F.col("_begins").alias("start"), F.least("_end", "_ends").alias("end"))


def sessions(events: DataFrame, user: str, moment: str, event: str, gap_seconds: int) -> DataFrame:
    """(user, session_start, session_end, events): runs of a user's events no more than ``gap_seconds`` apart,
    with their number of distinct events.

    Events of one user within a stretch of ``gap_seconds`` are always in one session, so such stretches are
    put in order instead of events.
    """
    rows = events.filter(F.col(user).isNotNull() & F.col(moment).isNotNull()) \
        .withColumn("_stretch", F.floor(F.unix_micros(F.col(moment).cast("timestamp")) / (gap_seconds * 1_000_000)))
    stretches = rows.groupBy(user, "_stretch").agg(F.min(moment).alias("_first"), F.max(moment).alias("_last"))
    in_order = Window.partitionBy(user).orderBy("_stretch")
    begins = F.col("_first") > F.lag("_last").over(in_order) + F.make_dt_interval(secs=F.lit(gap_seconds))
    found = stretches.withColumn("_begins", F.coalesce(begins, F.lit(True))) \
        .withColumn("session_start", F.max(F.when(F.col("_begins"), F.col("_first"))).over(in_order))
    ends = found.groupBy(user, "session_start").agg(F.max("_last").alias("session_end"))
    counts = rows.select(user, "_stretch", event).distinct().join(found.select(user, "_stretch", "session_start"), [user, "_stretch"]) \
        .groupBy(user, "session_start").agg(F.count_distinct(event).alias("events"))
    return ends.join(counts, [user, "session_start"]).select(user, "session_start", "session_end", "events")
