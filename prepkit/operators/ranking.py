"""Global row positions without a single-partition window.

``F.row_number().over(Window.orderBy(...))`` moves every row into one task. Instead the rows
are range-partitioned and sorted by Spark (``orderBy``), each row records its partition and
its index inside the partition, the result is checkpointed to the shared checkpoint folder
(so every later read sees exactly the same partitions, even after a lost executor), and a
small table of per-partition counts turns (partition, index) into a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be
    reproducible. Costs one distributed sort, one checkpoint write and one tiny aggregate.
    """
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    saved = tagged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["n"]) for r in saved.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    return saved.join(F.broadcast(_offset_table(df.sparkSession, counts)), "_pid", "left") \
        .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long")).drop("_pid", "_idx", "_off")


def _offset_table(spark, counts: list[tuple[int, int]]) -> DataFrame:
    """(partition id, rows in earlier partitions): one small row per partition, so the
    broadcast is bounded by the partition count, not the data."""
    rows, running = [], 0
    for pid, n in counts:
        rows.append((int(pid), int(running)))
        running += n
    return spark.createDataFrame(rows, "_pid int, _off long")


def positions_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based positions restarting at each value of ``group`` (groups of any size).

    Sorts globally by (group, order), then subtracts each group's first global position,
    taken from a per-group minimum.
    """
    ranked = global_positions(df, [F.col(group).asc_nulls_last(), *order], "_gpos")
    first = ranked.groupBy(group).agg(F.min("_gpos").alias("_first"))
    from prepkit.operators.relational import join_small

    return join_small(ranked, first, [ranked[group].eqNullSafe(first[group])]) \
        .select(ranked["*"], (F.col("_gpos") - F.col("_first") + 1).alias(name)).drop("_gpos")


def average_ranks(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """(value, name): the average 1-based rank of each distinct value, ties sharing the mean
    of their positions.

    Values are first counted (partial aggregation, so a hot value costs nothing extra), the
    distinct values are numbered in order with ``global_positions``, and a running sum of
    counts within each sorted partition plus per-partition totals gives the rows below.
    """
    from pyspark.sql import Window

    counted = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    checkpoint_dir(df.sparkSession)
    tagged = counted.orderBy(F.col(value).asc()) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))) \
        .checkpoint(eager=True)
    totals = sorted((r["_pid"], r["s"]) for r in tagged.groupBy("_pid").agg(F.sum("_c").alias("s")).collect())
    w = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    with_off = tagged.join(F.broadcast(_offset_table(df.sparkSession, totals)), "_pid", "left")
    below = F.col("_off") + F.coalesce(F.sum("_c").over(w), F.lit(0))
    return with_off.select(value, (below + (F.col("_c") + 1) / 2.0).alias(name))
