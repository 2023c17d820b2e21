"""Gapless numbers within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, key: str, name: str, chunks: int = 64) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2... within each value of ``group``.

    ``key`` is a column of well-mixed 64-bit numbers, such as a hash. Each group is dealt into
    ``chunks`` by its low part and ordered by the key within a chunk; the rows of earlier chunks
    are added from a table of counts. A group's order is thus random but repeatable. ``df`` is
    read twice, so it should be a saved table. Rows that are equal in group and key may swap.
    """
    dealt = df.withColumn("_chunk", F.pmod(F.col(key), F.lit(chunks)).cast("int"))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_chunk").alias("_counted")) \
        .agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_counted").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_group", "_counted", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy(group, "_chunk").orderBy(key)
    return dealt.withColumn("_row", F.row_number().over(within)) \
        .join(first, (F.col(group) == F.col("_group")) & (F.col("_chunk") == F.col("_counted"))) \
        .withColumn(name, (F.col("_first") + F.col("_row") - 1).cast("long")) \
        .drop("_chunk", "_row", "_group", "_counted", "_first")
