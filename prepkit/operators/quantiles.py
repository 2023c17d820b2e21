"""Exact, linearly interpolated quantiles that scale past one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which
cannot hold a large column. Here no value is ever sorted or shuffled. Each wanted rank is
narrowed down by counting:

1. one pass counts the values of each group per range of magnitudes (sixteen ranges for each
   doubling), with the smallest and largest value met in every range;
2. running counts tell in which range each wanted rank lies;
3. such a range is cut into equal steps and counted again, until it holds a single value.

Counts are summed inside the tasks before the shuffle, so a value that fills most of a group
costs no more than any other, and a group never has more than a few thousand counts per range.
Whole numbers need about three passes, any double at most six.

Quantile q of n sorted values is the value at position q·(n − 1), interpolating linearly
between the neighbouring order statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.columns import is_float_type, qcol
from prepkit.session import save_table

SKETCH_ACCURACY = 4_000
STEPS = 4_096
# Above the binary logarithm of every finite double, so that infinity has a range of its own.
BEYOND_FINITE = 1_025.0


def _valid_values(df: DataFrame, value: str) -> Column:
    c = F.col(value)
    dtype = df.schema[value].dataType
    return (c.isNotNull() & ~F.isnan(c)) if is_float_type(dtype) else c.isNotNull()


def _counted_ranges(rows: DataFrame, within: Sequence[str], part: Sequence[Column]) -> DataFrame:
    """(within..., _low, _high, _from, _to): the values of each ``part``, whose ranks in
    ``within`` run from ``_from`` up to, not including, ``_to``."""
    counts = rows.groupBy(*within, *part).agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_low"),
                                              F.max("_v").alias("_high"))
    end = F.sum("_count").over(Window.partitionBy(*within).orderBy("_low"))
    return counts.select(*within, "_low", "_high", (end - F.col("_count")).alias("_from"), end.alias("_to"))


def exact_quantiles_long(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                         reread: Callable[[set], DataFrame] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group: ``group_cols..., q, value, n``.

    There is one row per (group, q) for groups with at least one value; rows with a null in
    ``group_cols`` are left out. ``df`` is read once per pass, so save it first if it is
    costly to compute. Where groups are columns of a table, ``reread`` may return the rows of some
    groups only: later passes then read no column whose quantiles are already known.
    """
    groups, v = list(group_cols), F.col("_v")

    def valid_rows(some: DataFrame) -> DataFrame:
        return some.filter(_valid_values(some, value)).select(*[qcol(g) for g in groups], F.col(value).cast("double").alias("_v"))

    rows = valid_rows(df)
    magnitude = F.floor(F.least(F.log2(F.abs(v)), F.lit(BEYOND_FINITE)) * 16)
    ranges = save_table(_counted_ranges(rows, groups, [F.signum(v).alias("_sign"), magnitude.alias("_part")]), "ranges")

    # Two ranks per quantile: the position rounded down, and the next one if it has a fraction.
    position = F.col("q") * (F.col("n") - 1)
    wanted = ranges.groupBy(*groups).agg(F.max("_to").alias("n")) \
        .withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs]))) \
        .withColumn("_fraction", position - F.floor(position)) \
        .withColumn("_next", F.explode(F.when(F.col("_fraction") > 0, F.array(F.lit(0), F.lit(1)))
                                       .otherwise(F.array(F.lit(0))))) \
        .withColumn("_rank", F.floor(position) + F.col("_next"))
    holds_rank = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    found = save_table(wanted.join(ranges, groups).filter(holds_rank).drop("_to"), "ranks")
    while not (still_open := found.filter("_low < _high")).isEmpty():
        if reread:
            rows = valid_rows(reread({r[0] for r in still_open.select(groups[0]).distinct().collect()}))
        cut = still_open.select(*groups, F.col("_from").alias("_cut"), F.col("_low").alias("_a"),
                                F.col("_high").alias("_b")).distinct()
        step = F.least(F.floor((v - F.col("_a")) / (F.col("_b") - F.col("_a")) * STEPS), F.lit(STEPS - 1))
        finer = _counted_ranges(rows.join(cut, groups).filter(v.between(F.col("_a"), F.col("_b"))), [*groups, "_cut"],
                                [step.alias("_part")]) \
            .withColumns({"_from": F.col("_from") + F.col("_cut"), "_to": F.col("_to") + F.col("_cut")})
        narrowed = still_open.withColumnRenamed("_from", "_cut").drop("_low", "_high") \
            .join(finer, [*groups, "_cut"]).filter(holds_rank).drop("_cut", "_to")
        found = save_table(found.filter("_low = _high").unionByName(narrowed), "ranks")

    at, after = F.max(F.when(F.col("_next") == 0, F.col("_low"))), F.max(F.when(F.col("_next") == 1, F.col("_low")))
    return found.groupBy(*groups, "q", "n", "_fraction").agg(at.alias("_at"), after.alias("_after")) \
        .select(*groups, "q", F.when(F.col("_fraction") > 0, F.col("_at") + F.col("_fraction") * (F.col("_after") - F.col("_at")))
                .otherwise(F.col("_at")).alias("value"), "n")


def unpivot_values(df: DataFrame, cols: Sequence[str], attribute: str = "attribute",
                   value: str = "value", ids: Sequence[str] = ()) -> DataFrame:
    """Long (ids..., attribute, value double) rows for numeric columns; NaN becomes NULL."""
    exprs = []
    for c in cols:
        col = qcol(c).cast("double")
        if is_float_type(df.schema[c].dataType):
            col = F.nanvl(col, F.lit(None).cast("double"))
        exprs.append(F.struct(F.lit(c).alias(attribute), col.alias(value)))
    return df.select(*[qcol(i) for i in ids], F.explode(F.array(*exprs)).alias("_kv")) \
        .select(*ids, f"_kv.{attribute}", f"_kv.{value}")


def saved_values(df: DataFrame, cols: Sequence[str], saved: bool = False) -> DataFrame:
    """Long (attribute, value double) rows of numeric columns, without nulls, for several passes.

    The columns are saved as they are, unless ``saved`` says that ``df`` is already read from files.
    They become rows inside the tasks of each pass, so no table with a row for every cell is ever
    written or shuffled.
    """
    table = df if saved else save_table(df.select(*[qcol(c) for c in dict.fromkeys(cols)]), "columns")
    return unpivot_values(table, cols).filter(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of several numeric columns as rows (attribute, q, value, n)."""
    return exact_quantiles_long(saved_values(df, cols), ["attribute"], "value", probs)


def wide_quantiles(df: DataFrame, cols: Sequence[str],
                   probs: Sequence[float]) -> dict[tuple[str, float], tuple[float | None, int]]:
    """Exact quantiles of several columns of one table: {(column, q): (value, n)}, with
    (None, 0) for a column without values."""
    if not cols:
        return {}
    found = {(r["attribute"], r["q"]): (r["value"], r["n"]) for r in exact_quantiles(df, cols, probs).collect()}
    return {(c, float(q)): found.get((c, float(q)), (None, 0)) for c in cols for q in probs}


def quantile_values(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Collect the exact quantiles of one column (a handful of scalars) in ``probs`` order."""
    res = wide_quantiles(df, [col], probs)
    return [res[(col, float(q))][0] for q in probs]


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch-based quantiles: actual values whose rank is within n / accuracy of the target.

    One pass with bounded memory per column; values are monotone in q.
    """
    long = unpivot_values(df, cols).filter(F.col("value").isNotNull())
    agg = long.groupBy("attribute").agg(F.percentile_approx("value", [float(q) for q in probs], accuracy).alias("_a"))
    return agg.select("attribute", F.posexplode("_a").alias("_i", "value")) \
        .select("attribute", F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("_i") + 1).alias("q"),
                "value")
