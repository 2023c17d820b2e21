"""Interquartile-range fences and the filters built on them.

Fences come from the exact interpolated quartiles (``operators.quantiles``); only the two
quartiles of a column reach the driver, and filters use them as literals so that they stay
inside generated code and can be pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import cap, qcol
from prepkit.operators.quantiles import quantile_values, wide_quantiles


def quartiles(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    q1, q3 = quantile_values(df, col, [0.25, 0.75])
    return q1, q3


def fences(q1: float | None, q3: float | None, k: float) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_fences(df: DataFrame, cols: Sequence[str], ks: Sequence[float]) -> DataFrame:
    """(attribute, k, n, q1, q3, iqr, lower, upper) for every column and multiplier."""
    qs = wide_quantiles(df, cols, [0.25, 0.75])
    rows = []
    for c in cols:
        (q1, n), (q3, _) = qs[(c, 0.25)], qs[(c, 0.75)]
        for k in ks:
            lower, upper = fences(q1, q3, float(k))
            rows.append((c, float(k), int(n), q1, q3, None if q1 is None else q3 - q1, lower, upper))
    return df.sparkSession.createDataFrame(
        rows, "attribute string, k double, n bigint, q1 double, q3 double, iqr double, lower double, upper double")


def upper_outlier_rows(df: DataFrame, col: str, k: float, keep: Sequence[str]) -> DataFrame:
    """Rows strictly above the upper fence, with the fence repeated as ``upper``."""
    _, upper = fences(*quartiles(df, col), k)
    if upper is None:
        return df.select(*keep, col).withColumn("upper", F.lit(None).cast("double")).limit(0)
    return df.filter(qcol(col) > upper).select(*[qcol(c) for c in keep], qcol(col), F.lit(upper).alias("upper"))


def remove_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, fence_col: str | None = None) -> DataFrame:
    """Column by column, keep rows strictly inside the fences computed on the rows kept so far.

    With ``fence_col`` every column is tested against that column's fences (recomputed on
    the surviving rows each step). A NULL fails, and an IQR of 0 removes every row. Each step
    collects two quartiles; the filters are literals, so the plan stays one scan.
    """
    out = df
    for c in cols:
        lower, upper = fences(*quartiles(out, fence_col or c), k)
        if lower is None:
            out = out.filter(F.lit(False))
            continue
        out = out.filter((qcol(c) > lower) & (qcol(c) < upper))
    return out


def remove_upper_outliers(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Keep rows strictly below every column's upper fence, all fences computed once on the
    whole table; NULL fails; lower fences are not applied."""
    qs = wide_quantiles(df, cols, [0.25, 0.75])
    cond = F.lit(True)
    for c in cols:
        _, upper = fences(qs[(c, 0.25)][0], qs[(c, 0.75)][0], k)
        cond = (cond & (qcol(c) < upper)) if upper is not None else F.lit(False)
    return df.filter(cond)


def replace_outliers_with_median(df: DataFrame, col: str, k: float, name: str) -> DataFrame:
    """Adds ``name``: the exact median where ``col`` is strictly outside the fences, else
    the value; NULL stays NULL."""
    q1, med, q3 = quantile_values(df, col, [0.25, 0.5, 0.75])
    lower, upper = fences(q1, q3, k)
    if lower is None:
        return df.withColumn(name, qcol(col))
    return df.withColumn(name, F.when((qcol(col) < lower) | (qcol(col) > upper), F.lit(med)).otherwise(qcol(col)))


def cap_values(df: DataFrame, col: str, ceiling: float, name: str) -> DataFrame:
    return df.withColumn(name, cap(qcol(col), float(ceiling)))


def below_limit(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Drop rows at or above a business limit (NULL fails)."""
    return df.filter(qcol(col) < limit)
