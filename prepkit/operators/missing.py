"""Missing-value operators: null reports, sparse pruning, fills and indicators.

Null counts for every column come from one aggregate, so the number of Spark jobs does not
grow with the column count. NaN in floating columns counts as missing throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import is_missing, present, qcol
from prepkit.operators.quantiles import exact_quantiles


def round_half_even(x: float) -> int:
    """Python's ``round``: 2.5 -> 2, 3.5 -> 4."""
    return int(round(x))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and, per column, its number of missing cells (one aggregate)."""
    fields = df.schema.fields
    return df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.when(is_missing(f.name, f.dataType), 1)).alias(f.name) for f in fields])


def _long_counts(df: DataFrame, counts: DataFrame, value_name: str) -> DataFrame:
    names = df.columns
    return counts.unpivot(["_rows"], [qcol(c) for c in names], "attribute", value_name)


def nulls_by_column(df: DataFrame) -> DataFrame:
    """(attribute, num_rows_missing, pct_rows_missing) with the share as a 0-1 fraction,
    most missing first; columns without nulls are included with 0."""
    long = _long_counts(df, null_counts(df), "num_rows_missing")
    return long.select("attribute", "num_rows_missing",
                       (F.col("num_rows_missing") / F.col("_rows")).alias("pct_rows_missing")) \
        .orderBy(F.desc("num_rows_missing"), "attribute")


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """(attribute, null_count, pct_null) for columns holding nulls; the share is 0-100."""
    long = _long_counts(df, null_counts(df), "null_count")
    return long.filter("null_count > 0").select(
        "attribute", "null_count", (F.col("null_count") * 100.0 / F.col("_rows")).alias("pct_null"))


def row_null_count(df: DataFrame, key: str | None = None, name: str = "num_cols_missing") -> DataFrame:
    """Each row's number of missing cells, as an int column added to the row (or to the key)."""
    total = sum((is_missing(f.name, f.dataType).cast("int") for f in df.schema.fields), F.lit(0))
    out = df.withColumn(name, total.cast("int"))
    return out.select(key, name) if key else out


def nulls_by_row(df: DataFrame) -> DataFrame:
    """(num_cols_missing, num_rows, pct_cols_missing): how many rows miss each number of
    cells; the share divides by the column count."""
    n_cols = len(df.columns)
    counted = row_null_count(df).groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows"))
    return counted.select("num_cols_missing", "num_rows",
                          (F.col("num_cols_missing") / F.lit(float(n_cols))).alias("pct_cols_missing")) \
        .orderBy(F.desc("num_cols_missing"))


def null_patterns(df: DataFrame) -> DataFrame:
    """(null_columns, num_missing, rows): records grouped by the sorted, comma-joined names of
    their missing columns (empty text when none)."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    mask = F.concat_ws(",", *[F.when(is_missing(f.name, f.dataType), F.lit(f.name)) for f in fields])
    n = sum((is_missing(f.name, f.dataType).cast("int") for f in fields), F.lit(0)).cast("int")
    return df.select(mask.alias("null_columns"), n.alias("num_missing")) \
        .groupBy("null_columns", "num_missing").agg(F.count(F.lit(1)).alias("rows"))


def missing_indicators(df: DataFrame, cols: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """Adds ``<col>_missing`` 0/1 int flags."""
    return df.withColumns({f"{c}{suffix}": is_missing(c, df.schema[c].dataType).cast("int") for c in cols})


def non_null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column non-null counts, in one aggregate and one small collect."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(present(f.name, f.dataType), 1)).alias(f.name) for f in df.schema.fields]).first()
    return int(row["_rows"]), {c: int(row[c]) for c in df.columns}


def sparse_column_report(df: DataFrame, p: float) -> tuple[DataFrame, list[str]]:
    """Which columns have at least round(p × rows) non-null values.

    Returns a report (attribute, non_null, threshold, kept) in table order and the kept names.
    """
    rows, counts = non_null_counts(df)
    threshold = round_half_even(p * rows)
    kept = [c for c in df.columns if counts[c] >= threshold]
    spark = df.sparkSession
    report = spark.createDataFrame(
        [(c, counts[c], threshold, counts[c] >= threshold) for c in df.columns],
        "attribute string, non_null bigint, threshold bigint, kept boolean")
    return report, kept


def drop_sparse_columns(df: DataFrame, p: float) -> DataFrame:
    """Keep the columns with at least round(p × rows) non-null values (half to even)."""
    _, kept = sparse_column_report(df, p)
    return df.select(*[qcol(c) for c in kept])


def drop_sparse_rows(df: DataFrame, thresh: int) -> DataFrame:
    """Keep the rows with at least ``thresh`` non-null cells (NaN counts as null)."""
    return df.dropna(thresh=int(thresh))


def handle_missing(df: DataFrame, p_col: float = 0.5, p_row: float = 0.7) -> DataFrame:
    """Drop sparse columns at round(p_col × rows), then rows with fewer than
    round(p_row × surviving columns) values. The column count needs one action."""
    kept = drop_sparse_columns(df, p_col)
    return drop_sparse_rows(kept, round_half_even(p_row * len(kept.columns)))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.dropna(how="any")


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN) in each named column by a constant of that column's type."""
    out = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        out[c] = F.when(is_missing(c, dtype), F.lit(v).cast(dtype)).otherwise(qcol(c))
    return df.withColumns(out)


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(attribute, value, count): the most frequent non-null value of each column, ties to
    the smallest value in binary order.

    Two aggregates: distinct (attribute, value) counts, partially aggregated before the
    shuffle, then the best per attribute. No value list is ever held in one buffer.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), qcol(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*").filter(F.col("value").isNotNull())
    counted = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    best = counted.groupBy("attribute").agg(F.min(F.struct((-F.col("count")).alias("nc"), F.col("value"))).alias("_b"))
    return best.select("attribute", F.col("_b.value").alias("value"), (-F.col("_b.nc")).alias("count"))


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its mode (one small collect of one value per column)."""
    found = {r["attribute"]: r["value"] for r in modes(df, cols).collect()}
    return df.withColumns({c: F.coalesce(qcol(c), F.lit(found.get(c)).cast(df.schema[c].dataType)) for c in cols})


def fill_statistic(df: DataFrame, medians: Sequence[str] = (), means: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the exact median of some columns and the mean of others."""
    stats: dict[str, float | None] = {}
    if medians:
        for r in exact_quantiles(df, list(medians), [0.5]).collect():
            stats[r["attribute"]] = r["value"]
    if means:
        row = df.agg(*[F.avg(qcol(c)).alias(c) for c in means]).first()
        stats.update({c: row[c] for c in means})
    return df.withColumns({
        c: F.when(is_missing(c, df.schema[c].dataType), F.lit(stats.get(c)).cast(df.schema[c].dataType))
        .otherwise(qcol(c)) for c in [*medians, *means]})
