"""Profiling operators: shape, column info, distinct counts, value counts and statistics.

Every per-column statistic is computed for all columns in one pass, either as one wide
aggregate or on a long (attribute, value) form grouped by attribute, so the job count does
not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import is_float_type, numeric_columns, present, qcol
from prepkit.operators.quantiles import exact_quantiles_long, saved_values
from prepkit.operators.ranking import global_positions, positions_within
from prepkit.session import save_table


def table_shape(df: DataFrame) -> DataFrame:
    """(rows, columns) of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("long").alias("columns"))


def column_info(df: DataFrame) -> DataFrame:
    """(position, attribute, data_type, non_null, rows), one row per column in table order."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.when(present(f.name, f.dataType), 1)).alias(f"_c{i}") for i, f in enumerate(fields)])
    meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("attribute"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.explode(meta).alias("_m"), "_rows") \
        .select("_m.position", "_m.attribute", "_m.data_type", "_m.non_null", F.col("_rows").alias("rows"))


def _value_text(name: str, dtype) -> F.Column:
    """A text key that is equal exactly when the values are equal (-0.0 equals 0.0)."""
    c = qcol(name)
    if is_float_type(dtype):
        c = F.when(~F.isnan(c), c + F.lit(0.0))
    return c.cast("string")


def long_text_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Long (attribute, value string) rows; NULL and NaN become NULL."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), _value_text(c, df.schema[c].dataType).alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.attribute", "_kv.value")


def _typed_slot(i: int, name: str, dtype) -> F.Column:
    """struct(a, l, d, s): the value in the slot of its type, so no value is ever cast to text."""
    c = qcol(name)
    simple = dtype.simpleString()
    long_v = c.cast("long") if simple in ("bigint", "int", "smallint", "tinyint", "boolean") else F.lit(None).cast("long")
    if is_float_type(dtype):
        dbl_v = F.when(~F.isnan(c), c.cast("double") + F.lit(0.0))
    elif simple.startswith("decimal"):
        dbl_v = c.cast("double")
    else:
        dbl_v = F.lit(None).cast("double")
    is_other = simple not in ("bigint", "int", "smallint", "tinyint", "boolean") and not is_float_type(dtype) \
        and not simple.startswith("decimal")
    str_v = c.cast("string") if is_other else F.lit(None).cast("string")
    return F.struct(F.lit(i).alias("a"), long_v.alias("l"), dbl_v.alias("d"), str_v.alias("s"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, saved: bool = False) -> DataFrame:
    """(attribute, n_distinct): exact distinct non-null counts of every column.

    Columns of one type family are counted together, as short rows of column number and value, of which
    each task passes on only different ones. The selected columns are saved first, unless ``saved`` says that
    ``df`` is already read from files. Equal doubles (0.0 and -0.0) count once; NaN counts as missing.
    """
    cols = list(cols) if cols is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "attribute string, n_distinct bigint")
    base = df if saved else save_table(df.select(*[qcol(c) for c in dict.fromkeys(cols)]), "columns")

    def family(c: str) -> str:
        kind = df.schema[c].dataType
        if kind.simpleString() in ("bigint", "int", "smallint", "tinyint"):
            return "bigint"
        return "double" if is_float_type(kind) else kind.simpleString()

    def value(c: str) -> F.Column:
        col = qcol(c)
        return F.when(~F.isnan(col), col + F.lit(0.0)).cast("double") if is_float_type(df.schema[c].dataType) else col.cast(family(c))

    families: dict[str, list[str]] = {}
    for c in dict.fromkeys(cols):
        families.setdefault(family(c), []).append(c)
    counts: dict[str, int] = {}
    for members in families.values():
        cells = F.array(*[F.struct(F.lit(i).alias("i"), value(c).alias("v")) for i, c in enumerate(members)])
        found = base.select(F.explode(cells).alias("cell")).select("cell.i", "cell.v").filter("v is not null").distinct()
        counts.update({members[r["i"]]: r["n"] for r in found.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()})
    return df.sparkSession.createDataFrame([(c, counts.get(c, 0)) for c in cols], "attribute string, n_distinct bigint")


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, lg_config_k: int = 12) -> DataFrame:
    """(attribute, n_distinct) from one HyperLogLog sketch per column (about 1.6% relative
    error at ``lg_config_k`` = 12), all in a single pass with bounded memory.

    Integer columns are sketched as they are; other types, text that may be empty included,
    through a 64-bit hash of the value (-0.0 folded into 0.0, NaN treated as missing).
    """
    cols = list(cols) if cols is not None else df.columns

    def sketched(c: str) -> F.Column:
        dtype = df.schema[c].dataType
        col = qcol(c)
        if dtype.simpleString() in ("bigint", "int"):
            return col
        if is_float_type(dtype):
            return F.when(col.isNotNull() & ~F.isnan(col), F.xxhash64(col + F.lit(0.0)))
        return F.when(col.isNotNull(), F.xxhash64(col))

    return df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketched(c), lg_config_k)).alias(f"_d{i}")
                    for i, c in enumerate(cols)]) \
        .select(F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"_d{i}").cast("long").alias("n_distinct"))
                                    for i, c in enumerate(cols)])).alias("_d")).select("_d.*")


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = False, with_rank: bool = True) -> DataFrame:
    """(attribute, value, count, rank): frequency of each value of each column as text,
    NULL a group of its own unless ``dropna``; rank by count descending, then value
    ascending with NULL last."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), qcol(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*")
    if dropna:
        long = long.filter(F.col("value").isNotNull())
    counted = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    if not with_rank:
        return counted
    ranked = positions_within(counted, "attribute", [F.desc("count"), F.col("value").asc_nulls_last()], "rank")
    return ranked.select("attribute", "value", "count", F.col("rank").cast("int"))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """(value, count, pct, scaled): counts of non-null values, as a percentage of all rows
    (nulls in the denominator) and min-max scaled over the listed values (0 when equal)."""
    counted = df.filter(qcol(col).isNotNull()).groupBy(qcol(col).alias(col)).agg(F.count(F.lit(1)).alias("count"))
    total = df.count()
    mm = counted.agg(F.min("count").alias("lo"), F.max("count").alias("hi")).first()
    lo, hi = (mm["lo"] or 0), (mm["hi"] or 0)
    scaled = (F.col("count") - F.lit(lo)) / F.lit(float(hi - lo)) if hi > lo else F.lit(0.0)
    return counted.select(col, "count", (F.col("count") * 100.0 / F.lit(float(total))).alias("pct"),
                          scaled.cast("double").alias("scaled"))


def grouped_value_counts(df: DataFrame, group: str, col: str) -> DataFrame:
    """(group, col, count) for pairs with both present."""
    return df.filter(qcol(group).isNotNull() & qcol(col).isNotNull()) \
        .groupBy(qcol(group).alias(group), qcol(col).alias(col)).agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """(position, col): sorted distinct non-null values, numbered from 1."""
    vals = df.select(qcol(col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return global_positions(vals, [F.col(col).asc()], "position") \
        .select(F.col("position").cast("int"), col)


DESCRIBE_ITEMS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def describe_rows(df: DataFrame, cols: Sequence[str] | None = None, saved: bool = False) -> list[tuple]:
    """(attribute, count, mean, std, min, q25, q50, q75, max) tuples, one per column.

    The columns are saved once, unless ``saved`` says that ``df`` is already read from files.
    Moments come from one grouped aggregate and quartiles from counts per value range, both
    summed inside the tasks; only a table of statistics bounded by the column count reaches
    the driver.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    if not cols:
        return []
    table = df if saved else save_table(df.select(*[qcol(c) for c in dict.fromkeys(cols)]), "columns")

    def values(names: Container[str]) -> DataFrame:
        return saved_values(table, [c for c in cols if c in names], saved=True)

    long = values(cols)
    moments = {r["attribute"]: r for r in long.groupBy("attribute").agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    qs = {(r["attribute"], r["q"]): r["value"]
          for r in exact_quantiles_long(long, ["attribute"], "value", [0.25, 0.5, 0.75], values).collect()}
    out = []
    for c in cols:
        r = moments.get(c)
        if r is None:
            out.append((c, 0, None, None, None, None, None, None, None))
            continue
        n = int(r["n"])
        out.append((c, n, r["m"], r["s"] if n >= 2 else None, r["lo"], qs.get((c, 0.25)), qs.get((c, 0.5)),
                    qs.get((c, 0.75)), r["hi"]))
    return out


def describe(df: DataFrame, cols: Sequence[str] | None = None, saved: bool = False) -> DataFrame:
    """(attribute, count, mean, std, min, q25, q50, q75, max) of numeric columns.

    ``std`` is the sample deviation, quartiles are exact and interpolated. A column with no
    values has count 0 and NULL statistics. The columns are saved for the passes over them,
    unless ``saved`` says that ``df`` is already read from files.
    """
    return df.sparkSession.createDataFrame(
        describe_rows(df, cols, saved), "attribute string, count bigint, mean double, std double, min double, q25 double, "
                                 "q50 double, q75 double, max double")


def group_mean(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """(group, rows, mean of each column), NULL group kept as its own group."""
    return df.groupBy(qcol(group).alias(group)).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(qcol(c)).alias(c) for c in cols])


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """(row, col, count) over every combination of the present values, zeros filled.

    Rows with a NULL in either column are left out. The grouped counts are joined to the
    product of the two lists of values, which is as large as the result itself.
    """
    counts = df.filter(qcol(row).isNotNull() & qcol(col).isNotNull()) \
        .groupBy(qcol(row).alias(row), qcol(col).alias(col)).agg(F.count(F.lit(1)).alias("count"))
    grid = counts.select(qcol(row)).distinct().crossJoin(counts.select(qcol(col)).distinct())
    return grid.join(counts, [row, col], "left").select(qcol(row), qcol(col), F.coalesce("count", F.lit(0)).alias("count"))


def duplicate_counts(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """(key, rows, extra_rows, distinct_dates) for keys that appear more than once, and for the whole
    table in a row with a null key, which is there even for an empty table. Rows whose own key is
    null count in that total only."""
    per_day = df.groupBy(qcol(key).alias(key), qcol(date_col).alias("_date")).agg(F.count(F.lit(1)).alias("_n"))
    dates = F.count_distinct("_date").alias("distinct_dates")
    keys = per_day.filter(qcol(key).isNotNull()).groupBy(qcol(key)).agg(F.sum("_n").alias("rows"), dates).filter("rows > 1") \
        .select(qcol(key), "rows", (F.col("rows") - 1).alias("extra_rows"), "distinct_dates")
    rows = F.coalesce(F.sum("_n"), F.lit(0).cast("long"))
    kind = df.schema[key].dataType
    total = per_day.agg(rows.alias("rows"), (rows - F.count_distinct(qcol(key)) - F.coalesce(
        F.sum(F.when(qcol(key).isNull(), F.col("_n"))), F.lit(0))).alias("extra_rows"), dates)
    return keys.unionByName(total.withColumn(key, F.lit(None).cast(kind)))


def duplicate_total(df: DataFrame, key: str) -> int:
    """Rows beyond the first of each key, over the whole table."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(qcol(key)).alias("d"),
                 F.count(F.when(qcol(key).isNull(), 1)).alias("z")).first()
    return int(row["n"] - row["d"] - (1 if row["z"] else 0))


def key_check(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """(table_name, column_name, rows, null_keys, distinct_keys, duplicates, is_key)."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(qcol(column).isNull(), 1)).alias("null_keys"),
                 F.count_distinct(qcol(column)).alias("distinct_keys"))
    dup = F.col("rows") - F.col("null_keys") - F.col("distinct_keys")
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "null_keys",
                      "distinct_keys", dup.alias("duplicates"),
                      ((F.col("null_keys") == 0) & (dup == 0)).alias("is_key"))


def _num_text(v) -> str | None:
    """Integers without decimals; doubles in shortest round-trip form ('3.0', '1e+20')."""
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    return str(v)


def summarize(df: DataFrame, max_distinct: int = 10) -> DataFrame:
    """One long profile (section, attribute, item, value) of a table, all values as text.

    Sections: ``shape`` (rows, columns), ``info`` (data_type, non_null per column),
    ``distinct`` (n_distinct per column), ``describe`` (count, mean, std, min, q25, q50, q75,
    max per numeric column) and ``values`` (value counts, NULL as 'null', of columns with at
    most ``max_distinct`` distinct values). Every section is an aggregate whose result is
    bounded by the column count, so the profile is assembled on the driver.
    """
    # Saved once for all sections; each reads only the columns that it needs.
    rows = _summary_rows(save_table(df, "summarized"), max_distinct)
    return df.sparkSession.createDataFrame(rows, "section string, attribute string, item string, value string")


def _summary_rows(df: DataFrame, max_distinct: int) -> list[tuple]:
    fields = df.schema.fields
    info = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.when(present(f.name, f.dataType), 1)).alias(f"_c{i}") for i, f in enumerate(fields)]).first()
    rows = [("shape", "", "rows", str(info["_rows"])), ("shape", "", "columns", str(len(fields)))]
    for i, f in enumerate(fields):
        rows.append(("info", f.name, "data_type", f.dataType.simpleString()))
        rows.append(("info", f.name, "non_null", str(info[f"_c{i}"])))
    distinct = {r["attribute"]: r["n_distinct"] for r in distinct_counts(df, saved=True).collect()}
    rows += [("distinct", c, "n_distinct", str(distinct[c])) for c in df.columns]
    for stat in describe_rows(df, saved=True):
        for item, value in zip(DESCRIBE_ITEMS, stat[1:]):
            rows.append(("describe", stat[0], item, str(value) if item == "count" else _num_text(value)))
    small = [c for c in df.columns if distinct[c] <= max_distinct]
    if small:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("a"), _typed_slot(i, c, df.schema[c].dataType).alias("v"))
            for i, c in enumerate(small)])).alias("_x")).select("_x.a", "_x.v.l", "_x.v.d", "_x.v.s")
        for r in long.groupBy("a", "l", "d", "s").count().collect():
            value = r["l"] if r["l"] is not None else (r["d"] if r["d"] is not None else r["s"])
            rows.append(("values", small[r["a"]], "null" if value is None else _num_text(value), str(r["count"])))
    return rows


def column_sums(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(attribute, total) of each column in one pass, 0 for an empty or all-NULL column."""
    totals = [F.struct(F.lit(c).alias("attribute"), F.coalesce(F.sum(qcol(c).cast("double")), F.lit(0.0)).alias("total"))
              for c in cols]
    return df.agg(F.array(*totals).alias("totals")).select(F.explode("totals").alias("t")).select("t.*")
