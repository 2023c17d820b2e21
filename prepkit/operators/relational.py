"""Projections, filters and joins expressed as plain DataFrame operations.

Catalyst pushes every filter written here into the Parquet scan where the column allows it,
and prunes columns a later projection does not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.columns import qcol


def drop_columns(df: DataFrame, cols: Iterable[str], missing_ok: bool = False) -> DataFrame:
    """Drop columns by name. An unknown name is an error unless ``missing_ok``."""
    cols = list(cols)
    unknown = [c for c in cols if c not in df.columns]
    if unknown and not missing_ok:
        raise KeyError(f"unknown columns: {unknown}")
    keep = [c for c in df.columns if c not in set(cols)]
    return df.select(*[qcol(c) for c in keep])


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[qcol(c) for c in cols])


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn dots into underscores; reject names that collide."""
    names = [c.lower().replace(".", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalized names collide: {names}")
    return df.toDF(*names)


def filter_in_range(col: Column, lower=None, upper=None, lower_open: bool = True,
                    upper_open: bool = False) -> Column:
    """A predicate for one interval; NULL never passes."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & ((col > lower) if lower_open else (col >= lower))
    if upper is not None:
        cond = cond & ((col < upper) if upper_open else (col <= upper))
    return F.coalesce(cond & col.isNotNull(), F.lit(False))


# Land uses that count as single-unit homes in the lenient filter.
LENIENT_LAND_USES = (261, 262, 263, 264, 266, 268, 273, 276, 279)
# Land uses accepted by the strict single-unit filter.
STRICT_LAND_USES = (260, 261, 263, 265, 266)


def single_unit_lenient(df: DataFrame, land_uses: Sequence[int] = LENIENT_LAND_USES, min_area: float = 350,
                        max_area: float | None = None) -> DataFrame:
    """Residential land use, at least one bed and bath, area above ``min_area``, and one
    unit or an unknown unit count. A NULL in any other tested column fails the row."""
    cond = (
        F.col("propertylandusetypeid").isin(list(land_uses))
        & (F.col("bedroomcnt") > 0)
        & (F.col("bathroomcnt") > 0)
        & (F.col("calculatedfinishedsquarefeet") > min_area)
        & ((F.col("unitcnt") <= 1) | F.col("unitcnt").isNull())
    )
    if max_area is not None:
        cond = cond & (F.col("calculatedfinishedsquarefeet") < max_area)
    return df.filter(cond)


def single_unit_strict(df: DataFrame, land_uses: Sequence[int] = STRICT_LAND_USES,
                       max_bedrooms: float = 5) -> DataFrame:
    """Exactly one unit (NULL fails), at most ``max_bedrooms`` bedrooms, one of the land uses."""
    cond = (F.col("unitcnt") == 1) & (F.col("bedroomcnt") <= max_bedrooms) & \
        F.col("propertylandusetypeid").isin(list(land_uses))
    return df.filter(cond)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str, ties: str = "all",
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rows holding their key's latest ``order_col``.

    ``ties="all"`` keeps every row that shares the latest value; ``ties="one"`` keeps one,
    chosen by ascending ``tiebreak`` columns (give a unique column for a reproducible pick).
    Spark plans the rank filter with a group limit before the shuffle, so only candidate
    rows move.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(order_col).desc_nulls_last()] + ([F.col(c).asc_nulls_last() for c in tiebreak]
                                                     if ties != "all" else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties == "all" else F.row_number()
    return df.withColumn("_rk", fn.over(w)).filter("_rk = 1").drop("_rk")


def latest_by_group_max(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """One row per ``keys`` with the maximum ``value``: a grouped aggregate, partially
    aggregated before the shuffle."""
    return df.groupBy(*keys).agg(F.max(value).alias(alias or value))


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left join a code-to-description table, keeping NULL and unmatched codes.

    The lookup side is not hinted: the planner broadcasts it when its measured size is under
    the broadcast threshold, and otherwise falls back to a shuffled join.
    """
    return df.join(lookup.select(key, *cols), on=key, how="left")


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in a total order, planned as a distributed top-k."""
    return df.orderBy(*order).limit(n)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large table to a per-group table. Spark broadcasts the small side if its size in
    bytes allows that, and shuffles both sides otherwise."""
    return big.join(small, on=on, how=how)


def filter_expr(df: DataFrame, expression: str) -> DataFrame:
    """Filter by a Spark SQL boolean expression string, e.g. ``"is_male = 1"``."""
    return df.filter(expression)


def multi_key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   null_keys_match: bool = False) -> DataFrame:
    """Join on several key columns. With ``null_keys_match`` a NULL key equals a NULL key
    (the data-frame merge rule); otherwise SQL rules apply and NULL keys never match."""
    if not null_keys_match:
        return left.join(right, on=list(keys), how=how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") if k in keys else qcol(k) for k in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def attach_columns(df: DataFrame, other: DataFrame, key: str | Sequence[str], how: str = "left") -> DataFrame:
    """Add the columns of ``other`` aligned on an explicit key (Spark rows have no index):
    a left join for assignment, a full join for side-by-side concatenation."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(other, on=keys, how=how)


def latest_rows_per_key(df: DataFrame, key: str, date_col: str, cutoff: str | None = None) -> DataFrame:
    """Rows holding their key's latest date on or before ``cutoff``; ties all survive.

    The cutoff is applied first, then a rank window per key; Spark limits each key's
    candidates before the shuffle (window group limit), so only rows that can win move.
    """
    base = df if cutoff is None else df.filter(F.col(date_col) <= cutoff)
    return latest_per_key(base, key, date_col, ties="all")


def count_differences(tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """(keys..., one count per table) of the key values that the two ``tables`` hold unequally often. A
    NULL equals a NULL, and repeated rows count each time."""
    (a, left), (b, right) = tables.items()
    both = left.select(*keys, F.lit(1).alias(a), F.lit(0).alias(b)).unionByName(
        right.select(*keys, F.lit(0).alias(a), F.lit(1).alias(b)))
    return both.groupBy(*keys).agg(F.sum(a).alias(a), F.sum(b).alias(b)).filter(F.col(a) != F.col(b))
