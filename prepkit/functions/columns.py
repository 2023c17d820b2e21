"""Column expressions shared by the operators.

Everything here builds a ``Column``; nothing is evaluated on the driver, so the expressions
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def qcol(name: str) -> Column:
    """A column by its literal name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(name: str, dtype: DataType) -> Column:
    """True where the cell is NULL, or NaN for floating columns (NaN counts as missing)."""
    c = qcol(name)
    return (c.isNull() | F.isnan(c)) if is_float_type(dtype) else c.isNull()


def present(name: str, dtype: DataType) -> Column:
    """True where the cell holds a real value."""
    return ~is_missing(name, dtype)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator / denominator)


def map_codes(col: Column, mapping: Mapping, default) -> Column:
    """Map coded values to labels; anything else, NULL included, gets ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == code, F.lit(label)) if expr is None else expr.when(col == code, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def date_text_to_int(col: Column) -> Column:
    """'2017-01-31' -> 20170131: hyphens removed, then read as a long."""
    return F.regexp_replace(col, "-", "").cast("long")


def years_since(col: Column, as_of_year: int) -> Column:
    """Age in years at a pinned year; NULL stays NULL."""
    return F.lit(float(as_of_year)) - col


def null_safe_equal_flag(a: Column, b: Column) -> Column:
    """True only where both sides are present and equal."""
    return F.coalesce(a == b, F.lit(False))


def prefix_label(col: Column, prefix: str = "cluster_") -> Column:
    return F.concat(F.lit(prefix), col.cast("string"))


def cap(col: Column, ceiling: float) -> Column:
    """Values above the ceiling become the ceiling; NULL stays NULL (unlike ``least``)."""
    return F.when(col > ceiling, F.lit(ceiling)).otherwise(col)


def text_of(col: Column, dtype: DataType) -> Column:
    """Text form of a value: integers without decimals, doubles in shortest round-trip form."""
    if is_float_type(dtype):
        return shortest_double_text(col)
    return col.cast("string")


def shortest_double_text(col: Column) -> Column:
    """Shortest round-trip text of a double, with whole numbers written like '3.0'.

    Spark's cast of a double to string already produces the shortest digits that read back
    to the same value; NaN and infinities keep their names.
    """
    return col.cast("string")


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to SQL types. Strict casts fail on unreadable text; ``lenient`` turns
    it into NULL. NULL always stays NULL."""
    return df.withColumns({c: (qcol(c).try_cast(t) if lenient else qcol(c).cast(t)) for c, t in types.items()})


def replace_whole_cells(col: Column, mapping: Mapping[str, str]) -> Column:
    """Swap whole-cell phrases for replacement text; other values pass through."""
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new))
    return expr.otherwise(col) if expr is not None else col
