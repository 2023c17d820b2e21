"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# The lookup tables that describe coded property columns: (table, key column, description column).
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, nan_as_null: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    With ``nan_as_null`` every floating column has NaN turned into NULL, so that NaN is
    treated as missing everywhere downstream (filters, counts, fences).
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return normalize_nan(df) if nan_as_null else df


def normalize_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in floating columns; other columns pass through untouched."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floats})
