"""CSV and Parquet files: scans with optional schemas, and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, StructField, StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headered, comma-separated file.

    With a ``schema`` nothing is inferred. Without one, types are inferred from the text
    (one extra pass): columns of whole numbers become bigint, all others stay text. Empty fields
    are NULL; text is returned exactly as delivered (no trimming).
    """
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("nullValue", "")
    if schema is not None:
        return reader.schema(schema).csv(path)
    whole = (ByteType, ShortType, IntegerType, LongType)
    inferred = reader.option("inferSchema", True).csv(path).schema
    return reader.schema(StructType([StructField(f.name, LongType() if isinstance(f.dataType, whole) else StringType())
                                     for f in inferred])).csv(path)


def csv_sink(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a headered CSV export; ``single_file`` writes one part file (one writer task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).option("nullValue", "").option("emptyValue", "\"\"") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
