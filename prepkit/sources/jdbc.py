"""Relational database sources through Spark's JDBC reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Run ``query`` on the database at ``url`` and return its result set.

    The query is wrapped as a derived table so that Spark can split it into
    ``num_partitions`` range reads on ``partition_column`` between the bounds (the bounds
    only decide the stride; no row is filtered out). Without a partition column the result
    is read by one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q") \
        .option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound) \
            .option("upperBound", upper_bound).option("numPartitions", num_partitions)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """(min, max) of a key column, read by the database, to size a partitioned scan."""
    row = jdbc_scan(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                    properties=properties).first()
    return row["lo"], row["hi"]
