"""Acquire a table through a cache: read the cache when it is complete, otherwise read the
source, publish the cache atomically, and return the same rows.

A cache is complete when its folder exists with Spark's ``_SUCCESS`` marker. It is first
written to a fresh staging folder next to the target and renamed into place only after the
write job commits, so a stop during the write never leaves something that later looks like
a hit. The cache is never invalidated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def cache_is_complete(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(p) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def cached_acquire(spark: SparkSession, source: Callable[[], DataFrame], cache_path: str,
                   fmt: str = "parquet") -> DataFrame:
    """The cached table at ``cache_path``; on a miss ``source()`` is read and cached first.

    A hit and a miss return the same schema and rows because both read the cache back.
    """
    if not cache_is_complete(spark, cache_path):
        staging = f"{cache_path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        writer = source().write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(staging)
        fs, target, jvm = _fs(spark, cache_path)
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
                raise OSError(f"could not publish cache {cache_path}")
        elif not cache_is_complete(spark, cache_path):
            raise OSError(f"{cache_path} exists but is not a complete cache")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(cache_path)
