"""Tables that are kept current without ever changing a written file.

Rows are dealt into parts by a hash of their key. Each update rewrites only the parts that it touches, into
a folder of its own that appears by one rename, so a reader never sees half an update and a stopped one
leaves the table as it was. Reading takes every part from the newest folder that holds it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64


def part_of(*key: str) -> Column:
    """The part of a row, by its key."""
    return F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")


class VersionedTable:
    """A table below ``root``, with columns given as a DDL ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        folder = self._path(f"{self.root}/published")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))

    def publish(self, rows: DataFrame, version: int | None = None) -> None:
        """Add ``rows``, which have a column ``part``, as a new version. One that exists stays as it is."""
        done = self.versions()
        version = done[-1] + 1 if version is None and done else version or 0
        if version in done:
            return
        staged, final = f"{self.root}/staged/{uuid.uuid4().hex}", f"{self.root}/published/version={version}"
        rows.repartition("part").write.partitionBy("part").parquet(staged)
        self._fs.mkdirs(self._path(f"{self.root}/published"))
        if not self._fs.rename(self._path(staged), self._path(final)):
            raise OSError(f"could not publish {final}")

    def all_rows(self) -> DataFrame:
        """The rows of all versions, with ``version`` and ``part``."""
        columns = f"{self.schema}, version int, part int"
        if not self.versions():
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(f"{self.root}/published")

    def current(self, parts: Sequence[int] | None = None) -> DataFrame:
        """The newest version of each part, or of some parts, reading no other folder."""
        rows = self.all_rows()
        rows = rows if parts is None else rows.filter(F.col("part").isin(list(parts)))
        newest: dict[int, list[int]] = {}
        for part, version in rows.groupBy("part").agg(F.max("version")).collect():
            newest.setdefault(version, []).append(part)
        wanted = F.lit(False)
        for version, some in newest.items():
            wanted = wanted | ((F.col("version") == version) & F.col("part").isin(some))
        return rows.filter(wanted).drop("version", "part")


def touched_parts(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select("part").distinct().collect())
