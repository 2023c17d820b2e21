"""Cache acquire semantics, CSV scans and the restartable streaming latest-sale table."""

import os
from prepkit.sources.cache import cache_is_complete, cached_acquire
from prepkit.sources.files import csv_scan, csv_sink
from prepkit.sources.tables import read_table


def test_cache_miss_then_hit(spark, sf001, tmp_path):
    cache = str(tmp_path / "shoppers")
    calls = []

    def source():
        calls.append(1)
        return read_table(spark, sf001, "mall_customers")

    miss = cached_acquire(spark, source, cache)
    assert calls == [1] and cache_is_complete(spark, cache)

    def failing():
        raise AssertionError("source read on a cache hit")

    hit = cached_acquire(spark, failing, cache)
    assert miss.schema == hit.schema
    assert sorted(map(tuple, miss.collect())) == sorted(map(tuple, hit.collect()))
    assert sorted(map(tuple, hit.collect())) == sorted(map(tuple, read_table(spark, sf001, "mall_customers").collect()))


def test_interrupted_write_is_not_a_hit(spark, sf001, tmp_path):
    cache = str(tmp_path / "c")
    # Simulates a stop during the write: files exist but the write never committed.
    os.makedirs(cache)
    with open(os.path.join(cache, "part-0.parquet"), "w") as fh:
        fh.write("partial")
    assert not cache_is_complete(spark, cache)
    staging_only = str(tmp_path / "d")
    read_table(spark, sf001, "mall_customers").write.parquet(staging_only + ".staging-x")
    assert not cache_is_complete(spark, staging_only)
    out = cached_acquire(spark, lambda: read_table(spark, sf001, "mall_customers"), staging_only)
    assert out.count() == read_table(spark, sf001, "mall_customers").count()


def test_csv_scan_infers_and_accepts_schema(spark, tmp_path):
    # Made-up shopper rows, including a padded value and an empty field.
    df = spark.createDataFrame([(1, " Male", 30, None), (2, "Female", 41, 70)],
                               "customer_id long, gender string, age long, annual_income long")
    path = str(tmp_path / "export")
    csv_sink(df, path, single_file=True)
    inferred = csv_scan(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["bigint", "string", "bigint", "bigint"]
    assert sorted(map(tuple, inferred.collect())) == [(1, " Male", 30, None), (2, "Female", 41, 70)]
    declared = csv_scan(spark, path, "customer_id string, gender string, age string, annual_income string")
    assert declared.first()["age"] in ("30", "41")
