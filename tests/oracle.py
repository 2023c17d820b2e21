"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["properties_2017", "predictions_2017", "airconditioningtype", "architecturalstyletype", "buildingclasstype",
          "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype", "mall_customers",
          "dev_survey", "flowers", "sale_deliveries", "events", "orders", "lineitem"]


def data_dir(sf: str) -> str:
    """A table folder below TEST_DATA_DIR; the small odd-rows copy may sit beside it."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, sf)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.normpath(root)), sf)
    return path


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    """Floats compared to ``digits`` decimals or 10 significant digits, whichever is coarser,
    so that summation-order noise in large values does not count as a difference."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10.0 ** -digits:
            return 0.0
        return float(f"{round(v, digits):.10g}")
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, base_dir: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got, digits), normalized(expected, digits)
    for a, b in zip(g, e):
        assert a == b, (a, b)
