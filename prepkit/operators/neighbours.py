"""Exact nearest neighbours among points, over cells that follow their density.

A bounded sample of the points is cut in half again and again, each time across its longest side, until
every cell should hold about ``CELL_POINTS`` points. One far or crowded place therefore never makes the
other cells coarse or full. The search then takes two steps:

1. each query is compared with the points of its own cell, which bounds how far its nearest points can be;
2. it visits every other cell that this distance reaches, and no other cell can hold a nearer point.

The sample only places the cuts. All points are searched, and the result is exact for any cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.session import save_table

CELL_POINTS = 1_000
MAX_CELLS = 1 << 16
SAMPLED_PER_CELL = 16


class DensityCells:
    """Cuts of space into numbered cells: (axis, value, below, above), with cells as negative numbers."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.cuts: list[tuple[int, float, int, int]] = []
        self.count = 0
        self._split(sample, cells)

    def _split(self, points: np.ndarray, cells: int) -> int:
        sides = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        if cells <= 1 or not sides.max() > 0:
            self.count += 1
            return -self.count
        axis = int(sides.argmax())
        values = np.sort(points[:, axis])
        value = values[len(values) // 2]
        if value == values[0]:
            value = values[np.searchsorted(values, value, "right")]
        me, above = len(self.cuts), points[:, axis] >= value
        self.cuts.append(None)
        self.cuts[me] = (axis, float(value), self._split(points[~above], cells // 2), self._split(points[above], cells - cells // 2))
        return me

    def reached(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) pairs of the cells within ``radius`` of each point along every axis."""
        rows, cells, waiting = [], [], [(0 if self.cuts else -1, np.arange(len(points)))]
        while waiting:
            node, some = waiting.pop()
            if not len(some):
                continue
            if node < 0:
                rows.append(some)
                cells.append(np.full(len(some), -node))
                continue
            axis, value, below, above = self.cuts[node]
            x, r = points[some, axis], radius[some]
            waiting += [(below, some[x - r < value]), (above, some[x + r >= value])]
        return (np.concatenate(rows), np.concatenate(cells)) if rows else (np.zeros(0, int),) * 2


def nearest_in_cell(queries: np.ndarray, keys: np.ndarray, points: np.ndarray, k: int):
    """(query row, key, squared distance) of the ``k`` nearest points, equal distances by key."""
    order = np.argsort(keys, kind="stable")
    keys, points = keys[order], points[order]
    step = max(1, 1_000_000 // max(1, len(points)))
    for start in range(0, len(queries), step):
        part = queries[start : start + step]
        distance = sum((part[:, [a]] - points[:, a]) ** 2 for a in range(points.shape[1]))
        last = np.partition(distance, k - 1, axis=1)[:, k - 1 : k] if k < len(points) else np.inf
        row, at = np.nonzero(distance <= last)
        found = distance[row, at]
        order = np.lexsort((at, found, row))
        row, at, found = row[order], at[order], found[order]
        first = np.searchsorted(row, row)
        keep = np.arange(len(row)) - first < k
        yield row[keep] + start, keys[at[keep]], found[keep]


def nearest_points(queries: DataFrame, points: DataFrame, key: str, coords: Sequence[str], k: int = 1) -> DataFrame:
    """(key, near, distance2): the ``k`` nearest ``points`` of each query, with squared distances.

    Both tables have one row per ``key``, a whole number, and coordinates without nulls. Equal
    distances go to the smaller key. A point that is also a query is its own nearest point. Equal
    places should be collapsed first, since all points at one place share a cell.
    """
    columns = [F.col(key).cast("long").alias("key"), *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(coords))]
    points, queries = save_table(points.select(*columns), "points"), save_table(queries.select(*columns), "queries")
    axes = points.columns[1:]
    n = points.count()
    cells = min(MAX_CELLS, -(-n // CELL_POINTS))
    share = min(1.0, cells * SAMPLED_PER_CELL / max(n, 1))
    sample = points.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * float(1 << 30)).select(*axes).toPandas()
    shared = queries.sparkSession.sparkContext.broadcast(DensityCells(sample.to_numpy(float), cells))
    kind = ", ".join(f"{a} double" for a in axes)

    def routed(table: DataFrame, visits: bool) -> DataFrame:
        """Rows beside their own cell or, for ``visits``, beside all other cells within ``reach``."""
        def run(batches):
            for batch in batches:
                at = np.column_stack([batch[a].to_numpy() for a in axes]).reshape(-1, len(axes))
                row, cell = shared.value.reached(at, np.zeros(len(at)))
                if visits:
                    own = np.zeros(len(at), int)
                    own[row] = cell
                    row, cell = shared.value.reached(at, batch["reach"].to_numpy())
                    row, cell = row[cell != own[row]], cell[cell != own[row]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int64()), *(batch[c].take(pa.array(row)) for c in ("key", *axes))], ["cell", "key", *axes])
        return table.mapInArrow(run, f"cell long, key long, {kind}")

    def search(asked, held):
        at, there = (np.column_stack([t[a].to_numpy() for a in axes]).reshape(-1, len(axes)) for t in (asked, held))
        found = list(nearest_in_cell(at, held["key"].to_numpy(), there, k)) if len(at) and len(there) else []
        row, near, distance = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0)] * 3
        return pa.table({"key": asked["key"].take(pa.array(row, pa.int64())), "near": pa.array(near, pa.int64()),
                         "distance2": pa.array(distance, pa.float64())})

    placed = save_table(routed(points, False), "placed")

    def searched(asked: DataFrame) -> DataFrame:
        return asked.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(search, "key long, near long, distance2 double")

    nearby = save_table(searched(routed(queries, False)), "nearby")
    # A little further than the k-th distance, so that rounding hides no equal one.
    reach = nearby.groupBy("key").agg(F.when(F.count("near") >= k, F.sqrt(F.max("distance2")) * (1 + 1e-9)).alias("reach"))
    asked = queries.join(reach, "key", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    best = Window.partitionBy("key").orderBy("distance2", "near")
    return nearby.unionByName(searched(routed(asked, True))).withColumn("_at", F.row_number().over(best)) \
        .filter(F.col("_at") <= k).drop("_at")
