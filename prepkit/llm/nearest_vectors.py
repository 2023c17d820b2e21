"""Nearest neighbours by inner product over learned partitions.

A bounded sample of the vectors is linked to its own nearest neighbours. This graph is halved
again and again along its smoothest direction, which cuts few links and gives parts of equal
size, and a small linear classifier learns to tell a vector's part. It then sends every vector
of the table to its most probable part, and every query to as many of its most probable parts
as the sample needs to find ``TARGET_RECALL`` of its neighbours. There, all vectors are compared
exactly, in blocks of bounded size, however many vectors a part has received.

Equal vectors are searched as one and listed by id afterwards, so a very common vector costs no
more than any other.

Defined results: vectors that are null, zero or hold a null, NaN or infinite component take no
part; ties go to the smaller id; with fewer candidates than asked for, all are returned; an
empty table gives an empty table.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.session import save_table
from prepkit.sources.tables import read_table

SAMPLED_VECTORS = 4000
GRAPH_NEIGHBOURS = 10
TARGET_RECALL = 0.97
BLOCK_ROWS = 2048


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    near = np.empty((len(x), k), np.int64)
    for first in range(0, len(x), 512):
        scores = x[first : first + 512] @ x.T
        scores[np.arange(len(scores)), np.arange(first, first + len(scores))] = -np.inf
        near[first : first + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Parts of nearly equal size that keep neighbours together."""
    label = np.zeros(len(near), np.int64)

    def split(rows: np.ndarray, first: int, count: int):
        if count == 1:
            label[rows] = first
            return
        place = np.full(len(near), -1)
        place[rows] = np.arange(len(rows))
        a, b = np.repeat(np.arange(len(rows)), near.shape[1]), place[near[rows].ravel()]
        a, b = a[b >= 0], b[b >= 0]
        degree = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows)) + 1
        x = rng.standard_normal(len(rows))
        for _ in range(60):
            x -= (x * degree).sum() / degree.sum()
            x = (x + np.bincount(a, x[b], len(rows)) + np.bincount(b, x[a], len(rows))) / degree
            x /= np.abs(x).max() or 1
        order, left = np.argsort(x, kind="stable"), count // 2
        cut = len(rows) * left // count
        split(rows[order[:cut]], first, left)
        split(rows[order[cut:]], first + left, count - left)

    split(np.arange(len(near)), 0, parts)
    return label


def fit_router(x: np.ndarray, near: np.ndarray, label: np.ndarray, parts: int) -> np.ndarray:
    """Weights of a softmax classifier of the parts in which a vector's neighbours lie."""
    wanted = np.zeros((len(x), parts))
    np.add.at(wanted, (np.arange(len(x))[:, None], np.column_stack([label, label[near]])), 1 / (near.shape[1] + 1))
    x = with_constant(x)
    weights, mean, spread = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for step in range(1, 301):
        p = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        gradient = x.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(x)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights


def with_constant(x: np.ndarray) -> np.ndarray:
    length = np.sqrt((x**2).sum(axis=1, keepdims=True))
    return np.column_stack([x / np.maximum(length, 1e-300), np.ones(len(x))])


def fit_partitions(x: np.ndarray, parts: int, seed: int = 0) -> tuple[np.ndarray, int]:
    """(weights, probes): the router, and how many parts a query has to visit."""
    k = min(GRAPH_NEIGHBOURS, len(x) - 1)
    if parts < 2 or k < 1:
        return np.zeros((x.shape[1] + 1, 1)), 1
    near = neighbour_graph(x, k)
    weights = fit_router(x, near, balanced_parts(near, parts, np.random.default_rng(seed)), parts)
    order = np.argsort(-(with_constant(x) @ weights), axis=1)
    visited = (order[:, :, None] == order[near, 0][:, None, :]).any(axis=1) * \
        (order[:, :, None] == order[near, 0][:, None, :]).argmax(axis=1)
    enough = [probes for probes in range(1, parts + 1) if (visited < probes).mean() >= TARGET_RECALL]
    return weights, enough[0]


def usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(vector, lambda v: v != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    flat = pa.chunked_array(column.chunks, column.type).combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def smallest_ids(rows: DataFrame, k: int) -> DataFrame:
    """The k smallest ids of each vector, first within slices so that no group has to be in one task."""
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(64)))
    for group in (["vector_key", "slice"], ["vector_key"]):
        rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*group).orderBy("id"))).filter(F.col("nth") <= k)
    return rows.drop("slice")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                    vector_col: str = "embedding", parts: int | None = None) -> DataFrame:
    """(query_id, rank, id, score): the k nearest other vectors of each row where ``is_query`` holds."""
    vector = F.col(vector_col).cast("array<double>")
    rows = save_table(vectors.filter(usable(vector)).select(
        F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("query"))
        .withColumn("vector_key", F.sha2(F.array_join("vector", ","), 256)), "vectors")
    members = save_table(smallest_ids(rows, k + 1), "vector-ids")
    distinct = members.filter("nth = 1").select(F.col("id").alias("found"), "vector", "vector_key")
    asked = rows.filter("query").select("id", "vector_key")
    queries = distinct.join(asked.select("vector_key").distinct(), "vector_key", "left_semi")

    total = distinct.count()
    parts = parts or max(1, min(64, int(sqrt(total) / 6)))
    drawn = distinct.filter(F.pmod(F.xxhash64("found"), F.lit(1 << 32)) < SAMPLED_VECTORS / max(total, 1) * float(1 << 32))
    sample = np.array([r["vector"] for r in drawn.orderBy("found").select("vector").collect()], float)
    weights, probes = fit_partitions(sample, parts) if len(sample) else (np.zeros((1, 1)), 1)
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def routed(rows, visits):
        @F.pandas_udf("array<int>")
        def route(vector):
            import pandas as pd

            order = np.argsort(-(with_constant(np.stack(vector)) @ shared.value), axis=1) if len(vector) else []
            return pd.Series([o[:visits] for o in order], dtype=object)
        return rows.withColumn("part", F.explode(route("vector")))

    rows_in = save_table(routed(distinct, 1), "routed")
    asked_in = save_table(routed(queries, probes), "routed-queries")
    slices = rows_in.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_slices")) \
        .join(asked_in.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("query_slices")), "part")

    def dealt(side, own, other):
        """Each row once for every slice of the other side."""
        return side.join(F.broadcast(slices), "part").withColumn(own, F.pmod(F.xxhash64("found"), F.col(f"{own}s")).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))) \
            .select("part", "row_slice", "query_slice", "found", "vector").groupBy("part", "row_slice", "query_slice")

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, asked = rows["found"].to_numpy(), queries["found"].to_numpy()
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(ids) and len(asked):
            scores = matrix(queries["vector"]) @ matrix(rows["vector"]).T
            for query, row in zip(asked, scores):
                least = np.partition(row, -(k + 1))[-(k + 1)] if len(row) > k + 1 else -np.inf
                best = np.nonzero(row >= least)[0]
                best = best[np.lexsort((ids[best], -row[best]))][: k + 1]
                for column, values in zip(out, (np.full(len(best), query), ids[best], row[best])):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], ["query", "found", "score"])

    found = dealt(asked_in, "query_slice", "row_slice").cogroup(dealt(rows_in, "row_slice", "query_slice")) \
        .applyInArrow(compare, "query long, found long, score double")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    found = found.withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= k + 1).drop("nth")
    same = members.join(distinct.select("found", "vector_key"), "vector_key").select("found", F.col("id").alias(id_col))
    asked = asked.join(distinct.select(F.col("found").alias("query"), "vector_key"), "vector_key") \
        .select("query", F.col("id").alias("query_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    listed = Window.partitionBy("query").orderBy(F.desc("score"), id_col)
    found = found.join(same, "found").withColumn("nth", F.row_number().over(listed)).filter(F.col("nth") <= k + 1)
    return found.join(asked, "query").filter(F.col("query_id") != F.col(id_col)) \
        .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to audit what a corpus holds around them."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
