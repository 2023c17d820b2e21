"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.session import save_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, itself included.

    Alternates two steps until no link changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm of
    the longest path. A node with very many links is reduced to its smallest neighbour before
    the shuffle, and its links meet that value in a join that Spark can split. Links from a node
    to itself and links with a null end are ignored.
    """
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")) \
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") > F.col("lo"))).distinct()
    links, before = save_table(links, "links"), None
    while (now := _digest(links)) != before:
        before = now
        links = save_table(_smaller_to_smallest(_larger_to_smallest(links)), "links")
    roots = links.select(F.col("lo").alias("node")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
        .unionByName(roots.withColumn("component", F.col("node")))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array(F.struct(F.col("hi").alias("x"), F.col("lo").alias("y")),
                                          F.struct(F.col("lo").alias("x"), F.col("hi").alias("y")))).alias("e")) \
        .select("e.x", "e.y")
    smallest = ends.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
    return ends.filter("y > x").join(smallest, "x").select(F.col("y").alias("hi"), F.col("m").alias("lo"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    handed = links.join(smallest, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return handed.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()
