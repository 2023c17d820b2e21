"""A uniform random shuffle of a table into shards whose row counts differ by at most one.

How many rows go from each input partition to each shard is drawn first: a matrix whose rows
add up to the partitions' sizes and whose columns add up to the shards' sizes, drawn from the
hypergeometric law that a perfect shuffle of all rows would follow. Each partition then orders
its rows at random and deals them out by its row of the matrix, and each shard orders what it
received at random again. Every order of the rows is thus equally likely, and no shard needs
rebalancing. The only thing the driver sees is one number for each partition.

Defined results: null and equal texts are rows like any others; repeated rows get slots of their
own; an empty table gives an empty table; the input's columns are kept.
"""

from __future__ import annotations

from math import exp, lgamma
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.numbering import number_within
from prepkit.session import save_table
from prepkit.sources.tables import read_table

ROWS_SORTED_TOGETHER = 1_000_000


def draw_hypergeometric(rng: Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are good.

    Inverts the distribution from its mode outwards, so the work grows with its spread only.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n, k):
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    up = down = mode
    p_up = p_down = exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - p_up
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(rows_in: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows to send from each partition to each shard."""
    rng, total = Random(seed), sum(rows_in)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in rows_in:
        sent, others = [], sum(room)
        for s, free in enumerate(room):
            others -= free
            sent.append(draw_hypergeometric(rng, free, others, rows) if others else rows)
            rows -= sent[-1]
        room = [free - k for free, k in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with shard (from 0) and slot, the place in the shard (0, 1, 2... without gaps)."""
    spark = rows.sparkSession
    saved = save_table(rows.withColumn("_part", F.spark_partition_id())
                       .withColumn("_draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())), "shuffled")
    sizes = sorted((r["_part"], r["n"]) for r in saved.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    chunks = max(64, sum(n for _, n in sizes) // (shards * ROWS_SORTED_TOGETHER))
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    dealt = spark.createDataFrame([(part, [sum(sent[: s + 1]) for s in range(shards)])
                                   for (part, _), sent in zip(sizes, matrix)], "_part int, _ends array<long>")
    placed = number_within(saved, "_part", "_draw", "_place", chunks).join(dealt, "_part")
    sent = placed.withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place")))) \
        .withColumn("_again", F.xxhash64(F.lit(seed + 1), "_draw"))
    return number_within(save_table(sent.select(*rows.columns, "shard", "_again"), "sent"), "shard", "_again", "slot",
                         chunks).select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """All documents shuffled into shards for parallel training readers: which shard and slot each
    goes to, with its size in bytes and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents") \
        .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, shards) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))
