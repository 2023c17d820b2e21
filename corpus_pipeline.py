"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.decontamination import drop_contaminated
from prepkit.llm.language import keep_identified
from prepkit.llm.line_dedup import remove_repeated_lines
from prepkit.llm.near_duplicates import keep_one_of_each_group
from prepkit.llm.packing import pack_documents
from prepkit.session import save_table
from prepkit.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the documents whose language can be told."""
    return keep_identified(docs)


def remove_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes out lines that repeat others. Documents that consist of nothing else go."""
    found = remove_repeated_lines(docs, removed_name="_removed_lines")
    return found.filter((F.col("_removed_lines") == 0) | (F.trim("text") != "")) \
        .withColumn("n_chars", F.when(F.col("_removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))) \
        .select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain items of the evaluation benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Assigns what is left to training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)


STAGES = [
    ("language", identify_language),
    ("line_dedup", remove_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``; each result is saved and read by the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, base_dir), name)
    return docs
