"""Nearest-neighbour imputation.

A missing value is taken from the most similar complete row. Equal feature tuples are collapsed on both
sides first, so repeated answers cost nothing extra, and the search runs over cells that follow the density
of the donors, so one extreme value changes neither result nor run time much.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import qcol
from prepkit.operators.neighbours import nearest_points
from prepkit.session import save_table


def knn_impute(df: DataFrame, target: str, features: Sequence[str], key: str, split_col: str = "split",
               train_value: str = "train", flag: str = "imputed") -> DataFrame:
    """Fill NULL ``target`` from the nearest training donor on ``features`` (1 neighbour).

    Present values are unchanged; ``flag`` marks filled rows. Rows whose features are
    incomplete cannot be matched and keep NULL. Equally near donors are told apart by ``key``,
    a whole number: the smallest wins.
    """
    fcols = [f"_f{j}" for j in range(len(features))]
    base = df.withColumns({fc: qcol(f).cast("double") for fc, f in zip(fcols, features)})
    complete = F.lit(True)
    for fc in fcols:
        complete = complete & F.col(fc).isNotNull()
    donors = base.filter((F.col(split_col) == train_value) & qcol(target).isNotNull() & complete) \
        .groupBy(*fcols).agg(F.min(F.struct(qcol(key).alias("k"), qcol(target).alias("v"))).alias("_b")) \
        .select(*fcols, F.col("_b.k").alias("_id"), F.col("_b.v").alias("_value"))
    # Saved, so that the numbers of the tuples stay the same.
    queries = save_table(base.filter(qcol(target).isNull() & complete).select(*fcols).distinct()
                         .withColumn("_id", F.monotonically_increasing_id()), "incomplete")
    donors = save_table(donors, "donors")
    if donors.isEmpty() or queries.isEmpty():
        return df.withColumn(flag, F.lit(False))
    found = nearest_points(queries, donors, "_id", fcols).select(F.col("key").alias("_id"), "near") \
        .join(donors.select(F.col("_id").alias("near"), "_value"), "near")
    filled = base.join(queries.join(found, "_id").select(*fcols, "_value"), fcols, "left")
    out = filled.withColumn(flag, qcol(target).isNull() & F.col("_value").isNotNull()) \
        .withColumn(target, F.coalesce(qcol(target), F.col("_value").cast(df.schema[target].dataType)))
    return out.select(*[qcol(c) for c in df.columns], flag)
