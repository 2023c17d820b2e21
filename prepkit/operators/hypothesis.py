"""Two-sample and k-sample tests, and correlation, as Spark aggregates.

Spark reduces the data to per-group counts, means and variances in one aggregate (two for
the median-centred variance test). Only the final tail probability is evaluated in Python,
by an Arrow-batched UDF over the one-row result, so every test stays a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from prepkit.functions.special import f_upper_p, t_two_sided_p
from prepkit.operators.quantiles import exact_quantiles_long
from prepkit.operators.ranking import average_ranks
from prepkit.operators.relational import join_small
from prepkit.session import save_table


@pandas_udf(DoubleType())
def t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
                      for a, b in zip(t, dof)], dtype="float64")


@pandas_udf(DoubleType())
def f_p_value(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b),
                                None if pd.isna(c) else float(c)) for a, b, c in zip(f, d1, d2)], dtype="float64")


def labelled(df: DataFrame, value: str, group_a: Column, group_b: Column) -> DataFrame:
    """(_g, _x) rows: 'a' or 'b' for the two groups, non-null values only."""
    g = F.when(group_a, F.lit("a")).when(group_b, F.lit("b"))
    return df.select(g.alias("_g"), F.col(value).cast("double").alias("_x")) \
        .filter(F.col("_g").isNotNull() & F.col("_x").isNotNull() & ~F.isnan("_x"))


def two_group_stats(lab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample variance of groups a and b, in one row or one per ``by``."""
    def part(g: str, fn, name: str):
        return fn(F.when(F.col("_g") == g, F.col("_x"))).alias(name)
    return lab.groupBy(*by).agg(part("a", F.count, "n_a"), part("b", F.count, "n_b"), part("a", F.avg, "mean_a"),
                   part("b", F.avg, "mean_b"), part("a", F.var_samp, "var_a"), part("b", F.var_samp, "var_b"))


def _t_columns(equal_var: Column) -> tuple[Column, Column]:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("var_a"), F.col("var_b")
    pooled = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    se_pooled = F.sqrt(pooled * (1 / na + 1 / nb))
    se_welch = F.sqrt(va / na + vb / nb)
    welch_df = F.pow(va / na + vb / nb, 2) / (F.pow(va / na, 2) / (na - 1) + F.pow(vb / nb, 2) / (nb - 1))
    se = F.when(equal_var, se_pooled).otherwise(se_welch)
    dof = F.when(equal_var, na + nb - 2).otherwise(welch_df)
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / se)
    return t, F.when(ok, dof)


def t_test(df: DataFrame, value: str, group_a: Column, group_b: Column, equal_var: bool) -> DataFrame:
    """(n_a, n_b, mean_a, mean_b, t, df, p): pooled (Student) or Welch two-sided t-test."""
    stats = two_group_stats(labelled(df, value, group_a, group_b))
    t, dof = _t_columns(F.lit(equal_var))
    out = stats.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    return out.withColumn("p", t_p_value("t", "df"))


def welch_by(lab: DataFrame, by: str) -> DataFrame:
    """(by, n_a, n_b, mean_a, mean_b, t, df, p) of Welch's test per value of ``by`` over (by, _g, _x) rows."""
    t, dof = _t_columns(F.lit(False))
    return two_group_stats(lab, [by]).select(by, "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df")) \
        .withColumn("p", t_p_value("t", "df"))


def _anova_from_groups(per: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Totals over a per-group table (_g, n, s, ssw) and the F statistic."""
    tot = per.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("s").alias("s"),
                  F.sum(F.col("s") * F.col("s") / F.col("n")).alias("s2n"), F.sum("ssw").alias("ssw"), *extra)
    g, n = F.col("groups").cast("double"), F.col("n").cast("double")
    ssb = F.col("s2n") - F.col("s") * F.col("s") / n
    ok = (F.col("groups") >= 2) & (n - g >= 1) & (F.col("ssw") > 0)
    return tot.withColumns({"f": F.when(ok, (ssb / (g - 1)) / (F.col("ssw") / (n - g))),
                            "df1": F.when(ok, g - 1), "df2": F.when(ok, n - g)})


def _group_sums(x: Column):
    return [F.count(x).alias("n"), F.sum(x).alias("s"),
            F.coalesce(F.var_samp(x) * (F.count(x) - 1), F.lit(0.0)).alias("ssw")]


def anova_table(lab: DataFrame) -> DataFrame:
    """(groups, n, f, df1, df2) of a one-way ANOVA over (_g, _x) rows."""
    per = lab.groupBy("_g").agg(*_group_sums(F.col("_x")))
    return _anova_from_groups(per).select("groups", "n", "f", "df1", "df2")


def one_way_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """(groups, n, f, df1, df2, p) over rows with both group and value present."""
    lab = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_x")) \
        .filter(F.col("_g").isNotNull() & F.col("_x").isNotNull() & ~F.isnan("_x"))
    return anova_table(lab).withColumn("p", f_p_value("f", "df1", "df2"))


def _centred(lab: DataFrame) -> DataFrame:
    """(_g, _x, _z) with _z = |x − exact median of its group|."""
    lab = save_table(lab, "labelled")
    med = exact_quantiles_long(lab, ["_g"], "_x", [0.5]).select("_g", F.col("value").alias("_med"))
    return join_small(lab, med, "_g").withColumn("_z", F.abs(F.col("_x") - F.col("_med")))


def _levene_and_moments(lab: DataFrame) -> DataFrame:
    """One row with the two groups' moments and the median-centred F statistic."""
    z = _centred(lab)
    per = z.groupBy("_g").agg(*_group_sums(F.col("_z")), F.avg("_x").alias("mean_x"), F.var_samp("_x").alias("var_x"))
    def pick(g, c):
        return F.max(F.when(F.col("_g") == g, F.col(c)))
    out = _anova_from_groups(per, [pick("a", "n").alias("n_a"), pick("b", "n").alias("n_b"),
                                   pick("a", "mean_x").alias("mean_a"), pick("b", "mean_x").alias("mean_b"),
                                   pick("a", "var_x").alias("var_a"), pick("b", "var_x").alias("var_b")])
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    return out.select(F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"),
                      "mean_a", "mean_b", "var_a", "var_b", F.when(ok, F.col("f")).alias("w"),
                      F.when(ok, F.col("df1")).alias("df1"), F.when(ok, F.col("df2")).alias("df2"))


def levene_test(df: DataFrame, value: str, group_a: Column, group_b: Column) -> DataFrame:
    """(n_a, n_b, w, df1, df2, p) of the median-centred equal-variance test."""
    return _levene_and_moments(labelled(df, value, group_a, group_b)) \
        .select("n_a", "n_b", "w", "df1", "df2").withColumn("p", f_p_value("w", "df1", "df2"))


def variance_checked_t_test(df: DataFrame, value: str, group_a: Column, group_b: Column,
                            alpha: float = 0.05) -> DataFrame:
    """The equal-variance test, then the t-test it selects: pooled when its p > ``alpha``.

    (n_a, n_b, mean_a, mean_b, levene_w, levene_p, equal_var, t, df, p)
    """
    stats = _levene_and_moments(labelled(df, value, group_a, group_b)) \
        .withColumn("levene_p", f_p_value("w", "df1", "df2"))
    stats = stats.withColumn("equal_var", F.when(F.col("levene_p").isNotNull(), F.col("levene_p") > alpha))
    t, dof = _t_columns(F.coalesce(F.col("equal_var"), F.lit(False)))
    out = stats.select("n_a", "n_b", "mean_a", "mean_b", F.col("w").alias("levene_w"), "levene_p", "equal_var",
                       t.alias("t"), dof.alias("df"))
    return out.withColumn("p", t_p_value("t", "df"))


def correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(x, y, n, pearson, spearman) per pair over rows with both values present.

    Spearman is the Pearson coefficient of average ranks (ties share their mean rank),
    computed without a global window (``ranking.average_ranks``). The columns are saved once,
    and equal (x, y) rows are counted before they meet their ranks, so frequent values cost
    nothing extra.
    """
    numbers = save_table(df.select(*[F.col(c).cast("double").alias(c) for c in dict.fromkeys(c for p in pairs for c in p)]),
                         "numbers")
    rows = []
    for x, y in pairs:
        both = numbers.select(F.col(x).alias("_x"), F.col(y).alias("_y")) \
            .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull() & ~F.isnan("_x") & ~F.isnan("_y"))
        n, pearson, vx, vy = both.agg(F.count(F.lit(1)), F.corr("_x", "_y"), F.var_pop("_x"), F.var_pop("_y")).first()
        if n < 2 or not vx > 0 or not vy > 0:
            rows.append((x, y, n, None, None))
            continue
        ranked = both.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("_w")) \
            .join(average_ranks(both.select("_x"), "_x", "_rx"), "_x") \
            .join(average_ranks(both.select("_y"), "_y", "_ry"), "_y")
        dx, dy, w = F.col("_rx") - (n + 1) / 2, F.col("_ry") - (n + 1) / 2, F.col("_w")
        spearman = ranked.agg(F.sum(w * dx * dy) / F.sqrt(F.sum(w * dx * dx)) / F.sqrt(F.sum(w * dy * dy))).first()[0]
        rows.append((x, y, n, pearson, spearman))
    return df.sparkSession.createDataFrame(rows, "x string, y string, n bigint, pearson double, spearman double")
