"""The numbers behind distribution charts, computed as Spark aggregates.

Histograms, box plots, kernel densities, mean intervals and two-way binned counts are all
grouped aggregates over the rows; only per-column limits (minimum, maximum, quartiles)
are computed first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import qcol
from prepkit.operators.relational import join_small
from prepkit.operators.quantiles import exact_quantiles_long, unpivot_values, wide_quantiles
from prepkit.session import save_table


def equal_width_bin(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """0-based bin of ``v`` over edges lo + i·width: [edge_i, edge_i+1), the last bin closed.

    The first guess floor((v − lo)/width) is corrected against the explicit edges, so a
    value sitting exactly on an edge always lands in the bin that edge opens.
    """
    guess = F.floor((v - lo) / width).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    edge = lo + guess.cast("double") * width
    nxt = lo + (guess + 1).cast("double") * width
    fixed = F.when(v < edge, guess - 1).when((v >= nxt) & (guess < bins - 1), guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def _limits(long: DataFrame, group: Sequence[str]) -> DataFrame:
    lim = long.groupBy(*group).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    const = F.col("_min") == F.col("_max")
    return lim.select(*group, F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                      F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """(attribute, bin, lower, upper, count) for every bin of every column, empty bins 0.

    Edges are min + i·(max − min)/bins; a constant column spans min ± 0.5.
    """
    long = unpivot_values(df, cols).filter(F.col("value").isNotNull())
    lim = _limits(long, ["attribute"]).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = join_small(long, lim, "attribute").select(
        "attribute", equal_width_bin(F.col("value"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
    counts = binned.groupBy("attribute", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = lim.select("attribute", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select("attribute", "bin", (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("lower"),
                       F.when(F.col("bin") == bins - 1, F.col("_hi"))
                       .otherwise(F.col("_lo") + (F.col("bin") + 1).cast("double") * F.col("_w")).alias("upper"))
    return grid.join(counts, ["attribute", "bin"], "left").select(
        "attribute", F.col("bin").cast("int"), "lower", "upper", F.coalesce("count", F.lit(0)).alias("count"))


def box_stats_long(long: DataFrame, group: Sequence[str], whis: float) -> DataFrame:
    """(group..., n, q1, median, q3, lower_whisker, upper_whisker, outliers) over (group, value).

    Whiskers are the most extreme values within [q1 − whis·IQR, q3 + whis·IQR] inclusive.
    """
    long = long.filter(F.col("value").isNotNull())
    qs = exact_quantiles_long(long, group, "value", [0.25, 0.5, 0.75])
    wide = qs.groupBy(*group).agg(F.max("n").alias("n"),
                                  *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(a)
                                    for q, a in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    iqr = F.col("q3") - F.col("q1")
    wide = wide.withColumns({"_lf": F.col("q1") - whis * iqr, "_uf": F.col("q3") + whis * iqr})
    j = join_small(long, wide.select(*group, "_lf", "_uf"), list(group))
    inside = (F.col("value") >= F.col("_lf")) & (F.col("value") <= F.col("_uf"))
    agg = j.groupBy(*group).agg(F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
                                F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
                                F.count(F.when(~inside, 1)).alias("outliers"))
    return wide.join(agg, list(group), "inner").select(*group, "n", "q1", "median", "q3", "lower_whisker",
                                                      "upper_whisker", "outliers")


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Box-plot numbers per numeric column (rows keyed by ``attribute``): exact quartiles of
    all columns, then one wide aggregate for whiskers and outlier counts."""
    qs = wide_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs, meta = [], []
    for i, c in enumerate(cols):
        (q1, n), (med, _), (q3, _) = qs[(c, 0.25)], qs[(c, 0.5)], qs[(c, 0.75)]
        if n == 0:
            continue
        lf, uf = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)
        v = F.nanvl(qcol(c).cast("double"), F.lit(None).cast("double"))
        inside = (v >= lf) & (v <= uf)
        aggs += [F.min(F.when(inside, v)).alias(f"lw{i}"), F.max(F.when(inside, v)).alias(f"uw{i}"),
                 F.count(F.when(v.isNotNull() & ~inside, 1)).alias(f"o{i}")]
        meta.append((i, c, n, q1, med, q3))
    row = df.agg(*aggs).first() if aggs else None
    rows = [(c, n, q1, med, q3, row[f"lw{i}"], row[f"uw{i}"], row[f"o{i}"]) for i, c, n, q1, med, q3 in meta]
    return df.sparkSession.createDataFrame(
        rows, "attribute string, n bigint, q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, outliers bigint")


def grouped_box_stats(df: DataFrame, group: str, value: str, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers of ``value`` within each value of ``group`` (NULL its own group)."""
    long = df.select(qcol(group).alias("_g"), qcol(value).cast("double").alias("value"))
    long = save_table(long.withColumn("_gk", F.coalesce(F.col("_g").cast("string"), F.lit("\u0000null"))), "values")
    out = box_stats_long(long.select("_gk", "value"), ["_gk"], whis)
    keys = long.select("_gk", "_g").distinct()
    return out.join(keys, "_gk").select(F.col("_g").alias(group), *[c for c in out.columns if c != "_gk"])


def group_mean_ci(df: DataFrame, groups: Sequence[Column], value: str, z: float = 1.96) -> DataFrame:
    """(groups..., n, mean, ci_low, ci_high): mean ± z·s/sqrt(n); bounds NULL for n < 2."""
    agg = df.filter(qcol(value).isNotNull()).groupBy(*groups).agg(
        F.count(qcol(value)).alias("n"), F.avg(qcol(value)).alias("mean"), F.stddev_samp(qcol(value)).alias("_s"))
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return agg.withColumns({"ci_low": F.when(ok, F.col("mean") - half), "ci_high": F.when(ok, F.col("mean") + half)}) \
        .drop("_s")


def grouped_density(df: DataFrame, group: str, value: str, points: int = 100, cut: float = 2.0,
                    rel_bin: float = 1.0 / 500) -> DataFrame:
    """(group, point, x, density): Gaussian kernel density per group on an even grid.

    Bandwidth h = s·n^(−1/5) (s the sample deviation); the grid runs from min − cut·h to
    max + cut·h. Values are first pre-binned to width h·rel_bin (exact for values already on
    that lattice), so the kernel sum runs over distinct bins rather than rows: each grid
    point differs from the exact density by well under 1% relative.
    """
    vals = df.select(qcol(group).alias("_g"), qcol(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    st = vals.groupBy("_g").agg(F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"),
                                F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))) \
        .filter(F.col("_h") > 0)
    st = st.withColumn("_bw", F.col("_h") * rel_bin)
    st = save_table(st, "spreads")
    binned = join_small(vals, st.select("_g", "_min", "_bw"), "_g") \
        .select("_g", F.round((F.col("_v") - F.col("_min")) / F.col("_bw")).alias("_b"), "_min", "_bw") \
        .groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_min").alias("_min"), F.first("_bw").alias("_bw")) \
        .select("_g", (F.col("_min") + F.col("_b") * F.col("_bw")).alias("_v"), "_c")
    lo, hi = F.col("_min") - cut * F.col("_h"), F.col("_max") + cut * F.col("_h")
    # Each distinct bin is paired with the fixed grid of its own group by an explode, so
    # the work is (distinct bins) × points and no row pairs are formed.
    params = st.select("_g", "_n", "_h", lo.alias("_lo"), hi.alias("_hi"))
    pts = join_small(binned, params, "_g").select(
        "_g", "_v", "_c", "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    pts = pts.withColumn("x", F.col("_lo") + F.col("point").cast("double") * (F.col("_hi") - F.col("_lo")) / (points - 1))
    u = (F.col("x") - F.col("_v")) / F.col("_h")
    kern = F.col("_c") * F.exp(-0.5 * u * u) / (F.col("_h") * F.lit((2 * 3.141592653589793) ** 0.5))
    dens = pts.groupBy("_g", "point").agg(F.first("x").alias("x"), (F.sum(kern) / F.first("_n")).alias("density"))
    return dens.select(F.col("_g").alias(group), F.col("point").cast("int"), "x", "density")


def joint_distribution(df: DataFrame, by: str, x: str, y: str, bins: int = 10) -> DataFrame:
    """(by, x_bin, y_bin, count): non-empty cells of a two-way equal-width binning, plus the
    marginal rows of each axis (the other bin NULL), per value of ``by``.

    Bin limits come from all rows; cells and both marginals come from one grouping-sets
    aggregate.
    """
    base = df.select(qcol(by).alias(by), qcol(x).cast("double").alias("_x"), qcol(y).cast("double").alias("_y")) \
        .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    lim = base.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if lim[0] is None:
        return base.select(by, F.lit(None).cast("int").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"),
                           F.lit(0).cast("long").alias("count")).limit(0)

    def axis(c, lo, hi):
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        return equal_width_bin(F.col(c), F.lit(float(lo)), F.lit((float(hi) - float(lo)) / bins), bins)
    binned = base.select(by, axis("_x", lim[0], lim[1]).alias("x_bin"), axis("_y", lim[2], lim[3]).alias("y_bin"))
    return binned.groupingSets([[by, "x_bin", "y_bin"], [by, "x_bin"], [by, "y_bin"]], by, "x_bin", "y_bin") \
        .agg(F.count(F.lit(1)).alias("count"))
