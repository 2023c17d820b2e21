"""Feature preparation: interval bins, one-hot columns, seeded splits and scalers.

Fitted state (bin edges, categories, split thresholds, scaler limits) is a handful of
scalars computed by an aggregate; applying it is a projection with literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.columns import qcol
from prepkit.operators.quantiles import quantile_values
from prepkit.session import checkpoint_dir, save_table


def _edge_text(v: float) -> str:
    v = float(v)
    return str(int(v)) if v.is_integer() else repr(v)


def bin_by_edges(df: DataFrame, col: str, edges: Sequence[float], right: bool = True,
                 prefix: str = "bin") -> DataFrame:
    """Adds ``<prefix>_index``, ``_lower``, ``_upper`` and ``label`` for interval bins.

    With ``right=True`` bin i is (edge_i, edge_i+1]; with ``right=False`` it is
    [edge_i, edge_i+1). Values outside every bin, and NULL, give NULL in all four.
    """
    c = qcol(col)
    idx = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = ((c > lo) & (c <= hi)) if right else ((c >= lo) & (c < hi))
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    lowers = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    uppers = F.array(*[F.lit(float(e)) for e in edges[1:]])
    fmt = "({}, {}]" if right else "[{}, {})"
    labels = F.array(*[F.lit(fmt.format(_edge_text(lo), _edge_text(hi))) for lo, hi in zip(edges[:-1], edges[1:])])
    out = df.withColumn(f"{prefix}_index", idx.cast("int"))
    idx_col = F.col(f"{prefix}_index")
    pos = idx_col + 1
    return out.withColumns({f"{prefix}_lower": F.when(idx_col.isNotNull(), F.element_at(lowers, pos)),
                            f"{prefix}_upper": F.when(idx_col.isNotNull(), F.element_at(uppers, pos)),
                            "label": F.when(idx_col.isNotNull(), F.element_at(labels, pos))})


def in_interval(col: str, lower: float, upper: float, right: bool = True) -> Column:
    c = qcol(col)
    cond = ((c > lower) & (c <= upper)) if right else ((c >= lower) & (c < upper))
    return cond


def quantile_bins(df: DataFrame, col: str, name: str = "quartile", probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Bins by exact quantile edges: bin 1 is [min, q1], bin j > 1 is (edge_j−1, edge_j];
    where edges coincide a value goes to the lowest bin holding it; NULL gives NULL."""
    edges = quantile_values(df, col, [0.0, *probs, 1.0])
    c = qcol(col)
    if edges[0] is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    expr = F.when(c.isNull(), F.lit(None))
    for j in range(1, len(edges)):
        lo_ok = (c >= edges[0]) if j == 1 else (c > edges[0])
        expr = expr.when(lo_ok & (c <= edges[j]), F.lit(j))
    return df.withColumn(name, expr.cast("int"))


def one_hot(df: DataFrame, col: str, drop_first: bool = True) -> DataFrame:
    """0/1 int column per sorted category (the first dropped), the source column removed.

    Categories are the distinct non-null values, as many as there are; NULL gives all zeros.
    """
    cats = sorted(r[0] for r in df.select(qcol(col)).filter(qcol(col).isNotNull()).distinct().collect())
    if drop_first:
        cats = cats[1:]
    out = df.withColumns({str(v): F.coalesce((qcol(col) == F.lit(v)).cast("int"), F.lit(0)) for v in cats})
    return out.drop(col)


# --- reproducible exact-size splits ------------------------------------------------------

_DIGIT_BITS = 16
_MASK = (1 << _DIGIT_BITS) - 1


def split_sizes(n: int, first: float = 0.8, second: float = 0.75) -> tuple[int, int, int]:
    """Sizes of a two-stage split: m = floor(first·n), train = floor(second·m)."""
    import math

    m = math.floor(first * n)
    train = math.floor(second * m)
    return train, m - train, n - m


def _digit(h: Column, level: int) -> Column:
    shift = 64 - _DIGIT_BITS * (level + 1)
    top = F.shiftright(h, shift)
    return top if level == 0 else top.bitwiseAND(F.lit(_MASK))


def _prefix(h: Column, level: int) -> Column:
    return F.shiftright(h, 64 - _DIGIT_BITS * level)


def _rank_thresholds(keyed: DataFrame, boundaries: Sequence[int]) -> list[tuple]:
    """For each boundary position B, a threshold in the row order by ``_h`` below which
    exactly B rows lie.

    Radix selection: each pass counts the rows of the boundary's current hash prefix by the
    next 16-bit digit (at most 65,536 small rows per boundary reach the driver) and fixes
    that digit. Returns per boundary ("prefix", level, value), meaning rows whose prefix is
    below ``value`` are below; or ("tie", hash, r) when B falls inside a run of equal hashes,
    of which the first r rows are below.
    """
    state = {b: (0, 0, b) for b in boundaries}  # boundary -> (level, prefix value, rows still needed)
    result: dict[int, tuple] = {}
    while len(result) < len(state):
        active = [b for b in state if b not in result]
        level = state[active[0]][0]
        conds = []
        for b in active:
            lvl, pref, _ = state[b]
            conds.append((b, F.lit(True) if lvl == 0 else (_prefix(F.col("_h"), lvl) == F.lit(pref))))
        level_set = {state[b][0] for b in active}
        if len(level_set) != 1:
            level = min(level_set)
            active = [b for b in active if state[b][0] == level]
            conds = [(b, c) for b, c in conds if b in active]
        tagged = keyed.select(F.explode(F.array(*[F.when(c, F.lit(b)) for b, c in conds])).alias("_b"),
                              _digit(F.col("_h"), level).alias("_d")).filter(F.col("_b").isNotNull())
        counts = tagged.groupBy("_b", "_d").agg(F.count(F.lit(1)).alias("_c")).collect()
        by_b: dict[int, list] = {}
        for r in counts:
            by_b.setdefault(r["_b"], []).append((r["_d"], r["_c"]))
        for b in active:
            _, pref, need = state[b]
            cum = 0
            chosen = None
            for d, c in sorted(by_b.get(b, [])):
                if cum + c > need:
                    chosen = (d, c)
                    break
                cum += c
            if chosen is None:  # boundary at or beyond the end of this prefix
                result[b] = ("all", None, None)
                continue
            d, c = chosen
            need -= cum
            new_pref = (pref << _DIGIT_BITS) + d if level > 0 else d
            if need == 0:
                result[b] = ("prefix", level + 1, new_pref)
            elif level + 1 == 64 // _DIGIT_BITS:
                result[b] = ("tie", new_pref, need)
            else:
                state[b] = (level + 1, new_pref, need)
    return [result[b] for b in boundaries]


def _below(th: tuple, tie_pos: Column | None) -> Column:
    kind, a, b = th
    if kind == "all":
        return F.lit(True)
    if kind == "prefix":
        return _prefix(F.col("_h"), a) < F.lit(b)
    cond = F.col("_h") < F.lit(a)
    if tie_pos is not None:
        cond = cond | ((F.col("_h") == F.lit(a)) & (tie_pos < F.lit(b)))
    return cond


def seeded_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> Column:
    cols = list(cols) if cols is not None else df.columns
    return F.xxhash64(F.lit(int(seed)), *[qcol(c) for c in cols])


def split_three_way(df: DataFrame, seed: int = 123, cols: Sequence[str] | None = None, first: float = 0.8,
                    second: float = 0.75, name: str = "split") -> DataFrame:
    """Adds ``split`` = train / validate / test with exact sizes from ``split_sizes``.

    Rows are ordered by a seeded 64-bit hash of ``cols`` (all columns by default), so the
    membership depends only on the seed and the row contents, never on partitioning or
    order. The cut points are found by radix selection over hash digits (a few small
    aggregates, no sort and no global window). Rows with equal hashes are identical in the
    hashed columns; when a cut falls inside such a run, its rows are numbered from a
    checkpointed copy so that the part sizes stay exact.
    """
    # Saved once, so that the count, the radix passes and the final pass share one run of the input plan.
    keyed = save_table(df.withColumn("_h", seeded_hash(df, seed, cols)), "keyed")
    n = keyed.count()
    n_train, n_val, _ = split_sizes(n, first, second)
    thresholds = _rank_thresholds(keyed, [n_train, n_train + n_val]) if n else [("all", None, None)] * 2
    ties = [th for th in thresholds if th[0] == "tie"]
    if not ties:
        part = F.when(_below(thresholds[0], None), F.lit("train")) \
            .when(_below(thresholds[1], None), F.lit("validate")).otherwise(F.lit("test"))
        return keyed.withColumn(name, part).drop("_h")
    tie_hashes = sorted({th[1] for th in ties})
    checkpoint_dir(df.sparkSession)
    runs = keyed.filter(F.col("_h").isin(tie_hashes)) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_idx", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = runs.groupBy("_h", "_pid").agg(F.count(F.lit(1)).alias("_c")).collect()
    offsets: dict[tuple[int, int], int] = {}
    for h in tie_hashes:
        running = 0
        for r in sorted((r for r in counts if r["_h"] == h), key=lambda r: r["_pid"]):
            offsets[(h, r["_pid"])] = running
            running += r["_c"]
    from pyspark.sql import Window

    off = F.lit(0).cast("long")
    for (h, pid), o in offsets.items():
        off = F.when((F.col("_h") == h) & (F.col("_pid") == pid), F.lit(o)).otherwise(off)
    within = F.row_number().over(Window.partitionBy("_h", "_pid").orderBy("_idx")) - 1
    numbered = runs.withColumn("_tpos", off + within)
    part_t = F.when(_below(thresholds[0], F.col("_tpos")), F.lit("train")) \
        .when(_below(thresholds[1], F.col("_tpos")), F.lit("validate")).otherwise(F.lit("test"))
    rest = keyed.filter(~F.col("_h").isin(tie_hashes))
    part_r = F.when(_below(thresholds[0], None), F.lit("train")) \
        .when(_below(thresholds[1], None), F.lit("validate")).otherwise(F.lit("test"))
    return rest.withColumn(name, part_r).drop("_h") \
        .unionByName(numbered.withColumn(name, part_t).drop("_h", "_pid", "_idx", "_tpos"))


def split_parts(df: DataFrame, name: str = "split") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The train, validate and test parts of a split table as three DataFrames."""
    return tuple(df.filter(F.col(name) == p).drop(name) for p in ("train", "validate", "test"))


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str] | str) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed whatever the
    partitioning: the n smallest seeded hashes of the key, planned as a distributed top-k."""
    keys = [key] if isinstance(key, str) else list(key)
    h = F.xxhash64(F.lit(int(seed)), *[qcol(k) for k in keys])
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(int(n)).drop("_h")


# --- scalers --------------------------------------------------------------------------------

@dataclass
class MinMaxScalerModel:
    """(x − min)/(max − min) per column; a zero range maps to 0; no clipping."""
    mins: dict
    maxs: dict

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo in self.mins.items():
            hi = self.maxs[c]
            rng = (hi - lo) if (lo is not None and hi is not None) else None
            if not rng:
                out[c] = F.when(qcol(c).isNotNull(), F.lit(0.0))
            else:
                out[c] = (qcol(c).cast("double") - F.lit(float(lo))) / F.lit(float(rng))
        return df.withColumns(out)

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo in self.mins.items():
            hi = self.maxs[c]
            rng = (hi - lo) if (lo is not None and hi is not None) else 0
            out[c] = qcol(c) * F.lit(float(rng)) + F.lit(float(lo)) if lo is not None else qcol(c)
        return df.withColumns(out)


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> MinMaxScalerModel:
    row = df.agg(*[F.min(qcol(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(qcol(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return MinMaxScalerModel({c: (None if row[f"lo{i}"] is None else float(row[f"lo{i}"])) for i, c in enumerate(cols)},
                             {c: (None if row[f"hi{i}"] is None else float(row[f"hi{i}"])) for i, c in enumerate(cols)})


@dataclass
class StandardScalerModel:
    """(x − mean)/σ with the population σ; σ = 0 is treated as 1."""
    means: dict
    stds: dict

    def scale_of(self, c: str) -> float:
        s = self.stds[c]
        return 1.0 if not s else float(s)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (qcol(c).cast("double") - F.lit(float(m))) / F.lit(self.scale_of(c))
                               for c, m in self.means.items()})

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: qcol(c) * F.lit(self.scale_of(c)) + F.lit(float(m)) for c, m in self.means.items()})


def fit_standard(df: DataFrame, cols: Sequence[str]) -> StandardScalerModel:
    row = df.agg(*[F.avg(qcol(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(qcol(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return StandardScalerModel({c: row[f"m{i}"] for i, c in enumerate(cols)},
                               {c: row[f"s{i}"] for i, c in enumerate(cols)})
