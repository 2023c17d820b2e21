"""Linear least squares from sums over the table.

Two aggregates reduce any number of rows to a few numbers: means and deviations, then the summed
products of the standardized columns. The small system that is left is solved by its eigenvectors,
leaving out directions in which the features do not vary, so dependent features are no
problem, and a feature's unit makes no difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPENDENT = 1e-10


@dataclass
class LinearModel:
    """``mean`` is the mean of the target, None if there was no row to learn from."""
    features: list[str]
    centres: list[float]
    slopes: list[float]
    mean: float | None

    def predict(self) -> Column:
        """The fitted value, null where a feature is null."""
        if self.mean is None:
            return F.lit(None).cast("double")
        parts = [(F.col(f).cast("double") - c) * s for f, c, s in zip(self.features, self.centres, self.slopes)]
        return reduce(add, parts, F.lit(self.mean))


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> LinearModel:
    """The least-squares fit with intercept, over the rows where target and features are present."""
    columns = [*features, target]
    rows = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).dropna()
    names = rows.columns
    n, *moments = rows.agg(F.count(F.lit(1)), *map(F.avg, names), *map(F.stddev_pop, names)).first()
    if not n:
        return LinearModel(list(features), [0.0] * len(features), [0.0] * len(features), None)
    centres, scales = moments[: len(names)], [s if s > 0 else 1.0 for s in moments[len(names) :]]
    z = [(F.col(c) - m) / s for c, m, s in zip(names, centres, scales)]
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    sums = rows.agg(*[F.avg(z[i] * z[j]) for i, j in pairs]).first()
    products = np.zeros((len(z), len(z)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    values, directions = np.linalg.eigh(products[:-1, :-1])
    varied = values > DEPENDENT * max(values.max(initial=0), 1)
    directions = directions[:, varied]
    slopes = directions @ ((directions.T @ products[:-1, -1]) / values[varied]) * scales[-1] / np.array(scales[:-1])
    return LinearModel(list(features), centres[:-1], slopes.tolist(), centres[-1])


def root_mean_squared_errors(df: DataFrame, target: str, predictions: Sequence[str], by: str) -> DataFrame:
    """(by, rows, and one error per column of ``predictions``)."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *[
        F.sqrt(F.avg((F.col(target) - F.col(p)) * (F.col(target) - F.col(p)))).alias(p) for p in predictions])
