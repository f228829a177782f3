"""Regression over one table of any size: the column roles are parameters, and the fit comes from sums that Spark adds up.

Rows that agree in all categories share their 0/1 inputs.  One aggregate gives,
for each such combination, the sums of products of the plain inputs and the
label; together they hold all that least squares and ridge need.  Test rows are
scored by a column expression, so no row leaves the JVM.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators import evaluate, linear, ordering, profile
from hourglass.operators.features import DesignSpec

log = logging.getLogger("hourglass")

METRICS_SCHEMA = "model string, n_train long, n_test long, n_inputs int, r2 double, rmse double, mae double"


@dataclass(frozen=True)
class Report:
    """What a regression run found: the scores of its models, the state of the table and of the inputs."""

    metrics: DataFrame
    missing_cells: DataFrame
    repeated_rows: int
    inflation: dict[str, float]


def repeated_rows(df: DataFrame) -> int:
    """Rows beyond the first of each set of equal rows, told apart by 96 bits of hashes so that no whole row is shuffled."""
    cells = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    copies = df.groupBy(F.xxhash64(*cells).alias("a"), F.hash(*cells).alias("b")).agg((F.count(F.lit(1)) - 1).alias("n"))
    return copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n


def _complete(df: DataFrame, roles: DesignSpec) -> DataFrame:
    numbers = [F.col(c).cast("double").alias(c) for c in (*roles.continuous, roles.label)]
    rows = df.select(roles.date, *roles.nominal, *numbers).dropna()
    return rows.where(reduce(lambda a, b: a & b, [~F.isnan(c) for c in (*roles.continuous, roles.label)]))


def _products(rows: DataFrame, roles: DesignSpec, centre: list[float], max_combinations: int):
    """Products of the training rows, and each category's levels in either part but the smallest."""
    numbers = [F.lit(1.0), *[F.col(c) - m for c, m in zip((*roles.continuous, roles.label), centre)]]
    pairs = list(combinations_with_replacement(range(len(numbers)), 2))
    cells = rows.groupBy("train", *roles.nominal).agg(F.array(*[F.sum(numbers[i] * numbers[j]) for i, j in pairs]).alias("sums"))
    cells = cells.limit(max_combinations + 1).collect()
    if len(cells) > max_combinations:
        raise ValueError(f"the categories {roles.nominal} form over {max_combinations} combinations; leave out those with many levels")
    levels = [(c, level) for c in roles.nominal for level in sorted({cell[c] for cell in cells})[1:]]
    cells = [cell for cell in cells if cell.train]
    plain = np.zeros((len(cells), len(numbers), len(numbers)))
    for k, (i, j) in enumerate(pairs):
        plain[:, i, j] = plain[:, j, i] = [cell.sums[k] for cell in cells]
    has = np.array([[cell[c] == level for c, level in levels] for cell in cells], float).reshape(len(cells), len(levels))
    # In the order of the sums: 1, plain inputs, category levels, label.
    k = len(numbers) - 1
    across = has.T @ plain[:, 0, :]
    total = plain.sum(axis=0)
    sums = np.block([
        [total[:k, :k], across[:, :k].T, total[:k, k:]],
        [across[:, :k], (has * plain[:, :1, 0]).T @ has, across[:, k:]],
        [total[k:, :k], across[:, k:].T, total[k:, k:]],
    ])
    return linear.Products(sums, np.array([*centre[:-1], *[0.0] * len(levels), centre[-1]])), levels


def _prediction(roles: DesignSpec, levels: list[tuple], intercept: float, slopes: np.ndarray) -> Column:
    terms = [F.lit(float(intercept)), *[F.col(c) * float(b) for c, b in zip(roles.continuous, slopes)]]
    effects = slopes[len(roles.continuous):]
    terms += [F.when(F.col(c) == F.lit(level), float(b)).otherwise(0.0) for (c, level), b in zip(levels, effects)]
    return reduce(add, terms)


def regress(df: DataFrame, roles: DesignSpec, alpha: float = 10.0, test_size: float = 0.2, max_combinations: int = 100_000) -> Report:
    """Fit least squares and ridge to the earlier rows of ``df`` and score them on the later ones.

    Of n rows in time order, the one at position ``n - floor(test_size * n)``
    gives the cutoff; later rows are test rows.  Rows with a null or NaN in a
    role column are left out, repeated rows count.  Each category level but the
    smallest is a 0/1 input.  Without test rows there are no scores.  Categories
    whose levels form more than ``max_combinations`` combinations are an error.
    """
    spark = df.sparkSession
    missing, repeated = profile.null_profile(df), repeated_rows(df)
    rows = _complete(df, roles)
    n, *centre = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in (*roles.continuous, roles.label)]).first()
    if n == 0:
        return Report(spark.createDataFrame([], METRICS_SCHEMA), missing, repeated, {})
    cutoff = ordering.time_at(rows, roles.date, n - int(n * test_size))
    rows = rows.withColumn("train", F.col(roles.date) <= cutoff)
    products, levels = _products(rows, roles, centre, max_combinations)
    names = [*roles.continuous, *[f"{c}_{level}" for c, level in levels]]
    inflation = dict(zip(names, linear.inflation(products.covariances()[:-1, :-1]).tolist()))
    means, sd, at_means, weights = products.ridge(alpha)
    fits = {"ols": products.least_squares(), "ridge": (at_means - means @ (weights / sd), weights / sd)}
    scored = F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), _prediction(roles, levels, *fit).alias("predicted")) for model, fit in fits.items()]))
    metrics = rows.where("not train").select(F.col(roles.label).alias("actual"), scored.alias("s")).select("actual", "s.*")
    metrics = evaluate.regression_metrics(metrics, ["model"], "actual", "predicted").select(
        "model", F.lit(int(products.sums[0, 0])).cast("long").alias("n_train"), F.col("n").alias("n_test"),
        F.lit(len(names)).alias("n_inputs"), "r2", "rmse", "mae")
    return Report(metrics, missing, repeated, inflation)
