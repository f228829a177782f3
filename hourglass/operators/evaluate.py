"""Forecast metrics and residuals as Spark aggregates over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def residuals(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``residual = actual - predicted`` and its absolute value."""
    return df.withColumn("residual", F.col(label).cast("double") - F.col(prediction)).withColumn(
        "abs_error", F.abs(F.col("residual"))
    )


def metric_columns(label: str, prediction: str) -> list[Column]:
    """Aggregates giving n, R² (mean of the scored rows; for a constant label 1 when exact, else 0), RMSE and MAE."""
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    r2 = F.when(sst > 0, 1 - sse / sst).when(sse <= 1e-18, F.lit(1.0)).otherwise(F.lit(0.0))
    return [
        n.alias("n"),
        r2.alias("r2"),
        F.sqrt(sse / n).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    ]


def regression_metrics(df: DataFrame, keys: Sequence[str], label: str, prediction: str) -> DataFrame:
    """R², RMSE and MAE per group of ``keys`` (one shuffle with partial aggregation)."""
    return df.groupBy(*keys).agg(*metric_columns(label, prediction))


def top_errors(df: DataFrame, keys: Sequence[str], k: int = 10, error: str = "abs_error", order: str = "dteday") -> DataFrame:
    """The ``k`` rows with the largest error per group, ties broken by ``order``; ``error_rank`` is 1..k."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.desc(error), F.asc(order))
    return df.withColumn("error_rank", F.row_number().over(w).cast("int")).filter(F.col("error_rank") <= k)
