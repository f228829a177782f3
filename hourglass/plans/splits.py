"""Train and test splits: the daily rollup by year with its profile, constants and test-only levels, and the whole feed by time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import ordering, profile
from hourglass.plans.hourly import daily_rollup
from hourglass.session import run_folder, written
from hourglass.sources import partitioned_sink, read_hourly

log = logging.getLogger("hourglass")

TRAIN_YEAR, TEST_YEAR = 2023, 2024
PROFILED = (
    "yr", "mnth", "weekday", "is_holiday", "is_weekend", "workingday", "season", "weather_code",
    "t1", "t2", "hum", "wind_speed", "cnt", "n_hours_recorded",
)
LEVEL_COLUMNS = ("mnth", "weekday", "weather_code")


def split_by_year(daily: DataFrame) -> DataFrame:
    """``daily`` with ``split``: train for the training year, test for the test year, else excluded."""
    yr = F.col("yr")
    return daily.withColumn("split", F.when(yr == TRAIN_YEAR, "train").when(yr == TEST_YEAR, "test").otherwise("excluded"))


def yearly_split(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup of the hourly feed, split by year."""
    return split_by_year(daily_rollup(spark, root))


def daily_split_by_year(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the train and test years of the rollup as one output per year and report excluded rows."""
    rows = written(yearly_split(spark, root), "daily_with_split")
    out_path = out_path or run_folder(spark, "daily_by_year")
    excluded = partitioned_sink(rows.drop("split"), out_path, "yr", [TRAIN_YEAR, TEST_YEAR])
    n_excluded = excluded.count()
    log.warning("yearly split written to %s; %d rows excluded (other or missing year)", out_path, n_excluded)
    return rows


def constant_columns_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the rollup that take at most one distinct value within the train or the test split."""
    rows = yearly_split(spark, root).filter(F.col("split").isin("train", "test"))
    return profile.constant_columns(rows, "split", PROFILED)


def split_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing cells, duplicate rows and interquartile outliers per split and rollup column."""
    rows = yearly_split(spark, root).filter(F.col("split").isin("train", "test"))
    cols = [c for c in rows.columns if c != "split"]
    numeric = [c for c in cols if profile.is_numeric(rows, c)]
    others = [c for c in cols if c not in numeric]
    n_rows = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    dups = (
        rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("c"))
        .groupBy("split").agg(F.sum(F.col("c") - 1).cast("long").alias("duplicate_rows"))
    )
    vals = profile.long_values(rows, ("split",), numeric, drop_nulls=False)
    missing = vals.groupBy("split", "column_name").agg(F.count_if(F.col("value").isNull()).alias("n_missing"))
    fences = profile.quartile_fences(rows, ("split",), numeric, few_groups=True)
    other_missing = rows.select(
        "split",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("m")) for c in others])).alias("e"),
    ).groupBy("split", F.col("e.column_name").alias("column_name")).agg(F.count_if("e.m").alias("n_missing"))
    per_col = missing.join(fences, ["split", "column_name"], "left").unionByName(other_missing, allowMissingColumns=True)
    return per_col.join(n_rows, "split").join(dups, "split").select(
        "split", "column_name", "n_rows", F.col("n_missing").cast("long").alias("n_missing"), "duplicate_rows",
        "q1", "q3", "lower_fence", "upper_fence", "n_outliers", "min_value", "max_value",
    )


def test_only_levels(spark: SparkSession, root: str) -> DataFrame:
    """Category levels of each station that occur in its test year but never in its training year.

    One aggregate counts each (station, column, level) in both splits, so no anti join is needed.
    """
    rows = yearly_split(spark, root).filter(F.col("split").isin("train", "test"))
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("level")) for c in LEVEL_COLUMNS])
    )
    return (
        rows.select("station_id", "split", entries.alias("e"))
        .select("station_id", "split", "e.column_name", "e.level")
        .filter(F.col("level").isNotNull())
        .groupBy("station_id", "column_name", "level")
        .agg(F.count_if(F.col("split") == "test").alias("n_test_rows"), F.count_if(F.col("split") == "train").alias("n_train"))
        .filter((F.col("n_test_rows") > 0) & (F.col("n_train") == 0))
        .select("station_id", "column_name", "level", F.col("n_test_rows").cast("long").alias("n_test_rows"))
    )


def network_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """The station-hours of the feed numbered in one time order over all stations, the last fifth held out as test."""
    hours = read_hourly(spark, root).where("ts is not null").select("station_id", "ts").distinct()
    return ordering.hold_out_last(hours, ["ts", "station_id"]).select("station_id", "ts", "row_number", "split")
