"""Jobs over the trusted daily records: profiles, repairs, splits, folds and model inputs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import clean, features, ordering, profile
from hourglass.session import run_folder
from hourglass.sources import read_daily_records
from hourglass.sources.tables import DAILY_SCHEMA

log = logging.getLogger("hourglass")

SERIES = ["station_id"]
MEASURES = ("temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt")
WEATHER = ("temp", "atemp", "hum", "windspeed")
ANOMALY_FEATURES = ("temp", "atemp", "hum", "windspeed", "weathersit", "cnt")
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
AUDIT_DATE = dt.date(2024, 1, 1)


def repaired_humidity(spark: SparkSession, root: str, zeros: Observation | None = None) -> DataFrame:
    """Daily records with zero or missing humidity interpolated along each station's days.

    ``zeros`` counts the records with zero humidity, as n, when the result is used.
    """
    daily = read_daily_records(spark, root)
    if zeros is not None:
        daily = daily.observe(zeros, F.count_if(F.col("hum") == 0).alias("n"))
    return clean.interpolate_linear(
        daily, SERIES, "dteday", "hum", missing=F.col("hum") == 0, flag_col="hum_was_missing"
    ).select(*DAILY_COLUMNS, "hum_was_missing")


def humidity_repair(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Repair humidity, report how many zeros were replaced, write the repaired table and return it."""
    zeros = Observation("zero humidity")
    repaired = repaired_humidity(spark, root, zeros)
    out_path = out_path or run_folder(spark, "humidity_repair")
    repaired.write.mode("overwrite").parquet(out_path)
    log.warning("humidity repair replaced %d zero values; table written to %s", zeros.get["n"], out_path)
    return spark.read.parquet(out_path)


def chronological_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Daily records with row_number in date order and the last fifth of each station marked test."""
    return ordering.chronological_split(read_daily_records(spark, root), SERIES, "dteday")


def chronological_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Per station, rows numbered by date and the last floor(n/5) held out as test."""
    return chronological_holdout(spark, root).select("station_id", "dteday", "row_number", "split")


def expanding_window_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding-window folds over each station's training rows."""
    train = chronological_holdout(spark, root).filter(F.col("split") == "train")
    return ordering.time_series_folds(train, SERIES, "dteday", 5, position="row_number").select(
        "station_id", "fold", "dteday", "role"
    )


def standardized_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather measures as z-scores from each station's training mean and population deviation."""
    rows = ordering.chronological_split(repaired_humidity(spark, root), SERIES, "dteday")
    z = features.standardize(rows, SERIES, WEATHER, F.col("split") == "train")
    return z.select("station_id", "dteday", "split", *[f"{c}_z" for c in WEATHER])


def daily_design(spark: SparkSession, root: str, carry=("cnt",)) -> DataFrame:
    """Long-form regression inputs of the humidity-repaired daily records, with position for ordering."""
    return features.design_long(repaired_humidity(spark, root), features.DAILY_RECORDS_DESIGN, carry=carry)


def daily_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each station's regression inputs in long form, one-hot categories with the first level dropped."""
    return daily_design(spark, root, carry=()).select("station_id", "dteday", "feature", "value")


def cyclic_calendar_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Month and weekday of each daily record as sine and cosine pairs."""
    d = read_daily_records(spark, root)
    d = features.cyclic_encode(features.cyclic_encode(d, "mnth", 12), "weekday", 7)
    return d.select("station_id", "dteday", "mnth_sin", "mnth_cos", "weekday_sin", "weekday_cos")


def holiday_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Distance to each station's nearest holiday and a flag for one to three days away."""
    d = features.holiday_proximity(read_daily_records(spark, root), SERIES, "dteday", "holiday")
    return d.select("station_id", "dteday", "nearest_holiday_days", "holiday_buffer")


def fill_missing_weather(spark: SparkSession, root: str) -> DataFrame:
    """Missing weather measures filled by the station's median, the weather state by its mode."""
    d = clean.fill_by_group(
        read_daily_records(spark, root), SERIES, medians=("temp", "hum", "windspeed"), modes=("weathersit",)
    )
    return d.select("station_id", "dteday", "temp", "hum", "windspeed", "weathersit", "n_filled")


def day_audit_lookup(spark: SparkSession, root: str, day: dt.date = AUDIT_DATE) -> DataFrame:
    """Every station's record for one date, values as stored, to audit a repair."""
    return (
        read_daily_records(spark, root)
        .filter(F.col("dteday") == F.lit(day))
        .select("station_id", "dteday", "weathersit", "temp", "atemp", "hum", "windspeed", "cnt")
    )


def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median of each anomaly feature per station over all its records (humidity not repaired)."""
    vals = profile.long_values(read_daily_records(spark, root), SERIES, ANOMALY_FEATURES, drop_nulls=False)
    return vals.groupBy("station_id", F.col("column_name").alias("feature")).agg(F.median("value").alias("median"))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measure: quartiles, Tukey fences and values outside them."""
    return profile.quartile_fences(read_daily_records(spark, root), SERIES, MEASURES)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, quartiles, range and distinct values of each numeric daily column."""
    return profile.describe_columns(read_daily_records(spark, root), [*MEASURES, "weathersit"])


def temperature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperatures counted in twenty equal-width bins."""
    return profile.histogram(read_daily_records(spark, root), "temp", 20)


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between every pair of weather measures and rentals."""
    return profile.correlation_pairs(read_daily_records(spark, root), MEASURES)


def month_season_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Crosstab of month against season, and whether month determines season."""
    return profile.functional_dependency(read_daily_records(spark, root), "mnth", "season")


def rider_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the share of days on which casual plus registered equals the total."""
    return profile.leakage_share(read_daily_records(spark, root), SERIES, "cnt", ("casual", "registered"))


def demand_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily rentals summarised by level of season, month, weekday and weather state (NULL level included)."""
    d = read_daily_records(spark, root)
    entries = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("level")) for c in
              ("season", "mnth", "weekday", "weathersit")]
        )
    )
    return (
        d.select("cnt", entries.alias("e"))
        .select("e.feature", "e.level", "cnt")
        .groupBy("feature", "level")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("cnt").alias("mean_cnt"),
            F.percentile("cnt", 0.5).alias("median_cnt"),
            F.min("cnt").alias("min_cnt"),
            F.max("cnt").alias("max_cnt"),
        )
    )


def approx_describe_daily_demand(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact day count, approximate quartiles and approximate distinct count of rentals.

    Both sketches are mergeable partial aggregates, so the cost per station is a
    bounded buffer however many stations or days there are.
    """
    d = read_daily_records(spark, root)
    q = F.percentile_approx("cnt", [0.25, 0.5, 0.75], accuracy)
    return d.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"), q.alias("q"), F.approx_count_distinct("cnt", 0.01).alias("nd")
    ).select(
        "station_id", "n_days",
        F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"), F.col("nd").cast("long").alias("n_distinct_approx"),
    )
