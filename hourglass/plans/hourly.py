"""Jobs over the raw hourly feed: ingest profile, calendar fields, rollups, coverage and audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.columns import calendar_columns, nan_to_null, workingday_flag
from hourglass.operators import profile, rollup
from hourglass.session import run_folder, written
from hourglass.sources import (
    LINE_STATUSES,
    csv_scan,
    csv_sink,
    load_time_series,
    read_cities,
    read_daily_records,
    read_holidays,
    read_hourly,
    read_weather_codes,
)
from hourglass.sources.tables import HOURLY_SCHEMA
from hourglass.streaming.ingest import KEYS, PRIORITY, best_per_key

log = logging.getLogger("hourglass")

# Hourly column -> trusted daily column, for the rule audit.
AUDIT_PAIRS = {
    "cnt": "cnt",
    "t1": "temp",
    "t2": "atemp",
    "hum": "hum",
    "wind_speed": "windspeed",
    "weather_code": "weathersit",
    "is_holiday": "holiday",
}

# Minimum durations (readings) tried by the worst-state sweep.
SWEEP_THRESHOLDS = (1, 2, 3, 4, 5, 6, 8, 10, 12)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The station-day rollup of the hourly feed (no write, no reports): the input of later jobs."""
    return rollup.rollup_daily(read_hourly(spark, root))


def hourly_to_daily_rollup(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Roll the hourly feed up to station-days, warn on carry-over conflicts, report short days,
    write the daily table (overwriting) and return it as written."""
    return write_daily(read_hourly(spark, root), out_path or run_folder(spark, "daily_rollup"))


def write_daily(hourly: DataFrame, out_path: str) -> DataFrame:
    """Write the rollup of ``hourly`` and log its conflicts and short days, which the same pass over the feed counts."""
    report = Observation("daily rollup")
    rules = rollup.default_rules() | {"n_conflicts": rollup.varying_flags()}
    daily = rollup.rollup_daily(hourly, rules=rules, extra=("n_conflicts",)).observe(
        report,
        F.coalesce(F.sum("n_conflicts"), F.lit(0)).alias("conflicts"),
        F.count_if(F.col("n_hours_recorded") < 24).alias("short_days"),
    )
    daily.drop("n_conflicts").write.mode("overwrite").parquet(out_path)
    if report.get["conflicts"]:
        log.warning("carry-over columns vary within %d station-day-column cases; first values are kept", report.get["conflicts"])
    log.warning("daily rollup written to %s; %d station-days hold fewer than 24 readings", out_path, report.get["short_days"])
    return hourly.sparkSession.read.parquet(out_path)


def daily_csv_from_csv(spark: SparkSession, feed_path: str, out_path: str) -> DataFrame:
    """Roll up an hourly feed delivered as CSV files, publish the daily table as CSV and return it as read back.

    Both sides have a header line and declared types.  Earlier contents of
    ``out_path`` are replaced.
    """
    daily = rollup.rollup_daily(nan_to_null(csv_scan(spark, feed_path, HOURLY_SCHEMA)))
    columns = ["instant", *[c for c in daily.columns if c != "instant"]]
    csv_sink(daily, out_path, columns)
    return csv_scan(spark, out_path, daily.select(*columns).schema)


def feed_from_damaged_csv(spark: SparkSession, feed_path: str, out_path: str) -> DataFrame:
    """Load an hourly feed delivered as CSV files without losing a line, and tell what became of each.

    Sound lines are written as typed readings to ``out_path``/readings, damaged
    ones with their unchanged text and a reason to ``out_path``/quarantine.
    """
    found = Observation("feed lines")
    counts = [F.count_if(F.col("status") == status).alias(status) for status in LINE_STATUSES]
    lines = written(load_time_series(spark, feed_path, HOURLY_SCHEMA).observe(found, *counts), "feed_lines")
    sound = F.col("status") == "loaded"
    lines.where(sound).select(*HOURLY_SCHEMA.names).write.parquet(f"{out_path}/readings")
    lines.where(~sound).select("damaged_line", "status").write.parquet(f"{out_path}/quarantine")
    for status, n_lines in found.get.items():
        if n_lines:
            log.warning("%d lines of the feed: %s", n_lines, status)
    return lines.select("message_id", "station_id", "ts", "cnt", "status")


def feed_undercount(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and hours that the hourly feed lacks against the trusted daily records, per station and month."""
    feed = read_hourly(spark, root).where("ts is not null").select(*KEYS, *PRIORITY, "cnt")
    current = best_per_key(feed).where("cnt is not null")
    hourly = current.groupBy("station_id", F.to_date("ts").alias("dteday")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("cnt").alias("found"))
    daily = read_daily_records(spark, root).dropDuplicates(["station_id", "dteday"]).select("station_id", "dteday", "cnt")
    hours = F.coalesce("hours", F.lit(0))
    return (
        daily.join(hourly, ["station_id", "dteday"], "left")
        .groupBy("station_id", F.trunc("dteday", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_days"), F.sum(hours).alias("n_hours"),
            F.sum(F.greatest(24 - hours, F.lit(0))).alias("missing_hours"),
            F.sum("cnt").alias("cnt_daily"), F.sum(F.coalesce("found", F.lit(0))).alias("cnt_hourly"),
        )
        .withColumn("undercount", F.col("cnt_daily") - F.col("cnt_hourly"))
        .withColumn("undercount_share", F.try_divide(F.col("undercount").cast("double"), F.col("cnt_daily").cast("double")))
    )


def incomplete_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days of the rollup holding fewer than 24 hourly rows."""
    return rollup.incomplete_periods(daily_rollup(spark, root)).select(
        "station_id", "dteday", "n_hours_recorded", "missing_hours"
    )


def carry_over_violations(spark: SparkSession, root: str) -> DataFrame:
    """Station-days on which is_holiday, is_weekend or season takes more than one value."""
    return rollup.carry_over_violations(read_hourly(spark, root))


def day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hourly coverage of every calendar day in each station's span, absent days included."""
    return rollup.period_coverage(read_hourly(spark, root))


def worst_state_rollup(spark: SparkSession, root: str, min_hours: int = 4) -> DataFrame:
    """Per station-day, the worst weather code lasting at least ``min_hours`` readings, else the mode."""
    return rollup.worst_state_rollup(read_hourly(spark, root), min_hours=min_hours)


def worst_state_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the worst-state rule with the trusted daily weather state per minimum duration."""
    return rollup.threshold_sweep(read_hourly(spark, root), read_daily_records(spark, root), SWEEP_THRESHOLDS)


def rollup_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Match rates of candidate hourly-to-daily rules against the trusted daily records."""
    return rollup.rollup_rule_audit(read_hourly(spark, root), read_daily_records(spark, root), AUDIT_PAIRS)


def hourly_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly reading with its date, year, month, Sunday-based weekday and working-day flag."""
    hourly = read_hourly(spark, root).filter(F.col("ts").isNotNull())
    return calendar_columns(hourly, "ts").select(
        "station_id", "ts", "message_id", "is_holiday", "is_weekend", "dteday", "yr", "mnth", "weekday",
        workingday_flag("is_holiday", "is_weekend").alias("workingday"),
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (NULL, or NaN in double columns) per column of the raw feed."""
    return profile.null_profile(read_hourly(spark, root, nan_as_null=False))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Fully repeated rows and repeated station-hours of the raw feed."""
    raw = read_hourly(spark, root, nan_as_null=False)
    return profile.duplicate_readings(raw, ("station_id", "ts"))


def weather_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per weather code, the missing code included, with their share of all rows."""
    return profile.value_counts(read_hourly(spark, root), F.col("weather_code").cast("int"), "weather_code")


def weather_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weather codes seen in the feed with their display label; an unknown code labels itself.

    The label table is a small fixed lookup, joined after the codes are counted,
    so only one row per distinct code meets it.
    """
    counts = (
        read_hourly(spark, root)
        .filter(F.col("weather_code").isNotNull())
        .groupBy(F.col("weather_code").cast("int").alias("weather_code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    labels = read_weather_codes(spark, root).select("weather_code", "label")
    return counts.join(labels, "weather_code", "left").select(
        "weather_code", F.coalesce("label", F.col("weather_code").cast("string")).alias("label"), "n_rows"
    )


def city_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rentals summed per city and day, with reporting stations and the public-holiday flag."""
    hourly = read_hourly(spark, root).filter(F.col("ts").isNotNull())
    per_day = hourly.groupBy("city_id", F.to_date("ts").alias("dteday")).agg(
        F.count_distinct("station_id").alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cnt"),
    )
    cities = read_cities(spark, root).select("city_id", "city_code", "country_code")
    holidays = (
        read_holidays(spark, root)
        .select("country_code", F.col("holiday_date").alias("dteday"))
        .distinct()
        .withColumn("is_holiday", F.lit(1))
    )
    return (
        per_day.join(cities, "city_id", "left")
        .join(holidays, ["country_code", "dteday"], "left")
        .select(
            "city_id", "city_code", "dteday",
            F.col("n_stations").cast("long").alias("n_stations"), "n_rows", "cnt",
            F.coalesce("is_holiday", F.lit(0)).cast("int").alias("is_holiday"),
        )
    )


def daily_total_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: the rentals known 24 hours after the day's end, those known now, and what changed them.

    A station-hour's reading is the one received last, among those received by
    then or among all.  ``n_added`` counts station-hours that had no reading yet,
    ``n_corrected`` those whose count is another now.
    """
    day = F.to_date("ts")
    received = F.struct("received_at", "message_id")
    in_time = F.col("received_at") < F.date_add(day, 2).cast("timestamp_ntz")
    # The count is wrapped, as an hour without any reading differs from a reading without a count.
    hours = (
        read_hourly(spark, root).where("ts is not null")
        .groupBy("city_id", "station_id", "ts")
        .agg(F.max_by(F.struct("cnt"), F.when(in_time, received)).alias("published"), F.max_by(F.struct("cnt"), received).alias("final"))
    )
    corrected = F.col("published").isNotNull() & ~F.col("published.cnt").eqNullSafe(F.col("final.cnt"))
    return (
        hours.groupBy("city_id", day.alias("dteday"))
        .agg(
            F.coalesce(F.sum("published.cnt"), F.lit(0)).alias("cnt_published"),
            F.coalesce(F.sum("final.cnt"), F.lit(0)).alias("cnt_final"),
            F.count_if(F.col("published").isNull()).alias("n_added"),
            F.count_if(corrected).alias("n_corrected"),
        )
        .select("city_id", "dteday", "cnt_published", "cnt_final", (F.col("cnt_final") - F.col("cnt_published")).alias("change"),
                "n_added", "n_corrected")
    )


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per reading day: rows, rows arriving more than a day late, their share and the longest delay."""
    hourly = read_hourly(spark, root).filter(F.col("ts").isNotNull())
    delay_us = F.expr("cast(cast(cast(received_at - ts as interval second) as decimal(24, 6)) * 1000000 as long)")
    return (
        hourly.select(F.to_date("ts").alias("dteday"), delay_us.alias("delay_us"))
        .groupBy("dteday")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum((F.col("delay_us") > 24 * 3600 * 1_000_000).cast("long")).alias("n_late"),
            F.max("delay_us").alias("max_us"),
        )
        .select(
            "dteday", "n_rows", F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
            (F.coalesce("n_late", F.lit(0)) / F.col("n_rows")).alias("late_share"),
            (F.col("max_us") / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
        )
    )


def missing_hour_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each station's runs of consecutive hours without a reading, between its first and last reading.

    Hours are reduced to distinct (station, hour) first; the ordered window is
    per station, whose distinct hours are bounded by the calendar.
    """
    hours = read_hourly(spark, root).filter(F.col("ts").isNotNull()).select("station_id", "ts").distinct()
    prev = F.lag("ts").over(Window.partitionBy("station_id").orderBy("ts"))
    gap_h = F.expr("cast(cast(ts - prev as interval hour) as long)")
    return (
        hours.withColumn("prev", prev)
        .filter(F.col("prev").isNotNull())
        .withColumn("gap", gap_h)
        .filter(F.col("gap") > 1)
        .select(
            "station_id",
            F.timestamp_add("HOUR", F.lit(1), F.col("prev")).alias("first_missing"),
            F.timestamp_add("HOUR", F.lit(-1), F.col("ts")).alias("last_missing"),
            (F.col("gap") - 1).cast("long").alias("n_hours"),
        )
    )


def city_hourly_demand_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hourly rentals per city and month.

    ``percentile_approx`` merges bounded sketches map-side, so a city holding
    far more rows than the others does not pile its rows into one task.  The
    rank error is at most n/accuracy.
    """
    hourly = read_hourly(spark, root).filter(F.col("ts").isNotNull() & F.col("cnt").isNotNull())
    q = F.percentile_approx("cnt", [0.5, 0.9], accuracy)
    return (
        hourly.groupBy("city_id", F.year("ts").cast("int").alias("yr"), F.month("ts").cast("int").alias("mnth"))
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("city_id", "yr", "mnth", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
