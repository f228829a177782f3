"""Demand alerts kept current while hourly readings stream in.

The daily rollup stream tells which days each batch changed.  The stations of
those days are fitted and scored again from the daily table, and their alerts
are written as one row a station, which replaces the station's earlier row.  So
a late or corrected reading raises or withdraws alerts like any other.  Both
tables are logs keyed by batch, so a batch repeated after a stop rewrites only
what it wrote itself.  A station costs one small fit per batch that brings
readings of it; longer trigger intervals mean fewer fits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import linear
from hourglass.plans.models import RIDGE_ALPHA, ROLLUP, complete_days, per_station, station_matrices
from hourglass.plans.splits import split_by_year
from hourglass.session import run_folder, written
from hourglass.sources.tables import stream_path
from hourglass.streaming import rollup_stream
from hourglass.streaming.upsert import batch_writer, read_latest, run_until_idle

ALERT_SCHEMA = (
    "station_id long, dteday date, n_hours_recorded long, cnt_actual long, cnt_predicted double, usual_error double, deviation double"
)
FULL_DAY = 24
LIMIT = 3.0
_EXACT = 1e-6


def _station_alerts(group: pd.DataFrame) -> pd.DataFrame:
    """The full test-year days of one station that lie more than ``LIMIT`` usual errors from its forecast."""
    days, x, _ = station_matrices(group, ROLLUP, levels_from="train")
    train = (days["split"] == "train").to_numpy()
    actual = days["cnt"].to_numpy(float)
    unusual, predicted, usual = np.zeros(len(days), bool), np.zeros(len(days)), 1.0
    if train.any():
        mu, sd = linear.scaler(x[train])
        b, coef = linear.ridge_standardized((x[train] - mu) / sd, actual[train], RIDGE_ALPHA)
        predicted = b + ((x - mu) / sd) @ coef
        usual = float(np.sqrt(np.mean((actual - predicted)[train] ** 2)))
        if usual >= _EXACT:
            full = (days["n_hours_recorded"] >= FULL_DAY).to_numpy()
            unusual = ~train & full & (np.abs(actual - predicted) > LIMIT * usual)
    found = days[unusual]
    return pd.DataFrame({
        "station_id": found["station_id"], "dteday": found["dteday"], "n_hours_recorded": found["n_hours_recorded"],
        "cnt_actual": found["cnt"], "cnt_predicted": predicted[unusual], "usual_error": usual,
        "deviation": (actual - predicted)[unusual] / usual,
    })


def alerts_of(daily: DataFrame) -> DataFrame:
    """The alerts that the days of ``daily`` (a daily rollup) give."""
    return per_station(complete_days(split_by_year(daily)), _station_alerts, ALERT_SCHEMA)


def alert_writer(days_path: str, alerts_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores a batch's changed days and renews the alerts of their stations."""
    write_days, write_alerts = batch_writer(days_path), batch_writer(alerts_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_days(batch, batch_id)
        spark = batch.sparkSession
        changed = spark.read.parquet(days_path).where(F.col("batch_id") == batch_id).select("station_id").distinct()
        days = rollup_stream.read_daily_table(spark, days_path).join(changed, "station_id", "left_semi")
        alerts = alerts_of(days)
        alerts = alerts.groupBy("station_id").agg(F.collect_list(F.struct(*alerts.columns[1:])).alias("alerts"))
        write_alerts(changed.join(alerts, "station_id", "left"), batch_id)

    return write


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold now."""
    return read_latest(spark, alerts_path, ["station_id"]).select("station_id", F.inline("alerts"))


def run_alert_stream(spark: SparkSession, source_dir: str, base: str, **options) -> DataFrame:
    """Take in all readings that are new since the last run under ``base`` and return the alerts that hold then."""
    days, alerts = f"{base}/days", f"{base}/alerts"
    run_until_idle(rollup_stream.start_daily_rollup_stream(
        spark, source_dir, days, f"{base}/checkpoint", write_batch=alert_writer(days, alerts), **options))
    return read_alerts(spark, alerts)


def demand_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the hourly feed and return the full days of 2024 whose rentals lie far from their station's forecast."""
    found = run_alert_stream(spark, stream_path(root, "hourly_readings"), run_folder(spark, "demand_alert_stream"), pattern="*")
    return written(found, "demand_alerts")
