"""What moves hourly rentals: one least-squares fit over the readings of all stations.

Each station has its own level, so inputs and rentals enter less their station
means.  A station's hours are bounded by the calendar; its task returns the
cross products of its inputs, whose sum over all stations is a small table that
holds all that the fit needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.columns import sunday_weekday
from hourglass.plans.models import per_station
from hourglass.sources import read_hourly
from hourglass.streaming.ingest import KEYS, PRIORITY, best_per_key

MEASURES = ("t1", "hum", "wind_speed", "is_holiday")
LEVELS = ("hour", "weekday", "mnth", "weather_code")


def _complete_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current reading of every station-hour that has all inputs; a humidity of 0 is impossible and counts as missing."""
    feed = read_hourly(spark, root).where("ts is not null").select(*KEYS, *PRIORITY, "cnt", *MEASURES, "weather_code")
    readings = best_per_key(feed).where("hum != 0")
    calendar = {"hour": F.hour("ts"), "weekday": sunday_weekday(F.to_date("ts")), "mnth": F.month("ts"),
                "weather_code": F.col("weather_code").cast("int")}
    return readings.withColumns(calendar).select("station_id", "cnt", *MEASURES, *LEVELS).dropna()


def _cross_products(group: pd.DataFrame) -> pd.DataFrame:
    """The sum of products of every two of a station's columns, each less its mean; every level that it has is a column of 0 and 1."""
    columns = {c: group[c] for c in MEASURES}
    columns |= {f"{c}_{level}": group[c] == level for c in LEVELS for level in np.unique(group[c])}
    columns["cnt"] = group["cnt"]
    names, x = np.array([*columns]), np.column_stack([column.to_numpy(float) for column in columns.values()])
    x = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0.0)
    first, second = np.triu_indices(len(names))
    return pd.DataFrame({"n": len(x), "first": names[first], "second": names[second], "product": (x.T @ x)[first, second]})


def hourly_demand_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Effect of weather, holidays, hour, weekday and month on a station's hourly rentals, with standard errors.

    The smallest level of hour, weekday, month and weather code is the one that
    the others are compared with.  An input that varies within no station gets 0.
    """
    # Stations name the levels that they have, so the readings are not gone through beforehand to list them.
    stations = per_station(_complete_readings(spark, root), _cross_products, "n long, first string, second string, product double")
    sums = stations.groupBy("first", "second").agg(
        F.sum("product").alias("product"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("stations")
    ).toPandas().set_index(["first", "second"])
    if sums.empty:
        return spark.createDataFrame([], DRIVER_SCHEMA)
    table = sums["product"].unstack(fill_value=0.0)
    levels = {c: sorted(int(name.removeprefix(f"{c}_")) for name in table.index if name.startswith(f"{c}_")) for c in LEVELS}
    names = [*MEASURES, *[f"{c}_{level}" for c in LEVELS for level in levels[c][1:]]]
    half = table.loc[[*names, "cnt"], [*names, "cnt"]].to_numpy()
    products = half + np.triu(half, 1).T
    n_rows, n_stations = (int(sums.loc[("cnt", "cnt"), c]) for c in ("n", "stations"))
    inputs, label = products[:-1, :-1], products[:-1, -1]
    inverse = np.linalg.pinv(inputs, rcond=1e-11, hermitian=True)
    estimates = inverse @ label
    freedom = n_rows - n_stations - int(np.linalg.matrix_rank(inputs, tol=1e-11 * np.abs(np.linalg.eigvalsh(inputs)).max(), hermitian=True))
    variance = max(products[-1, -1] - estimates @ label, 0.0) / freedom if freedom > 0 else None
    rows = []
    for i, name in enumerate(names):
        if inputs[i, i] == 0:
            rows.append((name, 0.0, None, None, n_rows))
            continue
        error = None if variance is None else float(np.sqrt(max(variance * inverse[i, i], 0.0)))
        rows.append((name, float(estimates[i]), error, float(estimates[i]) / error if error else None, n_rows))
    return spark.createDataFrame(rows, DRIVER_SCHEMA)


DRIVER_SCHEMA = "term string, estimate double, std_error double, t_value double, n_rows long"
