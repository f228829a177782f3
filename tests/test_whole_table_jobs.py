"""Jobs over all stations together against brute force in NumPy and pandas."""

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourglass.operators import profile
from hourglass.plans import anomalies, drivers, hourly, streams
from hourglass.sources import read_daily_records, read_hourly, read_stations
from hourglass.streaming.ingest import best_per_key


def test_exact_quantiles_match_numpy(spark):
    """Ties, one value that holds most rows, negative numbers, a single row."""
    random = np.random.default_rng(5)
    groups = {"even": random.normal(size=3001), "tied": random.integers(0, 4, 500).astype(float),
              "hot": np.concatenate([np.full(900, 7.0), random.normal(size=100)]), "single": np.array([3.5])}
    rows = pd.DataFrame([(g, float(v)) for g, values in groups.items() for v in values], columns=["g", "value"])
    found = profile.exact_quantiles(spark.createDataFrame(rows), ["g"], [0, 0.25, 0.5, 0.9, 1]).collect()
    assert len(found) == len(groups)
    for row in found:
        assert row.q == pytest.approx(np.quantile(groups[row.g], [0, 0.25, 0.5, 0.9, 1]).tolist())


def test_demand_drivers_match_least_squares_with_station_intercepts(spark, sf001):
    got = drivers.hourly_demand_drivers(spark, sf001).toPandas().set_index("term")
    rows = drivers._complete_readings(spark, sf001).toPandas()
    dummies = pd.get_dummies(rows[list(drivers.LEVELS)].astype(int), columns=list(drivers.LEVELS), dtype=float)
    smallest = [f"{c}_{rows[c].min()}" for c in drivers.LEVELS]
    x = pd.concat([rows[list(drivers.MEASURES)], dummies.drop(columns=smallest)], axis=1)
    stations = pd.get_dummies(rows.station_id, dtype=float).to_numpy()
    full = np.column_stack([x, stations])
    inverse = np.linalg.pinv(full.T @ full, rcond=1e-12, hermitian=True)
    beta = np.linalg.lstsq(full, rows.cnt.to_numpy(float), rcond=None)[0]
    residuals = rows.cnt - full @ beta
    variance = residuals @ residuals / (len(rows) - np.linalg.matrix_rank(full))
    assert got.n_rows.unique().tolist() == [len(rows)] and set(got.index) == set(x.columns)
    for i, term in enumerate(x.columns):
        assert got.estimate[term] == pytest.approx(beta[i], rel=1e-5, abs=1e-6)
        assert got.std_error[term] == pytest.approx(np.sqrt(variance * inverse[i, i]), rel=1e-4)


def test_reduction_to_current_readings_carries_no_column_twice(spark, sf0001):
    plan = drivers._complete_readings(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    merge, = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert merge.count("message_id#") == merge.count("received_at#") == 1


def test_levels_that_only_some_stations_have_add_up():
    """Made-up readings: one station has a single hour, and the others' hours differ."""
    rows = pd.DataFrame({"station_id": [1, 1, 1, 2, 2, 3, 3, 3], "hour": [0, 5, 5, 5, 5, 7, 0, 7], "cnt": [3, 9, 8, 1, 2, 4, 6, 5]})
    rows = rows.assign(t1=[1.0, 2, 4, 3, 3, 0, 1, 5], hum=50.0, wind_speed=[2.0, 1, 1, 0, 3, 1, 2, 2], is_holiday=0.0, weekday=1, mnth=3, weather_code=26)
    found = pd.concat([drivers._cross_products(group) for _, group in rows.groupby("station_id")]).groupby(["first", "second"])["product"].sum()
    columns = rows[["t1", "wind_speed"]].assign(**{f"hour_{h}": rows.hour == h for h in (0, 5, 7)}, cnt=rows.cnt).astype(float)
    x = columns - columns.groupby(rows.station_id).transform("mean")
    for i, first in enumerate(x):
        for second in x.columns[i:]:
            assert found.get((first, second), 0.0) == pytest.approx(x[first] @ x[second])
    assert found["hum", "hum"] == found["weather_code_26", "weather_code_26"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_undercount_matches_pandas(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    got = hourly.feed_undercount(spark, root).toPandas().set_index(["station_id", "month"]).sort_index()
    feed = best_per_key(read_hourly(spark, root).where("ts is not null")).where("cnt is not null").toPandas()
    feed["dteday"] = feed.ts.dt.date
    hours = feed.groupby(["station_id", "dteday"]).cnt.agg(["size", "sum"])
    days = read_daily_records(spark, root).toPandas().drop_duplicates(["station_id", "dteday"]).set_index(["station_id", "dteday"])
    days = days.join(hours).fillna({"size": 0, "sum": 0}).reset_index()
    days["month"] = [d.replace(day=1) for d in days.dteday]
    days["missing"] = (24 - days["size"]).clip(lower=0)
    wanted = days.groupby(["station_id", "month"]).agg(
        n_days=("cnt", "size"), n_hours=("size", "sum"), missing_hours=("missing", "sum"), cnt_daily=("cnt", "sum"),
        cnt_hourly=("sum", "sum")).sort_index()
    assert (got[wanted.columns].to_numpy() == wanted.to_numpy()).all()
    assert (got.undercount == got.cnt_daily - got.cnt_hourly).all()


def test_city_agreement_counts_each_station_once(spark, odd):
    got = anomalies.city_anomaly_agreement(spark, odd).toPandas()
    flags = anomalies.anomaly_flags(spark, odd).join(read_stations(spark, odd).select("station_id", "city_id"), "station_id")
    flagged = flags.groupBy("city_id").count().toPandas().set_index("city_id")["count"]
    assert got.groupby("city_id").n_flagged.sum().loc[flagged.index].tolist() == flagged.tolist()
    assert got.scope[(got.n_stations == 1) | (got.n_flagged == 0)].isna().all()
    several = got[(got.n_stations > 1) & (got.n_flagged > 0)]
    assert (several.scope == np.where(several.flagged_share >= 0.5, "city", "station")).all()


def test_cause_frequency_counts_every_flagged_day(spark, odd):
    got = anomalies.anomaly_cause_frequency(spark, odd).toPandas()
    flags = anomalies.anomaly_flags(spark, odd).groupBy("station_id").count().toPandas().set_index("station_id")["count"]
    assert (got.groupby("station_id").size() == 6).all()
    assert got.groupby("station_id").n_days.sum().loc[flags.index].tolist() == flags.tolist()


@pytest.mark.parametrize("job, table, keys", [
    (streams.daily_rollup_stream, "daily_rollup_stream", ["station_id", "dteday"]),
    (streams.hourly_feed_ingest, "hourly_ingest", ["station_id", "ts"]),
])
def test_written_stream_table_holds_one_version(spark, odd, job, table, keys):
    returned = job(spark, odd)
    folder = returned.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert f"/{table}/" in folder and glob.glob(f"{folder}/*.parquet")
    written = spark.read.parquet(folder)
    assert written.count() == written.select(*keys).distinct().count() == returned.count()


def test_daily_rollup_is_planned_with_one_scan(spark, odd):
    plan = hourly.day_coverage(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_csv_feed_gives_the_same_daily_table(spark, tmp_path):
    """Made-up readings with missing values, a fraction that needs all digits and a time at midnight."""
    readings = spark.createDataFrame([(1, "2024-03-10 00:00:00", 5, 0.1 + 0.2), (1, "2024-03-10 02:00:00.000001", None, None)],
                                     "station_id long, at string, cnt long, t1 double")
    missing = {c: F.lit(None).cast("double") for c in ("t2", "hum", "wind_speed", "weather_code", "is_holiday", "is_weekend", "season")}
    feed = readings.withColumns({"city_id": F.lit(1), "ts": F.to_timestamp_ntz("at"), "message_id": F.lit("a"), **missing})
    feed = feed.withColumn("received_at", F.col("ts"))
    columns = [f.name for f in hourly.HOURLY_SCHEMA.fields]
    hourly.csv_sink(feed, f"{tmp_path}/feed", columns)
    for _ in range(2):
        row, = hourly.daily_csv_from_csv(spark, f"{tmp_path}/feed", f"{tmp_path}/daily").collect()
    assert (row.instant, row.cnt, row.n_hours_recorded, row.t1, row.t2, row.weather_code) == (1, 5, 2, 0.1 + 0.2, None, None)
