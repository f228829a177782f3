"""Jobs over the whole network: numbering, shared anomalies, holidays, damaged files, tree search and refits, against plain versions."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.operators import linear, ordering
from hourglass.plans import anomalies, holidays, models, splits
from hourglass.plans.hourly import feed_from_damaged_csv
from hourglass.session import run_folder
from hourglass.sources import HOURLY_SCHEMA, load_time_series, read_cities, read_daily_records, read_holidays, read_stations


# ---------------------------------------------------------------- numbering

def test_rows_of_a_whole_table_are_numbered_in_order(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("a"), F.lit("x").alias("b"))
    found = ordering.number_rows(rows, ["a"]).collect()
    assert sorted(row.row_number for row in found) == list(range(1, 5001)) and all(row.row_number == row.a + 1 for row in found)
    assert ordering.number_rows(rows.limit(0), ["a"]).count() == 0


def test_no_training_hour_is_later_than_a_test_hour(spark, odd):
    found = splits.network_holdout_split(spark, odd).toPandas().sort_values("row_number")
    assert found.row_number.tolist() == list(range(1, len(found) + 1)) and not found.duplicated(["station_id", "ts"]).any()
    assert list(zip(found.ts, found.station_id)) == sorted(zip(found.ts, found.station_id))
    assert found.split.tolist() == ["train"] * (len(found) - len(found) // 5) + ["test"] * (len(found) // 5)


# ---------------------------------------------------------------- anomalies

def test_planted_days_stand_out_from_the_whole_network(spark, odd, tmp_path):
    days = read_daily_records(spark, odd)
    # Two invented days: a storm at one station, and a copy of another day's features at a station of its own.
    one = days.where("temp is not null and hum is not null and windspeed is not null and weathersit is not null").first()
    storm = spark.createDataFrame([{**one.asDict(), "dteday": dt.date(2030, 1, 1), "temp": -60.0, "atemp": -70.0, "windspeed": 300.0, "hum": 1.0}], days.schema)
    days.union(storm).write.parquet(f"{tmp_path}/daily_records.parquet")
    found = anomalies.network_anomalies(spark, str(tmp_path), n_trees=100).toPandas()
    worst = found.sort_values("anomaly_score").iloc[0]
    assert worst.dteday == dt.date(2030, 1, 1) and worst.top_cause in ("temp", "atemp", "windspeed", "hum")
    assert found.is_anomaly.sum() == np.ceil(0.05 * (len(found) - 1)) and (found.top_cause.notna() == found.is_anomaly).all()
    assert np.quantile(found.anomaly_score, 0.05) == pytest.approx(0)


# ---------------------------------------------------------------- holidays

def test_holiday_demand_matches_pandas(spark, odd):
    found = holidays.holiday_period_demand(spark, odd).toPandas().set_index(["country_code", "holiday_date", "day_offset"]).sort_index()
    days = read_daily_records(spark, odd).toPandas().merge(read_stations(spark, odd).toPandas()[["station_id", "city_id"]]).merge(
        read_cities(spark, odd).toPandas()[["city_id", "country_code"]].dropna())
    dates = read_holidays(spark, odd).toPandas().groupby("country_code").holiday_date.agg(set)
    wanted = {}
    for country, rows in days.groupby("country_code"):
        free = rows[[all(abs((day - holiday).days) > 3 for holiday in dates.get(country, ())) for day in rows.dteday]]
        for holiday in dates.get(country, ()):
            for row in rows.itertuples():
                offset = (row.dteday - holiday).days
                if abs(offset) > 3:
                    continue
                usual = [abs((day - holiday).days) <= 28 and day.weekday() == row.dteday.weekday() for day in free.dteday]
                same = free[(free.station_id == row.station_id) & np.array(usual, bool)]
                if len(same):
                    total = wanted.setdefault((country, holiday, offset), np.zeros(3))
                    total += (1, row.cnt, same.cnt.mean())
    assert set(found.index) == set(wanted) and len(wanted)
    for key, (n, cnt, usual) in wanted.items():
        assert tuple(found.loc[key]) == pytest.approx((n, cnt, usual, cnt / usual))


# ---------------------------------------------------------------- damaged files

def test_no_line_of_a_damaged_file_is_lost(spark, tmp_path):
    # The lines are corrupted on purpose for this test.
    schema = T.StructType().add("id", "long").add("ts", "timestamp_ntz").add("x", "double")
    lines = {"1,2024-03-10T02:30:00,1.5": "loaded", "2,,": "loaded", "3,2024-01-01T00:00:00.250000,NaN": "loaded", "4,unknown,2": "bad_time",
             "5,2024-01-01T00:00:00,n/a": "bad_number", "6": "wrong_length", "7,2024-01-01T00:00:00,1,x": "wrong_length", "n/a,unknown,1": "bad_time"}
    (tmp_path / "a.csv").write_text("\n".join(["id,ts,x", *lines]) + "\n")
    (tmp_path / "b.csv").write_text("id,ts,x\n1,2024-03-10T02:30:00,1.5\n")
    found = load_time_series(spark, str(tmp_path), schema).collect()
    assert Counter(row.status for row in found) == Counter([*lines.values(), "loaded"])
    for row in found:
        assert (row.damaged_line is None) == (row.status == "loaded") and lines.get(row.damaged_line, row.status) == row.status
    by_id = {row.id: row for row in found}
    assert by_id[1].ts == dt.datetime(2024, 3, 10, 2, 30) and by_id[2].ts is None and np.isnan(by_id[3].x)
    assert by_id[4].ts is None and by_id[4].x == 2 and by_id[5].x is None and by_id[5].ts is not None and by_id[7].x == 1 and by_id[6].ts is None


def test_damaged_lines_go_to_quarantine(spark, tmp_path):
    names = "station_id,city_id,ts,message_id,cnt,t1,t2,hum,wind_speed,weather_code,is_holiday,is_weekend,season,received_at"
    sound, broken = "1,2,2024-01-01T05:00:00,ab,7,1.5,1.0,80,3,1,0,0,3,2024-01-01T06:00:00.5", "1,2,2024-01-01T05:00:00,cd"
    (tmp_path / "feed.csv").write_text("\n".join([names, sound, broken]))
    out = run_folder(spark, "damaged_feed")
    assert feed_from_damaged_csv(spark, str(tmp_path), out).count() == 2
    assert [row.message_id for row in spark.read.parquet(f"{out}/readings").collect()] == ["ab"]
    assert [tuple(row) for row in spark.read.parquet(f"{out}/quarantine").collect()] == [(broken, "wrong_length")]


def test_lines_are_counted_while_they_are_loaded(spark, tmp_path, caplog):
    # The lines are corrupted on purpose for this test; one comes twice, one is empty but for its commas.
    whole = "1,2,{},ab,{},1.5,1.0,80,3,1,0,0,3,2024-01-01T06:00:00"
    lines = [whole.format("2024-01-01T05:00:00", 7)] * 2 + ["," * 13, whole.format("unknown", 7), whole.format("", "n/a")]
    (tmp_path / "feed.csv").write_text("\n".join([",".join(HOURLY_SCHEMA.names), *lines]))
    context = spark.sparkContext
    context.setJobGroup("damaged feed", "load")
    try:
        found = feed_from_damaged_csv(spark, str(tmp_path), run_folder(spark, "damaged_feed"))
    finally:
        context.setJobGroup("", "")
    reported = ["1 lines of the feed: bad_number", "1 lines of the feed: bad_time", "3 lines of the feed: loaded"]
    assert [record.getMessage() for record in caplog.records if "lines of the feed" in record.getMessage()] == reported
    assert Counter(row.status for row in found.collect()) == {"loaded": 3, "bad_time": 1, "bad_number": 1}
    jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup("damaged feed")]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs), "a pass of its own gathers the counts"


# ---------------------------------------------------------------- tree search


# ---------------------------------------------------------------- refits

def test_ridge_from_sums_equals_ridge_from_rows():
    draw = np.random.default_rng(1)
    x, y = draw.normal(1000, 1, (50, 4)), draw.normal(size=50)
    x[:, 3] = 7.1
    centre = np.append(x.mean(axis=0), y.mean())
    sums = linear.Products.of(x[:20], y[:20], centre) + linear.Products.of(x[20:], y[20:], centre)
    mu, sd = linear.scaler(x)
    b, w = linear.ridge_standardized((x - mu) / sd, y, 3.0)
    found = sums.ridge(3.0)
    assert found[3] == pytest.approx(w) and models.score(found, x) == pytest.approx(b + ((x - mu) / sd) @ w)
    assert sums.r2(found) == pytest.approx(linear.r2_score(y, models.score(found, x)))


def test_monthly_refits_match_fits_from_scratch(spark, odd):
    found = models.monthly_refit_backtest(spark, odd).toPandas().set_index(["schedule", "month"])
    actual, predicted = {}, {}
    for _, group in models.rollup_rows(spark, odd).toPandas().groupby("station_id"):
        w, x, _ = models.station_matrices(group, models.ROLLUP)
        y, test = w.cnt.to_numpy(float), (w.split == "test").to_numpy()
        if test.all():
            continue
        first = np.array([day.replace(day=1) for day in w.dteday])
        for month in set(first[test]):
            rows = test & (first == month)
            for schedule, known in (("once", ~test), ("monthly", first < month)):
                mu, sd = linear.scaler(x[known])
                b, coef = linear.ridge_standardized((x[known] - mu) / sd, y[known], 10.0)
                actual.setdefault((schedule, month), []).extend(y[rows])
                predicted.setdefault((schedule, month), []).extend(b + ((x[rows] - mu) / sd) @ coef)
    assert len(found) == len(actual) + 2
    for key, values in actual.items():
        assert found.loc[key].n_test == len(values) and found.loc[key].r2 == pytest.approx(linear.r2_score(np.array(values), np.array(predicted[key])), rel=1e-6)


def test_ranges_follow_from_past_errors(spark, odd):
    found = models.forecast_intervals(spark, odd).toPandas()
    groups = dict(list(models.rollup_rows(spark, odd).toPandas().groupby("station_id")))
    assert len(found)
    for station, rows in found.groupby("station_id"):
        w, x, _ = models.station_matrices(groups[station], models.ROLLUP)
        train = (w.split == "train").to_numpy()
        x, y, errors = x[train], w.cnt.to_numpy(float)[train], []
        for fold in range(5):
            end, step = len(y) - (5 - fold) * (len(y) // 6), len(y) // 6
            mu, sd = linear.scaler(x[:end])
            b, coef = linear.ridge_standardized((x[:end] - mu) / sd, y[:end], 10.0)
            errors += np.abs(y[end:end + step] - b - ((x[end:end + step] - mu) / sd) @ coef).tolist()
        k = min(len(errors), int(np.ceil(9 * (len(errors) + 1) / 10)))
        assert rows.half_width.tolist() == pytest.approx([sorted(errors)[k - 1]] * len(rows))
    assert (found.inside == ((found.low <= found.cnt_actual) & (found.cnt_actual <= found.high))).all() and (found.low >= 0).all()
