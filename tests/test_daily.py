"""Jobs over the daily records against reference SQL and pandas."""

import glob

import numpy as np
import pytest

from hourglass.plans import daily, splits
from hourglass.plans.hourly import daily_rollup
from hourglass.plans.sql import reference_sql
from hourglass.sources import read_daily_records

from tests.compare import assert_same, run_sql

CASES = [
    ("chronological_holdout_split", daily.chronological_holdout_split, ["station_id", "dteday"]),
    ("expanding_window_folds", daily.expanding_window_folds, ["station_id", "fold", "dteday"]),
    ("cyclic_calendar_encoding", daily.cyclic_calendar_encoding, ["station_id", "dteday"]),
    ("holiday_proximity", daily.holiday_proximity, ["station_id", "dteday"]),
    ("fill_missing_weather", daily.fill_missing_weather, ["station_id", "dteday"]),
    ("day_audit_lookup", daily.day_audit_lookup, ["station_id"]),
    ("feature_medians", daily.feature_medians, ["station_id", "feature"]),
    ("iqr_outliers", daily.iqr_outliers, ["station_id", "column_name"]),
    ("describe_columns", daily.describe_columns, ["column_name"]),
    ("temperature_histogram", daily.temperature_histogram, ["bin"]),
    ("correlation_pairs", daily.correlation_pairs, ["column_a", "column_b"]),
    ("month_season_dependency", daily.month_season_dependency, ["mnth", "season"]),
    ("rider_split_leakage", daily.rider_split_leakage, ["station_id"]),
    ("demand_by_weather", daily.demand_by_weather, ["feature", "level"]),
    ("humidity_repair", daily.repaired_humidity, ["station_id", "dteday"]),
]


@pytest.mark.parametrize("name,job,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, keys, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), run_sql(root, reference_sql(name)), keys=keys)


def test_design_matrix_matches_pandas(spark, odd):
    rows = daily.repaired_humidity(spark, odd).toPandas()
    wanted = {}
    for station, days in rows.groupby("station_id"):
        levels = {c: sorted(days[c].dropna().unique())[1:] for c in ("season", "mnth", "weekday", "weathersit")}
        for day in days.itertuples():
            for c in ("temp", "hum", "windspeed", "yr", "holiday"):
                wanted[station, day.dteday, c] = float(getattr(day, c))
            for c, found in levels.items():
                wanted |= {(station, day.dteday, f"{c}_{int(level)}"): float(getattr(day, c) == level) for level in found}
    found = {tuple(row[:3]): np.nan if row.value is None else row.value for row in daily.daily_design_matrix(spark, odd).collect()}
    assert found.keys() == wanted.keys()
    assert [found[key] for key in wanted] == pytest.approx(list(wanted.values()), nan_ok=True)


def test_approximate_quartiles_are_near_their_rank(spark, odd):
    days = read_daily_records(spark, odd).toPandas().groupby("station_id").cnt
    for row in daily.approx_describe_daily_demand(spark, odd).collect():
        values = np.sort(days.get_group(row.station_id))
        assert row.n_days == len(values) and row.n_distinct_approx == pytest.approx(len(set(values)), rel=0.05)
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = 1 + np.flatnonzero(values == value)
            assert len(ranks) and np.abs(ranks - share * len(values)).min() <= 0.01 * len(values) + 1


def test_years_are_written_apart_and_other_rows_reported(spark, odd, tmp_path):
    found = splits.daily_split_by_year(spark, odd, f"{tmp_path}/years").toPandas()
    whole = daily_rollup(spark, odd).toPandas()
    assert len(found) == len(whole)
    assert (found.split == found.yr.map({2023: "train", 2024: "test"}).fillna("excluded")).all()
    assert {path.rsplit("=")[-1] for path in glob.glob(f"{tmp_path}/years/yr=*")} == {"2023", "2024"}
    for year in (2023, 2024):
        part = spark.read.parquet(f"{tmp_path}/years/yr={year}").toPandas()
        assert sorted(zip(part.station_id, part.dteday)) == sorted(zip(*(found[found.yr == year][c] for c in ("station_id", "dteday"))))
