import pytest

from hourglass.plans import hourly
from hourglass.plans.sql import reference_sql

from tests.compare import assert_same, run_sql

CASES = [
    ("daily_rollup", hourly.daily_rollup, ["station_id", "dteday"]),
    ("incomplete_days", hourly.incomplete_days, ["station_id", "dteday"]),
    ("carry_over_violations", hourly.carry_over_violations, ["station_id", "dteday", "column_name"]),
    ("day_coverage", hourly.day_coverage, ["station_id", "dteday"]),
    ("worst_state_rollup", hourly.worst_state_rollup, ["station_id", "dteday"]),
    ("worst_state_threshold_sweep", hourly.worst_state_threshold_sweep, ["min_hours"]),
    ("hourly_calendar_features", hourly.hourly_calendar_features, None),
    ("duplicate_readings", hourly.duplicate_readings, None),
    ("weather_code_counts", hourly.weather_code_counts, ["weather_code"]),
    ("weather_code_labels", hourly.weather_code_labels, ["weather_code"]),
    ("city_daily_demand", hourly.city_daily_demand, ["city_id", "dteday"]),
    ("late_arrival_profile", hourly.late_arrival_profile, ["dteday"]),
    ("daily_total_restatements", hourly.daily_total_restatements, ["city_id", "dteday"]),
    ("missing_hour_runs", hourly.missing_hour_runs, ["station_id", "first_missing"]),
]


@pytest.mark.parametrize("name,job,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, keys, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), run_sql(root, reference_sql(name)), keys=keys)
