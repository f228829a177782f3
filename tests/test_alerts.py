import numpy as np
import pandas as pd

from hourglass.plans import alerts, hourly
from tests.compare import assert_same
from tests.test_streaming import _publish, _split_feed

INPUTS = ["t1", "hum", "wind_speed", "is_holiday"]


def _by_hand(days: pd.DataFrame) -> pd.DataFrame:
    """Alerts from the finished daily table, each station fitted by the normal equations."""
    found = []
    for station, rows in days.dropna(subset=INPUTS).groupby("station_id"):
        past, new = rows[rows["yr"] == 2023], rows[(rows["yr"] == 2024) & (rows["n_hours_recorded"] >= 24)]
        if past.empty:
            continue
        levels = [(c, v) for c in ("mnth", "weekday", "weather_code") for v in sorted(past[c].dropna().unique())[1:]]

        def inputs(part):
            return np.column_stack([part[INPUTS].to_numpy(float), *[(part[c] == v).to_numpy(float) for c, v in levels]])

        x, y = inputs(past), past["cnt"].to_numpy(float)
        mu, sd = x.mean(axis=0), x.std(axis=0)
        sd[sd == 0] = 1
        z = (x - mu) / sd
        w = np.linalg.solve(z.T @ z + 10 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
        usual = np.sqrt(np.mean((y - y.mean() - z @ w) ** 2))
        if usual < 1e-6:
            continue
        predicted = y.mean() + (inputs(new) - mu) / sd @ w
        for day, n, actual, guess in zip(new["dteday"], new["n_hours_recorded"], new["cnt"], predicted):
            if abs(actual - guess) > 3 * usual:
                found.append((station, day, n, actual, guess, usual, (actual - guess) / usual))
    return pd.DataFrame(found, columns=["station_id", "dteday", "n_hours_recorded", "cnt_actual", "cnt_predicted", "usual_error", "deviation"])


def test_alerts_stay_current_across_batches_and_a_stop(spark, sf001, tmp_path):
    """Read newest file first and stopped half-way, the stream ends with the alerts of the finished daily table."""
    folder, names = _split_feed(spark, sf001, 4, desc=True)
    early = alerts.run_alert_stream(spark, _publish(folder, names[:3]), str(tmp_path), max_files_per_trigger=2)
    before = {tuple(row) for row in early.select("station_id", "dteday").collect()}
    found = alerts.run_alert_stream(spark, _publish(folder, names[3:]), str(tmp_path))
    wanted = _by_hand(hourly.daily_rollup(spark, sf001).toPandas())
    assert len(wanted) > 0
    assert_same(found, wanted, keys=["station_id", "dteday"])
    after = {tuple(row) for row in found.select("station_id", "dteday").collect()}
    assert before - after, "no alert was withdrawn, so the test shows less than it should"
