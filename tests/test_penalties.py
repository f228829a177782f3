"""Penalty tuning of a station whose early training days lack the first level of a category."""

import numpy as np
import pandas as pd
import pytest

from hourglass.operators import linear
from hourglass.plans import models


@pytest.fixture(scope="module")
def opened_in_march() -> pd.DataFrame:
    """Made-up days of a busy station from March 2023 to April 2024: without any January, the months add up to 1."""
    days = pd.date_range("2023-03-01", "2024-04-30")
    r = np.random.default_rng(3)
    rows = pd.DataFrame({
        "station_id": 1, "dteday": days.date, "cnt": (2000 * days.month + r.normal(0, 100, len(days))).astype("int64"),
        "split": np.where(days.year == 2023, "train", "test"), "n_hours_recorded": 24, "is_holiday": 0.0,
        "mnth": days.month.astype(float), "weekday": days.dayofweek.astype(float), "weather_code": 1.0,
    })
    return rows.assign(**{c: r.normal(10, 3, len(days)) for c in ("t1", "hum", "wind_speed")})


def test_tuning_ends_for_a_station_opened_during_the_year(opened_in_march):
    assert set(models.tuned_penalties(opened_in_march)) == {"ridge", "lasso"}


def test_tuning_ends_where_two_measures_are_nearly_the_same(opened_in_march):
    """Made-up case: the second measure is the first in another unit, rounded, at a very busy station."""
    rounding = np.random.default_rng(5).normal(0, 1e-5, len(opened_in_march))
    rows = opened_in_march.assign(cnt=opened_in_march["cnt"] * 100, hum=opened_in_march["t1"] * 1.8 + 32 + rounding)
    found = models._penalty_tuning(rows)
    assert found["family"].tolist() == ["ridge", "lasso"]
    assert np.isfinite(found.drop(columns="family").to_numpy(float)).all()


@pytest.mark.parametrize("alpha", [1e-3, 1.0, 1e3])
def test_lasso_is_optimal_where_levels_add_up_to_one(alpha):
    levels = np.arange(60) % 5
    x = (levels[:, None] == np.arange(5)).astype(float)
    y = 1000.0 * levels + np.random.default_rng(0).normal(0, 100, 60)
    mu, sd = linear.scaler(x)
    z = (x - mu) / sd
    intercept, w = linear.lasso_standardized(z, y, alpha)
    pull = z.T @ (y - intercept - z @ w) / len(y)
    assert np.allclose(pull[w != 0], alpha * np.sign(w[w != 0]), atol=1e-8)
    assert (np.abs(pull) <= alpha + 1e-8).all()
