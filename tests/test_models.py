"""Model jobs against brute-force NumPy fits on designs built independently with pandas."""

import numpy as np
import pandas as pd
import pytest

from hourglass.plans import models
from hourglass.plans.sql import reference_sql

from tests.compare import run_sql


def _dummies(df, cols):
    parts = []
    for c in cols:
        levels = sorted(int(v) for v in df[c].dropna().unique())
        for lv in levels[1:]:
            parts.append(pd.Series((df[c] == lv).fillna(False).astype(float).to_numpy(), name=f"{c}_{lv}", index=df.index))
    return parts


def _rollup_station_frames(root):
    d = run_sql(root, reference_sql("daily_rollup"))
    d = d[d["yr"].isin([2023, 2024])]
    d = d.dropna(subset=["t1", "hum", "wind_speed", "is_holiday"])
    for sid, g in d.groupby("station_id"):
        g = g.sort_values("dteday").reset_index(drop=True)
        cols = [g[c].astype(float) for c in ["t1", "hum", "wind_speed", "is_holiday"]]
        x = pd.concat(cols + _dummies(g, ["mnth", "weekday", "weather_code"]), axis=1)
        yield sid, g, x.to_numpy(float)


def _records_station_frames(root):
    d = run_sql(root, reference_sql("humidity_repair"))
    split = run_sql(root, reference_sql("chronological_holdout_split"))
    d = d.merge(split, on=["station_id", "dteday"])
    for sid, g in d.groupby("station_id"):
        g = g.sort_values("dteday").reset_index(drop=True)
        cols = [g[c].astype(float) for c in ["temp", "hum", "windspeed", "yr", "holiday"]]
        x = pd.concat(cols + _dummies(g, ["season", "mnth", "weekday", "weathersit"]), axis=1)
        ok = ~x.isna().any(axis=1)
        yield sid, g[ok].reset_index(drop=True), x[ok].to_numpy(float), list(x.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ridge_forecast_matches_augmented_least_squares(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    got = models.ridge_forecast(spark, root).toPandas().set_index(["station_id", "dteday"])
    n_checked = 0
    for sid, g, x in _rollup_station_frames(root):
        tr = (g["yr"] == 2023).to_numpy()
        te = (g["yr"] == 2024).to_numpy()
        if not tr.any() or not te.any():
            continue
        mu, sd = x[tr].mean(0), x[tr].std(0)
        sd[sd == 0] = 1
        z = (x - mu) / sd
        y = g["cnt"].to_numpy(float)
        ybar = y[tr].mean()
        a = np.vstack([z[tr] - z[tr].mean(0), np.sqrt(10.0) * np.eye(z.shape[1])])
        rhs = np.concatenate([y[tr] - ybar, np.zeros(z.shape[1])])
        w = np.linalg.lstsq(a, rhs, rcond=None)[0]
        pred = ybar + (z[te] - z[tr].mean(0)) @ w
        for day, p in zip(g["dteday"][te], pred):
            assert got.loc[(sid, pd.Timestamp(day).date()), "cnt_predicted"] == pytest.approx(p, rel=1e-6, abs=1e-6)
            n_checked += 1
    assert n_checked == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ols_control_residuals_match_pseudo_inverse(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    got = models.ols_control(spark, root).toPandas().set_index(["station_id", "dteday"])
    for sid, g, x in _rollup_station_frames(root):
        tr = (g["yr"] == 2023).to_numpy()
        if not tr.any():
            continue
        xi = np.column_stack([np.ones(len(x)), x])
        beta = np.linalg.pinv(xi[tr]) @ g["cnt"].to_numpy(float)[tr]
        fitted = xi @ beta
        for day, f in zip(g["dteday"], fitted):
            key = (sid, pd.Timestamp(day).date())
            if key in got.index:
                assert got.loc[key, "fitted"] == pytest.approx(f, rel=1e-6, abs=1e-5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ols_coefficients_match_pseudo_inverse(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    got = models.ols_coefficients(spark, root).toPandas().set_index(["station_id", "term"])
    for sid, g, x, names in _records_station_frames(root):
        keep = np.ptp(x, axis=0) > 0
        xi = np.column_stack([np.ones(len(x)), x[:, keep]])
        y = g["cnt"].to_numpy(float)
        beta = np.linalg.pinv(xi) @ y
        n, r = len(y), np.linalg.matrix_rank(xi)
        resid = y - xi @ beta
        se = np.sqrt(resid @ resid / (n - r) * np.diag(np.linalg.pinv(xi.T @ xi)))
        terms = ["intercept"] + [nm for nm, k in zip(names, keep) if k]
        for t, b, s in zip(terms, beta, se):
            assert got.loc[(sid, t), "estimate"] == pytest.approx(b, rel=1e-6, abs=1e-6)
            assert got.loc[(sid, t), "std_error"] == pytest.approx(s, rel=1e-5, abs=1e-6)
        for nm, k in zip(names, keep):
            if not k:
                assert got.loc[(sid, nm), "estimate"] == 0.0
                assert np.isnan(got.loc[(sid, nm), "std_error"])


def test_lasso_meets_optimality_conditions(spark, sf001):
    got = models.lasso_coefficients(spark, sf001).toPandas().set_index(["station_id", "term"])
    alpha = 10 ** 1.5
    for sid, g, x, names in _records_station_frames(sf001):
        tr = (g["split"] == "train").to_numpy()
        xt, y = x[tr], g["cnt"].to_numpy(float)[tr]
        mu, sd = xt.mean(0), xt.std(0)
        sd[sd == 0] = 1
        z = (xt - mu) / sd
        w = np.array([got.loc[(sid, nm), "coefficient"] for nm in names])
        b = got.loc[(sid, "intercept"), "coefficient"]
        grad = -z.T @ (y - b - z @ w) / len(y)
        for j in range(len(w)):
            if np.ptp(xt[:, j]) == 0:
                assert w[j] == 0
            elif abs(w[j]) > 1e-6:
                assert abs(grad[j] + alpha * np.sign(w[j])) < 1e-4 * alpha
            else:
                assert abs(grad[j]) <= alpha * (1 + 1e-4)
