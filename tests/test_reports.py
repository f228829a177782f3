"""Profiles, metrics and residual tests against plain pandas and NumPy computations of the same definitions."""

import numpy as np
import pandas as pd
import pytest

from hourglass.functions import stats
from hourglass.operators import linear
from hourglass.plans import daily, hourly, models, splits
from hourglass.plans.sql import reference_sql
from hourglass.sources import read_daily_records, read_hourly
from tests.compare import run_sql
from tests.test_models import _records_station_frames, _rollup_station_frames


def _metrics(y, predicted):
    error = np.asarray(y, float) - np.asarray(predicted, float)
    return 1 - (error**2).sum() / ((y - np.mean(y)) ** 2).sum(), np.sqrt((error**2).mean()), np.abs(error).mean()


@pytest.fixture(scope="module")
def train_fits(sf001):
    """Each station's training design with an intercept and its least-squares fit."""
    fits = {}
    for station, rows, x in _rollup_station_frames(sf001):
        train = (rows.yr == 2023).to_numpy()
        if train.any():
            design, y = np.column_stack([np.ones(train.sum()), x[train]]), rows.cnt.to_numpy(float)[train]
            fits[station] = design, y, design @ np.linalg.pinv(design) @ y, np.linalg.matrix_rank(design)
    return fits


def test_tail_probabilities_match_printed_tables():
    assert stats.chi2_sf(3.841, 1) == pytest.approx(0.05, abs=1e-4)
    assert stats.chi2_sf(18.307, 10) == pytest.approx(0.05, abs=1e-4)
    assert stats.f_sf(4.965, 1, 10) == pytest.approx(0.05, abs=1e-4)
    assert stats.f_sf(2.978, 10, 10) == pytest.approx(0.05, abs=1e-4)
    assert stats.t_ppf(0.975, 10) == pytest.approx(2.228, abs=1e-3)
    assert stats.normal_ppf(0.975) == pytest.approx(1.95996, abs=1e-5)


def test_forecast_reports_follow_from_the_forecast(spark, sf001):
    forecast = models.ridge_forecast(spark, sf001).toPandas()
    metrics = models.ridge_forecast_metrics(spark, sf001).toPandas()
    for station, rows in [(None, forecast), *forecast.groupby("station_id")]:
        found = metrics[metrics.station_id.isna() if station is None else metrics.station_id == station].iloc[0]
        assert found[["r2", "rmse", "mae"]].tolist() == pytest.approx(list(_metrics(rows.cnt_actual, rows.cnt_predicted)))
    forecast["error"] = (forecast.cnt_actual - forecast.cnt_predicted).abs()
    largest = models.largest_forecast_errors(spark, sf001).toPandas()
    coverage = models.forecast_error_by_coverage(spark, sf001).toPandas().set_index(["station_id", "segment"])
    for station, rows in forecast.groupby("station_id"):
        found = largest[largest.station_id == station].sort_values("error_rank")
        wanted = rows.sort_values(["error", "dteday"], ascending=[False, True]).head(10)
        assert found.dteday.tolist() == wanted.dteday.tolist() and found.error_rank.tolist() == list(range(1, len(wanted) + 1))
        for segment, part in (("complete", rows[rows.n_hours_recorded == 24]), ("partial", rows[rows.n_hours_recorded < 24])):
            if len(part):
                assert coverage.loc[(station, segment)].tolist() == pytest.approx([len(part), part.error.mean()])


def test_residual_tests_match_their_definitions(spark, sf001, train_fits):
    watson = models.durbin_watson(spark, sf001).toPandas().set_index("station_id").durbin_watson
    normality = models.residual_normality(spark, sf001).toPandas().set_index("station_id")
    pagan = models.breusch_pagan(spark, sf001).toPandas().set_index("station_id")
    condition = models.condition_number(spark, sf001).toPandas().set_index("station_id").condition_number
    checked = 0
    for station, (design, y, fitted, rank) in train_fits.items():
        n, e = len(y), y - fitted
        sizes = np.linalg.svd(design, compute_uv=False)
        if n >= design.shape[1] and sizes[-1] > 1e-5 * sizes[0]:
            assert condition[station] == pytest.approx(sizes[0] / sizes[-1], rel=1e-4)
        if n <= rank:
            assert pd.isna(watson.get(station)) and station not in pagan.index
            continue
        assert watson[station] == pytest.approx((np.diff(e) ** 2).sum() / (e**2).sum(), rel=1e-5)
        c = e - e.mean()
        skew, kurtosis = (c**3).mean() / (c**2).mean() ** 1.5, (c**4).mean() / (c**2).mean() ** 2
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        assert normality.loc[station, ["skew", "kurtosis", "jarque_bera"]].tolist() == pytest.approx([skew, kurtosis, jarque_bera], rel=1e-4)
        r2 = _metrics(e**2, design @ np.linalg.pinv(design) @ e**2)[0]
        assert pagan.lm[station] == pytest.approx(n * r2, rel=1e-4)
        assert pagan.f_stat[station] == pytest.approx(r2 / (rank - 1) / ((1 - r2) / (n - rank)), rel=1e-3)
        checked += 1
    assert checked


def test_residual_tables_match_numpy(spark, sf001):
    residuals = models.ols_control(spark, sf001).where("role = 'train'").toPandas()
    table = models.residual_quantile_table(spark, sf001).toPandas()
    bins = models.residual_vs_fitted_bins(spark, sf001).toPandas()
    for station, rows in residuals.groupby("station_id"):
        found = table[table.station_id == station].sort_values("i")
        if len(rows) > 1:
            assert found.residual_quantile.tolist() == pytest.approx(np.quantile(rows.residual, found.p).tolist(), abs=1e-8)
        counts = np.histogram(rows.fitted, 10)[0]
        binned = bins[bins.station_id == station]
        assert binned.n_rows.sum() == len(rows) and len(binned) == (counts > 0).sum()


def test_record_fits_match_numpy(spark, sf001):
    report = models.ols_overfit_report(spark, sf001).toPandas().set_index(["station_id", "regime"])
    fit = models.ols_fit_statistics(spark, sf001).toPandas().set_index("station_id")
    ridge = models.ridge_coefficients(spark, sf001).toPandas().set_index(["station_id", "term"]).coefficient
    for station, rows, x, names in _records_station_frames(sf001):
        x = x.copy()
        y, train = rows.cnt.to_numpy(float), (rows.split == "train").to_numpy()
        design = np.column_stack([np.ones(len(y)), x[:, np.ptp(x, axis=0) > 0]])
        r2, rmse, mae = _metrics(y, design @ np.linalg.pinv(design) @ y)
        rank, n = np.linalg.matrix_rank(design), len(y)
        if n > rank:
            assert report.loc[(station, "all_on_all"), ["r2", "rmse", "mae"]].tolist() == pytest.approx([r2, rmse, mae], rel=1e-6)
            likelihood = -n / 2 * (np.log(2 * np.pi * rmse**2) + 1)
            wanted = [r2, 1 - (1 - r2) * (n - 1) / (n - rank), likelihood, 2 * rank - 2 * likelihood]
            assert fit.loc[station, ["r2", "adj_r2", "log_likelihood", "aic"]].tolist() == pytest.approx(wanted, rel=1e-6)
        deviation = x[train].std(0)
        z = (x[train] - x[train].mean(0)) / np.where(deviation == 0, 1, deviation)
        weights = np.linalg.solve(z.T @ z + 10 * np.eye(z.shape[1]), z.T @ (y[train] - y[train].mean()))
        assert ridge[station][names].tolist() == pytest.approx(weights.tolist(), abs=1e-6)


def test_inflation_is_the_inverse_correlation(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(200, 4))
    x[:, 3] = x[:, 0] + 0.2 * random.normal(size=200)
    assert linear.inflation(np.cov(x.T)).tolist() == pytest.approx(np.diag(np.linalg.inv(np.corrcoef(x.T))).tolist())


def test_pruning_starts_from_the_reported_inflation(spark, sf001):
    inflation = models.variance_inflation(spark, sf001).toPandas().groupby("station_id").vif.max()
    for station, rounds in models.vif_pruning_rounds(spark, sf001).toPandas().groupby("station_id"):
        rounds = rounds.sort_values("round")
        assert rounds.max_vif.iloc[0] == pytest.approx(inflation[station])
        assert rounds.n_features.tolist() == list(range(len(models.VIF_FEATURES), len(models.VIF_FEATURES) - len(rounds), -1))
        assert (rounds.max_vif.iloc[:-1] > 10).all() and (rounds.max_vif.iloc[-1] <= 10 or rounds.n_features.iloc[-1] == 1)
        assert rounds.dropped_feature.iloc[:-1].notna().all() and pd.isna(rounds.dropped_feature.iloc[-1])


def test_rule_audit_matches_pandas(spark, odd):
    got = hourly.rollup_rule_audit(spark, odd).toPandas().set_index(["column_name", "rule"])
    feed = read_hourly(spark, odd).where("ts is not null").toPandas()
    days = feed.groupby(["station_id", feed.ts.dt.date.rename("dteday")])
    truth = read_daily_records(spark, odd).toPandas()
    for source, column in (("cnt", "cnt"), ("t1", "temp"), ("weather_code", "weathersit")):
        values = days[source].agg(["mean", "max", "min"]).assign(sum=days[source].sum(min_count=1)).reset_index()
        joined = truth.merge(values, on=["station_id", "dteday"])
        for rule in ("sum", "mean", "max", "min"):
            hits = ((joined[rule] - joined[column]).abs() <= 1e-4).sum()
            assert got.loc[(column, rule), ["n_days", "n_match"]].tolist() == [joined[column].notna().sum(), hits]
    assert (got.groupby("column_name").is_best.sum() == 1).all()


def test_feed_profiles_match_pandas(spark, odd):
    feed = read_hourly(spark, odd).toPandas()
    missing = hourly.null_profile(spark, odd).toPandas().set_index("column_name").n_missing
    assert missing.to_dict() == feed.isna().sum().to_dict()
    known = feed.dropna(subset=["ts", "cnt"])
    quantiles = hourly.city_hourly_demand_quantiles(spark, odd).toPandas().set_index(["city_id", "yr", "mnth"])
    for key, rows in known.groupby(["city_id", known.ts.dt.year, known.ts.dt.month]):
        wanted = np.quantile(rows.cnt, [0.5, 0.9], method="inverted_cdf").tolist()
        assert quantiles.loc[key, ["n_rows", "p50", "p90"]].tolist() == [len(rows), *wanted]


def test_split_profiles_match_pandas(spark, sf001):
    rows = run_sql(sf001, reference_sql("daily_rollup"))
    rows = rows[rows.yr.isin([2023, 2024])].assign(split=lambda d: np.where(d.yr == 2023, "train", "test"))
    profile = splits.split_quality_profile(spark, sf001).toPandas().set_index(["split", "column_name"])
    constant = splits.constant_columns_by_split(spark, sf001).toPandas().set_index(["split", "column_name"])
    for split, part in rows.groupby("split"):
        for column in ("t1", "cnt", "weather_code"):
            values = part[column].dropna().astype(float)
            low, high = np.quantile(values, [0.25, 0.75])
            outside = ((values < low - 1.5 * (high - low)) | (values > high + 1.5 * (high - low))).sum()
            found = profile.loc[(split, column)]
            assert [found.n_rows, found.n_missing, found.n_outliers] == [len(part), part[column].isna().sum(), outside]
            assert [found.q1, found.q3] == pytest.approx([low, high])
            assert constant.loc[(split, column), "n_distinct"] == values.nunique()
        assert constant.loc[(split, "yr"), "is_constant"]
    levels = splits.test_only_levels(spark, sf001).toPandas()
    wanted = set()
    for station, part in rows.groupby("station_id"):
        for column in splits.LEVEL_COLUMNS:
            seen = {s: set(part[part.split == s][column].dropna().astype(int)) for s in ("train", "test")}
            wanted |= {(station, column, level) for level in seen["test"] - seen["train"]}
    assert set(levels[["station_id", "column_name", "level"]].itertuples(index=False, name=None)) == wanted


def test_standardized_weather_uses_training_statistics(spark, sf001):
    got = daily.standardized_weather(spark, sf001).toPandas()
    source = daily.repaired_humidity(spark, sf001).toPandas()
    for station, rows in got.merge(source, on=["station_id", "dteday"]).groupby("station_id"):
        train = rows[rows.split == "train"]
        for c in daily.WEATHER:
            wanted = (rows[c] - train[c].mean()) / (train[c].std(ddof=0) or 1)
            assert rows[f"{c}_z"].tolist() == pytest.approx(wanted.tolist(), nan_ok=True, abs=1e-9)
