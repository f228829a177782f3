"""Regression jobs: ridge forecasts of the yearly rollup, least-squares controls and diagnostics,
penalty tuning, and the coefficient, fit and collinearity reports of the daily records.

Spark prepares one row per station-day and groups them by station.  Each group
goes through one grouped pandas task that encodes its categories and solves the
small dense problem; everything over rows afterwards (metrics, ranking, residual
tests, quantiles) is Spark again.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import stats
from hourglass.operators import diagnostics, evaluate, features, linear, ordering
from hourglass.plans.daily import repaired_humidity
from hourglass.plans.splits import yearly_split
from hourglass.session import fit_partitions, run_folder, ship_package

log = logging.getLogger("hourglass")

RIDGE_ALPHA = 10.0
LASSO_ALPHA = 10.0 ** 1.5
# Penalties searched by the expanding-window tuner: 10^(-3 + k/4), k = 0..24.
TUNING_ALPHAS = tuple(10.0 ** (-3 + k / 4) for k in range(25))
N_FOLDS = 5
VIF_FEATURES = ("yr", "holiday", "workingday", "temp", "atemp", "hum", "windspeed")
VIF_THRESHOLD = 10.0
ROLLUP = features.ROLLUP_DESIGN
RECORDS = features.DAILY_RECORDS_DESIGN


# ---------------------------------------------------------------- designs

def complete_days(split_days: DataFrame) -> DataFrame:
    """Model rows of a rollup split by year: its station-days of the train and test years that lack no plain input."""
    rows = split_days.filter(F.col("split").isin("train", "test"))
    for c in ROLLUP.continuous:
        rows = rows.filter(F.col(c).isNotNull())
    return features.model_rows(rows, ROLLUP, carry=("cnt", "split", "n_hours_recorded"))


def rollup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows of the yearly rollup, one per station-day of the train and test years."""
    return complete_days(yearly_split(spark, root))


def records_rows(spark: SparkSession, root: str) -> DataFrame:
    """The humidity-repaired daily records, one row per station-day, with each row's chronological split."""
    rows = ordering.chronological_split(repaired_humidity(spark, root), ["station_id"], "dteday")
    return features.model_rows(rows, RECORDS, carry=("cnt", "split"))


def per_group(df: DataFrame, keys: list[str], task, schema: str) -> DataFrame:
    """Run ``task`` on each group of ``keys`` as one grouped pandas task.

    A model fit costs far more CPU than its few input rows suggest, so the
    groups are hash-partitioned to a fixed count tied to the cluster's task
    slots instead of letting adaptive execution merge the small shuffle into
    one task; the grouping then reuses that partitioning without a second
    shuffle.
    """
    ship_package(df.sparkSession)
    n = fit_partitions(df.sparkSession)
    return df.repartition(n, *keys).groupBy(*keys).applyInPandas(task, schema)


def per_station(df: DataFrame, task, schema: str) -> DataFrame:
    """Run ``task`` on each station's rows as one grouped pandas task."""
    return per_group(df, ["station_id"], task, schema)


def _station(group: pd.DataFrame) -> int:
    return int(group["station_id"].iloc[0])


def station_matrices(group: pd.DataFrame, spec: features.DesignSpec, levels_from: str | None = None):
    """A station's model rows in date order, their input matrix and the names of its columns."""
    rows, x, names = features.encode(group, spec, levels_from)
    complete = ~np.isnan(x).any(axis=1)
    return rows[complete].reset_index(drop=True), x[complete], names


# ---------------------------------------------------------------- yearly rollup model

FORECAST_SCHEMA = "station_id long, dteday date, n_hours_recorded long, cnt_actual long, cnt_predicted double"


def _ridge_forecast(group: pd.DataFrame) -> pd.DataFrame:
    w, x, _ = station_matrices(group, ROLLUP)
    train = (w["split"] == "train").to_numpy()
    test = (w["split"] == "test").to_numpy()
    if not train.any() or not test.any():
        return pd.DataFrame(columns=["station_id", "dteday", "n_hours_recorded", "cnt_actual", "cnt_predicted"])
    mu, sd = linear.scaler(x[train])
    b, coef = linear.ridge_standardized((x[train] - mu) / sd, w["cnt"].to_numpy(float)[train], RIDGE_ALPHA)
    pred = b + ((x[test] - mu) / sd) @ coef
    return pd.DataFrame(
        {
            "station_id": _station(group),
            "dteday": w["dteday"][test].to_numpy(),
            "n_hours_recorded": w["n_hours_recorded"][test].astype("int64").to_numpy(),
            "cnt_actual": w["cnt"][test].astype("int64").to_numpy(),
            "cnt_predicted": pred,
        }
    )


def ridge_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ridge (alpha 10) fitted on each station's training year, predicting its test-year days."""
    scored = per_station(rollup_rows(spark, root), _ridge_forecast, FORECAST_SCHEMA)
    return evaluate.residuals(scored, "cnt_actual", "cnt_predicted")


def ridge_holdout_forecast(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Fit ridge per station on the training year, predict the test year, write and return the predictions."""
    out_path = out_path or run_folder(spark, "ridge_forecast")
    ridge_forecast(spark, root).write.mode("overwrite").parquet(out_path)
    log.info("ridge predictions written to %s", out_path)
    return spark.read.parquet(out_path)


def ridge_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R², RMSE and MAE of the ridge forecast per station and over all stations (station_id NULL)."""
    scored = ridge_forecast(spark, root)
    return scored.rollup("station_id").agg(*evaluate.metric_columns("cnt_actual", "cnt_predicted"))


def largest_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each station's ten test days with the largest absolute forecast error."""
    return evaluate.top_errors(ridge_forecast(spark, root), ["station_id"], 10).select(
        "station_id", "error_rank", "dteday", "cnt_actual", "cnt_predicted", "abs_error"
    )


def forecast_error_by_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute forecast error on fully recorded (24 rows) against partially recorded days."""
    seg = F.when(F.col("n_hours_recorded") == 24, "complete").when(F.col("n_hours_recorded") < 24, "partial")
    return (
        ridge_forecast(spark, root)
        .withColumn("segment", seg)
        .filter(F.col("segment").isNotNull())
        .groupBy("station_id", "segment")
        .agg(F.count(F.lit(1)).alias("n_days"), F.avg("abs_error").alias("mae"))
    )


OLS_SCHEMA = "station_id long, dteday date, role string, cnt long, fitted double, residual double"


def _ols_rollup(group: pd.DataFrame) -> pd.DataFrame:
    w, x, _ = station_matrices(group, ROLLUP)
    train = (w["split"] == "train").to_numpy()
    if not train.any():
        return pd.DataFrame(columns=["station_id", "dteday", "role", "cnt", "fitted", "residual"])
    y = w["cnt"].to_numpy(float)
    fit = linear.min_norm_lstsq(linear.with_intercept(x[train]), y[train])
    fitted = linear.with_intercept(x) @ fit.beta
    if train.sum() <= fit.rank:
        fitted[train] = y[train]  # the fit is exact but for rounding
    keep = train | (w["split"] == "test").to_numpy()
    return pd.DataFrame(
        {
            "station_id": _station(group),
            "dteday": w["dteday"][keep].to_numpy(),
            "role": np.where(train[keep], "train", "test"),
            "cnt": w["cnt"][keep].astype("int64").to_numpy(),
            "fitted": fitted[keep],
            "residual": (y - fitted)[keep],
        }
    )


def ols_control(spark: SparkSession, root: str) -> DataFrame:
    """Least squares (minimum norm, unstandardised, intercept) on each station's training year,
    with fitted values and residuals of training rows and predictions of test rows."""
    return per_station(rollup_rows(spark, root), _ols_rollup, OLS_SCHEMA)


def _train_residuals(spark: SparkSession, root: str) -> DataFrame:
    return ols_control(spark, root).filter(F.col("role") == "train")


def ols_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R², RMSE and MAE of the least-squares control on each station's test year."""
    test = ols_control(spark, root).filter(F.col("role") == "test")
    return evaluate.regression_metrics(test, ["station_id"], "cnt", "fitted").select(
        "station_id", F.col("n").alias("n_test"), "r2", "rmse", "mae"
    )


def durbin_watson(spark: SparkSession, root: str) -> DataFrame:
    """Durbin-Watson statistic of each station's training-year least-squares residuals in date order."""
    return diagnostics.durbin_watson(_train_residuals(spark, root), ["station_id"])


def residual_normality(spark: SparkSession, root: str) -> DataFrame:
    """Skewness, kurtosis and Jarque-Bera test of the training-year residuals."""
    return diagnostics.residual_normality(_train_residuals(spark, root), ["station_id"])


def residual_quantile_table(spark: SparkSession, root: str) -> DataFrame:
    """Training-year residual quantiles beside standard normal quantiles (Q-Q plot data)."""
    return diagnostics.residual_quantiles(_train_residuals(spark, root), ["station_id"])


def residual_vs_fitted_bins(spark: SparkSession, root: str) -> DataFrame:
    """Residual mean and spread in ten equal-width bins of fitted values."""
    return diagnostics.residual_bins(_train_residuals(spark, root), ["station_id"])


DESIGN_TESTS_SCHEMA = (
    "station_id long, n_rows long, n_columns int, condition_number double, rank int, "
    "lm double, lm_df int, lm_pvalue double, f_stat double, f_df1 int, f_df2 long, f_pvalue double"
)


def _design_tests(group: pd.DataFrame) -> pd.DataFrame:
    w, x, _ = station_matrices(group, ROLLUP)
    train = (w["split"] == "train").to_numpy()
    n = int(train.sum())
    if n == 0:
        return pd.DataFrame(columns=DESIGN_TESTS_SCHEMA_COLUMNS)
    xi = linear.with_intercept(x[train])
    y = w["cnt"].to_numpy(float)[train]
    eig = np.linalg.eigvalsh(xi.T @ xi)
    lmax, lmin = float(eig.max()), float(eig.min())
    cond = math.inf if lmin <= 1e-12 * lmax else math.sqrt(lmax / lmin)
    fit = linear.min_norm_lstsq(xi, y)
    e2 = (y - xi @ fit.beta) ** 2
    r = fit.rank
    row = {"station_id": _station(group), "n_rows": n, "n_columns": xi.shape[1], "condition_number": cond, "rank": r,
           "lm": None, "lm_df": xi.shape[1] - 1, "lm_pvalue": None, "f_stat": None, "f_df1": r - 1,
           "f_df2": n - r, "f_pvalue": None}
    if n > r:
        aux = linear.min_norm_lstsq(xi, e2)
        sst = float(((e2 - e2.mean()) ** 2).sum())
        sse = float(((e2 - xi @ aux.beta) ** 2).sum())
        r2 = 1.0 - sse / sst if sst > 0 else 0.0
        row["lm"] = n * r2
        row["lm_pvalue"] = stats.chi2_sf(n * r2, xi.shape[1] - 1) if xi.shape[1] > 1 else None
        if r > 1 and r2 < 1.0:
            f = (r2 / (r - 1)) / ((1.0 - r2) / (n - r))
            row["f_stat"] = f
            row["f_pvalue"] = stats.f_sf(f, r - 1, n - r)
    return pd.DataFrame([row], columns=DESIGN_TESTS_SCHEMA_COLUMNS)


DESIGN_TESTS_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in DESIGN_TESTS_SCHEMA.split(",")]


def _design_tests_frame(spark: SparkSession, root: str) -> DataFrame:
    return per_station(rollup_rows(spark, root), _design_tests, DESIGN_TESTS_SCHEMA)


def condition_number(spark: SparkSession, root: str) -> DataFrame:
    """Condition number of each station's unscaled training design (with intercept); infinite when singular."""
    return _design_tests_frame(spark, root).select("station_id", "n_rows", "n_columns", "condition_number")


def breusch_pagan(spark: SparkSession, root: str) -> DataFrame:
    """Studentised Breusch-Pagan test of the training-year least-squares residuals."""
    return (
        _design_tests_frame(spark, root)
        .filter(F.col("n_rows") > F.col("rank"))
        .select("station_id", "lm", "lm_df", "lm_pvalue", "f_stat", "f_df1", "f_df2", "f_pvalue")
    )


TUNING_SCHEMA = (
    "station_id long, family string, best_alpha double, cv_r2 double, test_r2 double, test_rmse double, test_mae double"
)


def names_of(schema: str) -> list[str]:
    """The column names of a schema written as ``name type, name type``."""
    return [column.split()[0] for column in schema.split(",")]


def score(model, x: np.ndarray) -> np.ndarray:
    """Predictions of a model from ``tuned_penalties``."""
    mu, sd, b, w = model
    return b + ((x - mu) / sd) @ w


def fold_ends(n: int) -> list[int]:
    """Where the training rows of each expanding-window fold end, and after them all rows."""
    return [n - fold * (n // (N_FOLDS + 1)) for fold in range(N_FOLDS, -1, -1)]


def fold_products(x: np.ndarray, y: np.ndarray) -> list[linear.Products]:
    """The products of the rows that the first fold trains on, and of those that each fold validates.

    A fold trains on everything before its validated rows, so its fit follows
    from the sum of the blocks before.
    """
    centre, ends = np.append(x.mean(axis=0), y.mean()), fold_ends(len(y))
    return [linear.Products.of(x[a:b], y[a:b], centre) for a, b in zip([0, *ends], ends)]


@dataclass(frozen=True)
class Tuned:
    """The penalty with the best mean fold R², and the model refitted with it on all training rows."""

    alpha: float
    cv_r2: float
    model: tuple


def tuned_penalties(group: pd.DataFrame) -> dict[str, Tuned]:
    """Ridge and lasso of one station tuned by five expanding-window folds over its training rows.

    Empty for stations with fewer than six training rows or without test rows.
    """
    w, x, _ = station_matrices(group, ROLLUP)
    tr = (w["split"] == "train").to_numpy()
    n = int(tr.sum())
    if n < 6 or tr.all():
        return {}
    xt, yt = x[tr], w["cnt"].to_numpy(float)[tr]
    ends, blocks = fold_ends(n), fold_products(xt, yt)

    def lasso(alpha: float, end: int, warm=None) -> tuple:
        mu, sd = linear.scaler(xt[:end])
        return mu, sd, *linear.lasso_standardized((xt[:end] - mu) / sd, yt[:end], alpha, w0=warm)

    scores = {family: np.zeros(len(TUNING_ALPHAS)) for family in ("ridge", "lasso")}
    for fitted, validated, end, after in zip(accumulate(blocks), blocks[1:], ends, ends[1:]):
        warm = None
        # Walk the penalties from the largest down, so each lasso fit starts from a sparser neighbour.
        for a in range(len(TUNING_ALPHAS) - 1, -1, -1):
            model = lasso(TUNING_ALPHAS[a], end, warm)
            warm = model[3]
            scores["lasso"][a] += linear.r2_score(yt[end:after], score(model, xt[end:after])) / N_FOLDS
            scores["ridge"][a] += validated.r2(fitted.ridge(TUNING_ALPHAS[a])) / N_FOLDS
    found = {}
    for family, values in scores.items():
        best = int(np.argmax(values))  # first maximum: the smaller alpha on a tie
        alpha = TUNING_ALPHAS[best]
        found[family] = Tuned(alpha, float(values[best]), lasso(alpha, n) if family == "lasso" else reduce(add, blocks).ridge(alpha))
    return found


def _penalty_tuning(group: pd.DataFrame) -> pd.DataFrame:
    w, x, _ = station_matrices(group, ROLLUP)
    te = (w["split"] == "test").to_numpy()
    y = w["cnt"].to_numpy(float)[te]
    out = []
    for family, tuned in tuned_penalties(group).items():
        pred = score(tuned.model, x[te])
        out.append((_station(group), family, tuned.alpha, tuned.cv_r2, linear.r2_score(y, pred),
                    float(np.sqrt(((y - pred) ** 2).mean())), float(np.abs(y - pred).mean())))
    return pd.DataFrame(out, columns=names_of(TUNING_SCHEMA))


def linear_penalty_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Ridge and lasso penalties tuned per station by expanding-window folds on the training year, scored on test."""
    return per_station(rollup_rows(spark, root), _penalty_tuning, TUNING_SCHEMA)


# ---------------------------------------------------------------- daily records model

COEF_SCHEMA = (
    "station_id long, term string, estimate double, std_error double, t_value double, p_value double, "
    "ci_low double, ci_high double"
)
FIT_SCHEMA = (
    "station_id long, n long, rank int, r2 double, adj_r2 double, f_stat double, f_pvalue double, "
    "log_likelihood double, aic double, bic double, df_model int, df_resid long"
)


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _ols_coefficients(group: pd.DataFrame) -> pd.DataFrame:
    w, x, names = station_matrices(group, RECORDS)
    cols = [c.strip().split(" ")[0] for c in COEF_SCHEMA.split(",")]
    if len(w) == 0:
        return pd.DataFrame(columns=cols)
    inf = linear.ols_inference(x, w["cnt"].to_numpy(float))
    terms = ["intercept", *names]
    return pd.DataFrame(
        {"station_id": _station(group), "term": terms, "estimate": inf["beta"], "std_error": inf["se"],
         "t_value": inf["t"], "p_value": inf["p"], "ci_low": inf["lo"], "ci_high": inf["hi"]},
        columns=cols,
    )


def _ols_fit_statistics(group: pd.DataFrame) -> pd.DataFrame:
    w, x, _ = station_matrices(group, RECORDS)
    cols = [c.strip().split(" ")[0] for c in FIT_SCHEMA.split(",")]
    if len(w) == 0:
        return pd.DataFrame(columns=cols)
    y = w["cnt"].to_numpy(float)
    inf = linear.ols_inference(x, y)
    row = linear.fit_statistics(y, inf["sse"], inf["rank"])
    row["station_id"] = _station(group)
    return pd.DataFrame([{k: _nan_to_none(row[k]) for k in cols}], columns=cols)


def ols_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares estimate, standard error, t, p and 95% interval of every term, per station."""
    return per_station(records_rows(spark, root), _ols_coefficients, COEF_SCHEMA)


def ols_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """R², adjusted R², F, log-likelihood, AIC and BIC of each station's full least-squares fit."""
    return per_station(records_rows(spark, root), _ols_fit_statistics, FIT_SCHEMA)


REGIME_SCHEMA = "station_id long, regime string, dteday date, cnt long, predicted double"


def _ols_regimes(group: pd.DataFrame) -> pd.DataFrame:
    w, x, _ = station_matrices(group, RECORDS)
    y = w["cnt"].to_numpy(float)
    tr = (w["split"] == "train").to_numpy()
    te = (w["split"] == "test").to_numpy()
    frames = []

    def emit(regime, fit_rows, score_rows):
        if fit_rows.any() and score_rows.any():
            beta, _, _ = linear.ols_fit(x[fit_rows], y[fit_rows])
            frames.append(pd.DataFrame({
                "station_id": _station(group), "regime": regime, "dteday": w["dteday"][score_rows].to_numpy(),
                "cnt": w["cnt"][score_rows].astype("int64").to_numpy(), "predicted": linear.predict(beta, x[score_rows]),
            }))

    every = np.ones(len(w), dtype=bool)
    emit("all_on_all", every, every)
    emit("train_on_train", tr, tr)
    emit("train_on_test", tr, te)
    if not frames:
        return pd.DataFrame(columns=["station_id", "regime", "dteday", "cnt", "predicted"])
    return pd.concat(frames, ignore_index=True)


def ols_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares predictions of the daily records: all_on_all, train_on_train and train_on_test."""
    return per_station(records_rows(spark, root), _ols_regimes, REGIME_SCHEMA)


def ols_overfit_report(spark: SparkSession, root: str) -> DataFrame:
    """Least squares scored on all rows, on training rows, and trained then scored on test."""
    scored = ols_regimes(spark, root)
    return evaluate.regression_metrics(scored, ["station_id", "regime"], "cnt", "predicted").select(
        "station_id", "regime", F.col("n").alias("n_scored"), "r2", "rmse", "mae"
    )


PENALISED_SCHEMA = "station_id long, term string, coefficient double"


def _penalised(family: str, alpha: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        w, x, names = station_matrices(group, RECORDS)
        tr = (w["split"] == "train").to_numpy()
        if not tr.any():
            return pd.DataFrame(columns=["station_id", "term", "coefficient"])
        xt, yt = x[tr], w["cnt"].to_numpy(float)[tr]
        mu, sd = linear.scaler(xt)
        z = (xt - mu) / sd
        if family == "ridge":
            b, coef = linear.ridge_standardized(z, yt, alpha)
        else:
            b, coef = linear.lasso_standardized(z, yt, alpha)
        coef = np.where(linear.nonconstant(xt), coef, 0.0)
        return pd.DataFrame({"station_id": _station(group), "term": ["intercept", *names],
                             "coefficient": np.concatenate([[b], coef])})

    return run


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Ridge (alpha 10) coefficients on the standardised scale, fitted on each station's training rows."""
    return per_station(records_rows(spark, root), _penalised("ridge", RIDGE_ALPHA), PENALISED_SCHEMA)


def lasso_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (alpha 10^1.5) coefficients on the standardised scale, fitted on each station's training rows."""
    return per_station(records_rows(spark, root), _penalised("lasso", LASSO_ALPHA), PENALISED_SCHEMA)


def _vif_covariances(spark: SparkSession, root: str) -> DataFrame:
    """One row for each station: the covariances of the numeric inputs over its training rows, pair by pair."""
    rows = ordering.chronological_split(repaired_humidity(spark, root), ["station_id"], "dteday")
    rows = rows.where("split = 'train'").dropna(subset=list(VIF_FEATURES))
    pairs = combinations_with_replacement(VIF_FEATURES, 2)
    found = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"))
    return found.where(F.col("n") >= len(VIF_FEATURES) + 2)


def _per_covariances(found: DataFrame, report, schema: str) -> DataFrame:
    """Rows of ``report(matrix)`` for each station's covariances."""
    def run(batches):
        for batch in batches:
            rows = []
            for station, values in zip(batch["station_id"], batch["covariances"]):
                matrix = np.zeros((len(VIF_FEATURES), len(VIF_FEATURES)))
                matrix[np.triu_indices(len(VIF_FEATURES))] = values
                rows += [(station, *row) for row in report(np.maximum(matrix, matrix.T) + np.minimum(matrix, matrix.T) - np.diag(np.diag(matrix)))]
            yield pd.DataFrame(rows, columns=names_of(schema))

    ship_package(found.sparkSession)
    return found.select("station_id", "covariances").mapInPandas(run, schema)


def _vif_pruning(covariances: np.ndarray) -> list[tuple]:
    """Round, features measured, highest inflation and dropped feature, until all are low enough."""
    keep, out = list(range(len(VIF_FEATURES))), []
    while True:
        found = linear.inflation(covariances[np.ix_(keep, keep)])
        top = float(found.max())
        if top <= VIF_THRESHOLD or len(keep) == 1:
            return [*out, (len(out) + 1, len(keep), top, None)]
        worst = int(np.flatnonzero(found == top)[-1])  # the later feature on a tie
        out.append((len(out) + 1, len(keep), top, VIF_FEATURES[keep.pop(worst)]))


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factor of each numeric daily input on each station's training rows."""
    return _per_covariances(_vif_covariances(spark, root), lambda found: zip(VIF_FEATURES, linear.inflation(found)),
                            "station_id long, feature string, vif double")


def vif_pruning_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Rounds of dropping the highest-VIF feature until every VIF is at most 10, all from one pass over the rows."""
    return _per_covariances(_vif_covariances(spark, root), _vif_pruning,
                            "station_id long, round int, n_features int, max_vif double, dropped_feature string")


# ---------------------------------------------------------------- refits and ranges of the ridge forecast

def _refits(group: pd.DataFrame) -> pd.DataFrame:
    """Each test row predicted by the model of the training year, and by one fitted on all rows before its month."""
    w, x, _ = station_matrices(group, ROLLUP)
    y, test = w["cnt"].to_numpy(float), (w["split"] == "test").to_numpy()
    parts = []
    if not test.all() and test.any():
        month = pd.to_datetime(w["dteday"]).dt.to_period("M").dt.start_time
        centre, known = np.append(x.mean(axis=0), y.mean()), linear.Products.of(x[~test], y[~test], np.append(x.mean(axis=0), y.mean()))
        once = known.ridge(RIDGE_ALPHA)
        for start in sorted(month[test].unique()):
            rows = test & (month == start).to_numpy()
            for schedule, model in (("once", once), ("monthly", known.ridge(RIDGE_ALPHA))):
                parts.append(pd.DataFrame({"month": start.date(), "schedule": schedule, "cnt": y[rows], "predicted": score(model, x[rows])}))
            known += linear.Products.of(x[rows], y[rows], centre)
    return pd.concat(parts) if parts else pd.DataFrame(columns=["month", "schedule", "cnt", "predicted"])


def monthly_refit_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the ridge forecast over the test year, fitted once or again before every month, by month and overall."""
    scored = per_station(rollup_rows(spark, root), _refits, "month date, schedule string, cnt double, predicted double")
    return scored.rollup("schedule", "month").agg(*evaluate.metric_columns("cnt", "predicted")).where("schedule is not null").select(
        "month", "schedule", F.col("n").alias("n_test"), "r2", "rmse", "mae")


INTERVAL_SCHEMA = "station_id long, half_width double"


def _past_errors(group: pd.DataFrame) -> pd.DataFrame:
    """The error that nine in ten validated training rows stay below, over all folds."""
    w, x, _ = station_matrices(group, ROLLUP)
    train = (w["split"] == "train").to_numpy()
    x, y = x[train], w["cnt"].to_numpy(float)[train]
    if len(y) <= N_FOLDS:
        return pd.DataFrame(columns=names_of(INTERVAL_SCHEMA))
    ends = fold_ends(len(y))
    errors = np.sort(np.concatenate([
        np.abs(y[a:b] - score(fitted.ridge(RIDGE_ALPHA), x[a:b])) for fitted, a, b in zip(accumulate(fold_products(x, y)), ends, ends[1:])]))
    rank = min(len(errors), -(-9 * (len(errors) + 1) // 10))
    return pd.DataFrame({"station_id": [_station(group)], "half_width": [errors[rank - 1]]})


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ridge forecast with a range that should hold nine days in ten, from errors within the training year."""
    widths = per_station(rollup_rows(spark, root), _past_errors, INTERVAL_SCHEMA)
    low, high = (F.greatest(F.col("cnt_predicted") + sign * F.col("half_width"), F.lit(0.0)) for sign in (-1, 1))
    return ridge_forecast(spark, root).join(widths, "station_id").select(
        "station_id", "dteday", "cnt_actual", "cnt_predicted", "half_width", low.alias("low"), high.alias("high"),
        F.col("cnt_actual").between(low, high).alias("inside"))
