import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourglass.operators import linear, ordering
from hourglass.operators.features import DesignSpec
from hourglass.operators.pooled_regression import regress
from hourglass.plans import sales

ROLES = DesignSpec(continuous=("a", "b"), nominal=("kind", "size"), label="y", date="at", keys=())


def _by_hand(rows: pd.DataFrame, roles: DesignSpec) -> dict[str, tuple]:
    """Scores of both models from the whole input matrix, fitted row by row with the solvers for small series."""
    rows = rows[[roles.date, *roles.continuous, *roles.nominal, roles.label]].dropna().sort_values(roles.date)
    cutoff = rows[roles.date].iloc[len(rows) - int(len(rows) * 0.2) - 1]
    train = (rows[roles.date] <= cutoff).to_numpy()
    columns = [rows[c].to_numpy(float) for c in roles.continuous]
    columns += [(rows[c] == level).to_numpy(float) for c in roles.nominal for level in sorted(set(rows[c]))[1:]]
    x, y = np.column_stack(columns), rows[roles.label].to_numpy(float)
    beta, _, _ = linear.ols_fit(x[train], y[train])
    mu, sd = linear.scaler(x[train])
    b, w = linear.ridge_standardized((x[train] - mu) / sd, y[train], 10.0)
    found = {}
    for model, predicted in {"ols": linear.predict(beta, x), "ridge": b + (x - mu) / sd @ w}.items():
        error = (y - predicted)[~train]
        found[model] = (train.sum(), (~train).sum(), x.shape[1], linear.r2_score(y[~train], predicted[~train]),
                        np.sqrt(np.mean(error**2)), np.abs(error).mean())
    return found


def _assert_scores(metrics, wanted):
    found = {row.model: tuple(row)[1:] for row in metrics.collect()}
    assert found.keys() == wanted.keys()
    for model, scores in found.items():
        assert scores == pytest.approx(wanted[model], rel=1e-6), model


def _lines(n=600):
    """Made-up rows: ``size`` follows from ``kind`` until late in the table, so least squares has many equal fits."""
    rng = np.random.default_rng(5)
    kind = rng.integers(0, 4, n)
    late = np.arange(n) > 0.9 * n
    rows = pd.DataFrame({
        "at": [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=int(m)) for m in np.sort(rng.integers(0, 9000, n))],
        "a": rng.normal(50, 9, n), "b": rng.normal(0.05, 0.01, n), "kind": np.array(list("bZaé"))[kind],
        "size": np.where(late, rng.integers(0, 5, n), kind // 2),
    })
    rows["y"] = 3 * rows["a"] + 900 * rows["b"] + 7 * kind + rng.normal(0, 2, n)
    return rows


def test_scores_match_a_fit_to_the_whole_matrix(spark):
    rows = _lines()
    rows.loc[[3, 77], "a"] = np.nan
    rows.loc[[9], "kind"] = None
    rows = pd.concat([rows, rows.iloc[100:103]])
    report = regress(spark.createDataFrame(rows), ROLES)
    _assert_scores(report.metrics, _by_hand(rows, ROLES))
    assert report.repeated_rows == 3
    missing = {row.column_name: row.n_missing for row in report.missing_cells.collect()}
    assert missing == {"at": 0, "a": 2, "b": 0, "kind": 1, "size": 0, "y": 0}
    assert report.inflation["a"] < 1.1 and report.inflation["size_1"] == np.inf


def test_tables_without_test_rows_have_no_scores(spark):
    table = spark.createDataFrame(_lines(40))
    assert regress(table.limit(4), ROLES).metrics.isEmpty()
    assert regress(table.where("a < 0"), ROLES).metrics.isEmpty()
    assert regress(table.withColumn("at", F.lit("2024-01-01").cast("timestamp")), ROLES).metrics.isEmpty()


def test_categories_with_too_many_levels_are_an_error(spark):
    with pytest.raises(ValueError, match="combinations"):
        regress(spark.createDataFrame(_lines(40)), ROLES, max_combinations=3)


def test_time_at_finds_every_position(spark):
    times = [dt.datetime(2024, 1, 1 + i // 4, 0, 0, i % 2, i % 3) for i in range(12)]
    table = spark.createDataFrame([(t,) for t in reversed(times)], "t timestamp_ntz")
    found = [table.select(ordering.time_at(table, "t", k + 1)).first()[0] for k in (0, 2, 5, 11)]
    assert found == [sorted(times)[k] for k in (0, 2, 5, 11)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_prices(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    lines = pd.read_parquet(f"{root}/lineitem.parquet")
    lines["ship_month"] = lines["l_shipdate"].dt.month
    lines["ship_weekday"] = (lines["l_shipdate"].dt.dayofweek + 1) % 7
    _assert_scores(sales.sales_price_regression(spark, root), _by_hand(lines, sales.SALES_LINES))
