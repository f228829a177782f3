import datetime as dt

import numpy as np
import pytest

from hourglass.operators import anomaly
from hourglass.plans import anomalies
from hourglass.plans.daily import ANOMALY_FEATURES
from hourglass.sources import read_daily_records

FEATURES = ["a", "b", "c"]


def _frame(spark, n=200, seed=0, station=1):
    rng = np.random.default_rng(seed)
    day0 = dt.date(2023, 1, 1)
    rows = []
    for i in range(n):
        rows.append((station, day0 + dt.timedelta(days=i), float(rng.normal()), float(rng.normal()), float(rng.normal())))
    # a planted outlier: feature b far outside the cloud
    rows[57] = (station, rows[57][1], 0.0, 25.0, 0.0)
    return spark.createDataFrame(rows, "station_id long, dteday date, a double, b double, c double")


def test_average_path_values():
    assert list(anomaly.average_path(np.array([0, 1, 2]))) == [0.0, 0.0, 1.0]
    k = 256.0
    expected = 2 * (np.log(k - 1) + 0.5772156649) - 2 * (k - 1) / k
    assert anomaly.average_path(np.array([k]))[0] == pytest.approx(expected)


def test_planted_outlier_is_flagged_with_its_cause(spark):
    df = _frame(spark)
    out = anomaly.isolation_forest_scores(df, ["station_id"], "dteday", FEATURES, n_trees=100).toPandas()
    row = out.sort_values("anomaly_score").iloc[0]
    assert row["dteday"] == dt.date(2023, 1, 1) + dt.timedelta(days=57)
    assert row["is_anomaly"]
    assert row["top_cause"] == "b"
    assert row["top_cause_delta"] > 0


def test_flag_count_follows_contamination(spark):
    df = _frame(spark, n=200)
    out = anomaly.isolation_forest_scores(df, ["station_id"], "dteday", FEATURES, n_trees=50).toPandas()
    raw = np.sort(out["raw_score"].to_numpy())
    offset = np.percentile(raw, 5)
    assert out["is_anomaly"].sum() == (raw < offset).sum() == 10


def test_scores_do_not_depend_on_partitioning(spark):
    df = _frame(spark).unionByName(_frame(spark, seed=3, station=2))
    a = anomaly.isolation_forest_scores(df, ["station_id"], "dteday", FEATURES, n_trees=30).toPandas()
    b = anomaly.isolation_forest_scores(df.repartition(7), ["station_id"], "dteday", FEATURES, n_trees=30).toPandas()
    a = a.sort_values(["station_id", "dteday"]).reset_index(drop=True)
    b = b.sort_values(["station_id", "dteday"]).reset_index(drop=True)
    assert np.allclose(a["raw_score"], b["raw_score"])
    assert (a["top_cause"] == b["top_cause"]).all()


def test_cause_tie_goes_to_the_first_feature(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(1.0, [3.0, 5.0, 5.0]), (1.0, [0.0, -1.0, -2.0]), (1.0, [2.0, 2.0, 2.0])],
        "raw double, v array<double>",
    )
    best = anomaly.top_cause(F.col("raw"), F.col("v"), ["x", "y", "z"])
    got = [(r["f"], r["d"]) for r in df.select(best["feature"].alias("f"), best["delta"].alias("d")).collect()]
    assert got == [("y", 4.0), ("x", -1.0), ("x", 1.0)]


def test_reports_agree_with_the_scored_days(spark, odd):
    """The overlay, the causes and the explained days all tell the same of one forest."""
    scored = anomalies.scored_days(spark, odd).toPandas().set_index(["station_id", "dteday"])
    records = read_daily_records(spark, odd).toPandas().set_index(["station_id", "dteday"])
    flagged = scored[scored.is_anomaly]

    overlay = anomalies.anomaly_overlay(spark, odd).toPandas()
    assert len(overlay) == len(scored) * len(ANOMALY_FEATURES)
    marked = overlay[overlay.is_top_cause]
    assert {(row.station_id, row.dteday): row.feature for row in marked.itertuples()} == flagged.top_cause.to_dict()
    for feature, rows in overlay.groupby("feature"):
        values = rows.set_index(["station_id", "dteday"]).value
        np.testing.assert_array_equal(values.to_numpy(float), records[feature].loc[values.index].to_numpy(float))

    causes = anomalies.anomaly_top_causes(spark, odd).toPandas()
    for key, rows in causes.groupby(["station_id", "dteday"]):
        rows = rows.sort_values("feature_order")
        gains = np.array(scored.variant_scores[key]) - scored.raw_score[key]
        assert rows.feature.tolist() == list(ANOMALY_FEATURES) and rows.delta.tolist() == pytest.approx(gains.tolist())
        assert rows.is_top_cause.tolist() == [feature == ANOMALY_FEATURES[int(gains.argmax())] for feature in ANOMALY_FEATURES]

    explained = anomalies.anomaly_detection_explained(spark, odd).toPandas()
    assert len(explained) == len(flagged)
    for _, rows in explained.groupby("station_id"):
        rows = rows.sort_values("anomaly_rank")
        assert rows.anomaly_rank.tolist() == list(range(1, len(rows) + 1)) and rows.anomaly_score.is_monotonic_increasing
    for row in explained.itertuples():
        key = row.station_id, row.dteday
        assert (row.top_cause, row.cnt) == (scored.top_cause[key], records.cnt[key]) and row.top_cause_delta == pytest.approx(scored.top_cause_delta[key])
