"""Rules that hold for any session: shared folders on a cluster, and hours counted without a time zone."""

import os
import subprocess
import sys
import types

import numpy as np
import pytest

from hourglass.operators import linear
from hourglass.plans import hourly
from hourglass.session import shared_root


def test_cluster_without_shared_folder_is_an_error():
    context = types.SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_jobs_write_tables_on_a_plain_spark_install(sf0001, tmp_path):
    # A process of its own, whose Spark has no settings file and so no shared folder.
    script = f"""
from hourglass.plans import hourly
from hourglass.session import local_session
spark = local_session(cores=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("days", hourly.hourly_to_daily_rollup(spark, {sf0001!r}).count())
"""
    plain = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", script], env=plain, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert int(done.stdout.split("days ")[1]) > 0


def test_missing_hours_do_not_depend_on_the_session_time_zone(spark, sf0001):
    expected = sorted(hourly.missing_hour_runs(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(hourly.missing_hour_runs(spark, sf0001).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_saturated_fit_has_no_likelihood():
    found = linear.fit_statistics(np.array([3.0, 5.0, 4.0]), 1e-25, 3)
    assert found["r2"] == 1 and found["log_likelihood"] is None and found["aic"] is None and found["bic"] is None


def test_a_single_feature_has_no_inflation():
    assert linear.inflation(np.zeros((1, 1))).tolist() == [1.0]
