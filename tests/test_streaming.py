import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hourglass.operators import rollup
from hourglass.sources import read_hourly
from hourglass.sources.tables import HOURLY_SCHEMA
from hourglass.streaming import ingest, rollup_stream
from hourglass.streaming.upsert import batch_writer, read_latest

from tests.compare import assert_same


def _split_feed(spark, root, n_files, desc=False):
    """Write the feed as n files in arrival order (or reversed), returning the folder and the file names."""
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    raw = spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/hourly_readings.parquet")
    order = F.desc("received_at") if desc else F.asc("received_at")
    pdf = raw.orderBy(order, "message_id").toPandas()
    size = (len(pdf) + n_files - 1) // n_files
    names = []
    for i in range(n_files):
        name = f"hourly_readings_{i:03d}.parquet"
        chunk = spark.createDataFrame(pdf.iloc[i * size:(i + 1) * size], HOURLY_SCHEMA) if len(pdf.iloc[i * size:(i + 1) * size]) else None
        if chunk is not None:
            chunk.coalesce(1).write.parquet(os.path.join(folder, "staged", name))
            names.append(name)
    return folder, names


def _publish(folder, names):
    src = os.path.join(folder, "staged")
    dst = os.path.join(folder, "feed")
    os.makedirs(dst, exist_ok=True)
    for name in names:
        part = [p for p in os.listdir(os.path.join(src, name)) if p.endswith(".parquet")][0]
        os.link(os.path.join(src, name, part), os.path.join(dst, name))
    return dst


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_matches_batch_rollup_across_restart(spark, folder_name, sf001, odd):
    root = sf001 if folder_name == "sf0.01" else odd
    folder, names = _split_feed(spark, root, 6)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    table, ck = f"{out}/table", f"{out}/checkpoint"
    feed = _publish(folder, names[:3])
    rollup_stream.run_daily_rollup_stream(spark, feed, table, ck, max_files_per_trigger=1)
    _publish(folder, names[3:])
    got = rollup_stream.run_daily_rollup_stream(spark, feed, table, ck, max_files_per_trigger=2)
    expected = rollup.rollup_daily(read_hourly(spark, root), with_instant=False)
    assert_same(got.select(*expected.columns), expected.toPandas(), keys=["station_id", "dteday"])


def test_ingest_is_order_and_batch_independent(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    results = []
    for k, (n, desc) in enumerate([(5, False), (3, True)]):
        folder, names = _split_feed(spark, sf001, n, desc)
        feed = _publish(folder, names)
        base = f"{out}/{k}"
        results.append(
            ingest.run_ingest(spark, feed, f"{base}/t", f"{base}/q", f"{base}/c", max_files_per_trigger=1)
        )
    a, b = results
    assert_same(a, b.toPandas(), keys=["station_id", "ts"])
    raw = spark.read.schema(HOURLY_SCHEMA).parquet(f"{sf001}/hourly_readings.parquet")
    keys = raw.filter(F.col("ts").isNotNull()).select("station_id", "ts").distinct().count()
    assert a.count() == keys
    quarantined = spark.read.parquet(f"{out}/0/q").count()
    assert quarantined == raw.filter(F.col("ts").isNull()).count()


def test_ingest_goes_on_where_it_was_stopped(spark, sf0001, tmp_path):
    """Stopped after half of the files and once more in the middle of the rest, the ingest neither loses nor repeats a row."""
    folder, names = _split_feed(spark, sf0001, 4)
    paths = [f"{tmp_path}/{name}" for name in ("table", "quarantine", "checkpoint")]
    ingest.run_ingest(spark, _publish(folder, names[:2]), *paths)
    query = ingest.start_ingest(spark, _publish(folder, names[2:]), *paths, max_files_per_trigger=1, available_now=False, processing_time="0 seconds")
    query.stop()
    found = ingest.run_ingest(spark, os.path.join(folder, "feed"), *paths)
    raw = read_hourly(spark, sf0001)
    wanted = ingest.best_per_key(ingest.clean_readings(raw.where("ts is not null"))).select(*found.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert spark.read.parquet(paths[1]).count() == raw.where("ts is null").count()


def test_current_reading_among_null_keys_and_priorities(spark):
    """Made-up readings: null is a station of its own, and loses to any time received and any message id."""
    rows = [(1, 0, "a", 5), (1, 2, None, 6), (1, 2, "b", None), (None, None, "z", 1), (None, 1, "a", 2), (2, None, None, 3), (2, None, "a", 4)]
    feed = spark.createDataFrame(rows, "station_id long, received_at long, message_id string, cnt long").withColumn("ts", F.lit("05:00"))
    found = ingest.best_per_key(feed)
    assert found.columns == feed.columns
    assert {tuple(row) for row in found.collect()} == {(1, 2, "b", None, "05:00"), (None, 1, "a", 2, "05:00"), (2, None, "a", 4, "05:00")}


def test_only_a_log_of_several_batches_is_merged(spark, tmp_path):
    """Null keys and values stay; a later batch replaces the keys that it brings."""
    write, schema = batch_writer(f"{tmp_path}/log"), "station_id long, note string"
    write(spark.createDataFrame([(1, "a"), (2, None), (None, "c")], schema), 0)
    first = read_latest(spark, f"{tmp_path}/log", ["station_id"])
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in first.collect()} == {(1, "a"), (2, None), (None, "c")}
    write(spark.createDataFrame([(2, "b"), (None, None)], schema), 1)
    assert {tuple(row) for row in read_latest(spark, f"{tmp_path}/log", ["station_id"]).collect()} == {(1, "a"), (2, "b"), (None, None)}
