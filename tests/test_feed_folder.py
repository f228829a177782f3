"""The streaming jobs over a feed table that is a folder of files, as large tables are."""

import pytest
from pyspark.sql import functions as F

from hourglass.plans import alerts, hourly, streams
from hourglass.sources.tables import HOURLY_SCHEMA
from tests.compare import assert_same


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    """Made-up readings of two stations, each hour of 40 days in either year, with one day of very high demand."""
    root = str(tmp_path_factory.mktemp("feed"))
    hours = spark.range(2 * 2 * 40 * 24).select(
        (F.col("id") % 2 + 1).alias("station_id"), (F.expr("id div 2") % 960).cast("int").alias("hour"), F.expr("id div 1920").alias("year"))
    start = F.when(F.col("year") == 0, F.lit("2023-03-01")).otherwise(F.lit("2024-03-01")).cast("timestamp_ntz")
    ts = start + F.make_dt_interval(hours=F.col("hour"))
    busy = (F.col("year") == 1) & (F.expr("hour div 24") == 20)
    cnt = F.when(busy, 500).otherwise(10 + F.pmod(F.hash("station_id", "hour", "year"), F.lit(7)))
    values = {
        "city_id": F.lit(1), "ts": ts, "message_id": F.md5(F.concat_ws("-", "station_id", "year", "hour")), "cnt": cnt,
        "hum": 50 + F.col("hour") % 9, "weather_code": F.lit(1), "is_holiday": F.lit(0), "is_weekend": F.lit(0), "season": F.lit(0),
        "received_at": ts, "t1": F.col("hour") % 11, "t2": F.col("hour") % 13, "wind_speed": F.col("hour") % 5,
    }
    rows = hours.withColumns(values).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOURLY_SCHEMA.fields])
    rows.repartition(3).write.parquet(f"{root}/hourly_readings.parquet")
    return root


def test_rollup_stream_reads_a_folder(spark, feed):
    found = streams.daily_rollup_stream(spark, feed)
    assert found.count() == 160
    assert_same(found, hourly.daily_rollup(spark, feed).select(*found.columns).toPandas(), keys=["station_id", "dteday"])


def test_alert_stream_reads_a_folder(spark, feed):
    found = alerts.demand_alert_stream(spark, feed)
    assert found.where("cnt_actual = 12000 and dteday = '2024-03-21'").count() == 2
    assert_same(found, alerts.alerts_of(hourly.daily_rollup(spark, feed)).toPandas(), keys=["station_id", "dteday"])


def test_ingest_reads_a_folder(spark, feed):
    found = streams.hourly_feed_ingest(spark, feed)
    assert found.count() == 3840
    assert found.select("message_id").exceptAll(spark.read.parquet(f"{feed}/hourly_readings.parquet").select("message_id")).count() == 0
