"""The daily station rollup kept current while hourly readings stream in.

Spark's streaming aggregation keeps one aggregation buffer per station-day in
its state store, so a row arriving however late still updates its day; no
watermark drops anything.  In update mode each micro-batch emits the days it
changed, and ``foreachBatch`` upserts them into the daily table (an upsert
log keyed by batch id).  The checkpoint holds the source offsets and the
state, so a restart neither loses nor repeats rows, and the batch sizes do
not change the result.  On a large cluster the RocksDB state store keeps the
state off the JVM heap (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourglass.functions.columns import nan_to_null
from hourglass.operators import rollup
from hourglass.sources.tables import HOURLY_SCHEMA
from hourglass.streaming.upsert import batch_writer, read_latest, run_until_idle

KEYS = ("station_id", "dteday")


def hourly_stream(spark: SparkSession, source_dir: str, pattern: str = "hourly_readings*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(HOURLY_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(reader.parquet(source_dir))


def start_daily_rollup_stream(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
    pattern: str = "hourly_readings*.parquet", max_files_per_trigger: int | None = None,
    available_now: bool = True, processing_time: str | None = None,
    write_batch: Callable[[DataFrame, int], None] | None = None,
):
    """Start the stream; returns the running query.  The daily table is ``read_daily_table(table_path)``.

    ``write_batch`` replaces the writer of a batch's changed days, for jobs that do more with them.
    """
    daily = rollup.add_day_calendar(rollup.daily_partials(hourly_stream(spark, source_dir, pattern, max_files_per_trigger)))
    cols = [c for c in rollup.DAILY_COLUMNS if c not in ("instant", "dteday")]
    writer = (
        daily.select("station_id", "dteday", *cols)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch or batch_writer(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current daily table: the latest version of every station-day."""
    return read_latest(spark, table_path, KEYS)


def run_daily_rollup_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                            **kwargs) -> DataFrame:
    """Process everything available, then return the current daily table."""
    run_until_idle(start_daily_rollup_stream(spark, source_dir, table_path, checkpoint_path, **kwargs))
    return read_daily_table(spark, table_path)
