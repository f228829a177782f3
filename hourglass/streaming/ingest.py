"""Exactly-once ingest of the raw hourly feed into a clean table with one current reading per station-hour.

The feed is read as a stream with a declared schema.  Each micro-batch turns
NaN into NULL, sends rows without a timestamp to a quarantine folder, reduces
the rest to the best row per (station, hour) and appends them to an upsert log.
The current table keeps, per key, the row received last (the greatest
message id on a tie), so neither the arrival order nor the batching changes
it, and a restart from the checkpoint replays a batch into its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.columns import nan_to_null
from hourglass.sources.tables import HOURLY_SCHEMA
from hourglass.streaming.upsert import read_latest, run_until_idle

KEYS = ("station_id", "ts")
PRIORITY = ("received_at", "message_id")
INT_COLUMNS = ("weather_code", "is_holiday", "is_weekend", "season")


def clean_readings(df: DataFrame) -> DataFrame:
    """NaN to NULL and the coded columns to integers (NULL stays NULL)."""
    return nan_to_null(df).withColumns({c: F.col(c).cast("int") for c in INT_COLUMNS})


def best_per_key(df: DataFrame) -> DataFrame:
    """One row per (station, hour): the latest received, the greatest message id on a tie."""
    # The priority has a column of its own, which Spark drops where the caller does not select it.
    order, rest = F.struct(*PRIORITY), F.struct(*[c for c in df.columns if c not in (*KEYS, *PRIORITY)])
    best = df.groupBy(*KEYS).agg(F.max(order).alias("order"), F.max_by(rest, order).alias("rest"))
    return best.select(*KEYS, "order.*", "rest.*").select(*df.columns)


def ingest_batch_writer(table_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("ts").isNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        best_per_key(clean_readings(batch.filter(F.col("ts").isNotNull()))).write.mode("overwrite").parquet(
            f"{table_path}/batch_id={batch_id}"
        )
        batch.unpersist()

    return write


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str, checkpoint_path: str,
                 pattern: str = "hourly_readings*.parquet", max_files_per_trigger: int | None = None,
                 available_now: bool = True, processing_time: str | None = None):
    reader = spark.readStream.schema(HOURLY_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir).writeStream.foreachBatch(ingest_batch_writer(table_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    cols = [f.name for f in HOURLY_SCHEMA.fields]
    return read_latest(spark, table_path, KEYS, PRIORITY).select(*cols)


def run_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str, checkpoint_path: str,
               **kwargs) -> DataFrame:
    run_until_idle(start_ingest(spark, source_dir, table_path, quarantine_path, checkpoint_path, **kwargs))
    return read_clean_table(spark, table_path)
