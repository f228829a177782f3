"""Streaming jobs over the hourly feed folder, each run in a fresh folder under the shared root.

The streams append changes; each job then writes ``table``, which holds the
current version of every row and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.session import run_folder
from hourglass.sources.tables import stream_path
from hourglass.streaming import ingest, rollup_stream
from hourglass.streaming.upsert import compact


def daily_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the hourly feed into the daily station rollup and return the table once all rows are in."""
    base = run_folder(spark, "daily_rollup_stream")
    rollup_stream.run_daily_rollup_stream(
        spark, stream_path(root, "hourly_readings"), f"{base}/changes", f"{base}/checkpoint", pattern="*"
    )
    return compact(spark, f"{base}/changes", f"{base}/table", rollup_stream.KEYS)


def hourly_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the hourly feed exactly once into a clean table of current readings per station-hour."""
    base = run_folder(spark, "hourly_ingest")
    current = ingest.run_ingest(
        spark, stream_path(root, "hourly_readings"), f"{base}/changes", f"{base}/quarantine", f"{base}/checkpoint", pattern="*"
    )
    return compact(spark, f"{base}/changes", f"{base}/table", ingest.KEYS, ingest.PRIORITY).select(*current.columns)
