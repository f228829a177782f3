"""A keyed upsert log for Structured Streaming sinks, merged on read.

Each micro-batch writes its changed rows, a key at most once, under
``<table>/batch_id=<n>``.  A replayed batch after a restart has the same id
and rewrites only its own folder, so together with the query checkpoint every
input row is counted once.  Readers keep, per key, the row with the highest
priority (by default the latest batch).  ``compact`` folds the log into a
plain table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def batch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's rows to the upsert log, idempotent per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COL}={batch_id}")

    return write


def read_latest(
    spark: SparkSession, table_path: str, keys: Sequence[str], priority: Sequence[str | Column] | None = None
) -> DataFrame:
    """The current table: per key the row with the greatest priority (default: the latest batch)."""
    log = spark.read.parquet(table_path)
    cols = [c for c in log.columns if c != BATCH_COL]
    if len({file.split("/")[-2] for file in log.inputFiles()}) == 1:
        return log.select(*cols)  # One batch has nothing to merge.
    prio = [F.col(p) if isinstance(p, str) else p for p in (priority or [BATCH_COL])]
    order = F.struct(*[p.alias(f"__p{i}") for i, p in enumerate(prio)], F.col(BATCH_COL).alias("__b"))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row"))
    return latest.select("__row.*")


def compact(spark: SparkSession, table_path: str, out_path: str, keys: Sequence[str],
            priority: Sequence[str | Column] | None = None) -> DataFrame:
    """Write the merged current table to ``out_path`` and return it."""
    read_latest(spark, table_path, keys, priority).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_until_idle(query: StreamingQuery, poll_seconds: float = 0.5) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if it failed."""
    while query.isActive:
        time.sleep(poll_seconds)
    err = query.exception()
    if err is not None:
        raise err
