"""Shards of near-equal size by sampled splitters, in DataFrame operations only.

Records are ordered by a key that begins with a hash of their text, so equal
texts lie together.  A sample whose chance grows with the record's size gives
quantiles of that order, which cut it into many small ranges.  A range that
would overfill its shard is subdivided at the record where the shard is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.tables import settle

_SAMPLE_PER_RANGE = 32
_BLOCK = 32


def _range_of(key: Column, splitters: list[int]) -> Column:
    """The number of splitters at or below ``key``, found by way of every 32nd splitter."""
    heads = F.array(*map(F.lit, splitters[_BLOCK - 1::_BLOCK]), F.lit(2**63 - 1))
    blocks = F.array(*(F.array(*map(F.lit, splitters[n:n + _BLOCK])) for n in range(0, len(splitters), _BLOCK)), F.array().cast("array<bigint>"))
    below = F.size(F.filter(heads, lambda x: (x <= key) & (x < F.lit(2**63 - 1))))
    return below * _BLOCK + F.size(F.filter(F.get(blocks, below), lambda x: x <= key))


def shard_by_size(docs: DataFrame, shards: int = 8, ranges: int | None = None) -> DataFrame:
    """Deal every row of ``docs`` (doc_id, text) to a shard: doc_id, size, text_crc32, shard, slot.

    A record's size is its UTF-8 length plus 1; a null text has none.  Shards
    are near equal in bytes, to within the record at a border, and slots number
    a shard's records from 0.  ``ranges`` is the number of ranges to sort; by
    default it follows the session's shuffle partitions.  Other columns are
    ignored, repeated rows are dealt one by one, no rows give no rows.
    """
    spark = docs.sparkSession
    ranges = ranges or max(8 * shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    key = F.shiftleft(F.crc32(text) - F.lit(1 << 31), 32) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    rows = settle(docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              key.alias("key")), "shard_keys")
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    if not total.rows:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    # Half of a record's weight is its share of the bytes and half its share of the rows, which bounds both in a range.
    weight = F.col("size") / (2 * total.bytes) + F.lit(1 / (2 * total.rows))
    chance = F.pmod(F.xxhash64("key", F.lit("splitters")), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = sorted(row.key for row in rows.where(chance < weight * _SAMPLE_PER_RANGE * ranges).select("key").collect())
    splitters = sorted({sample[n * len(sample) // ranges] for n in range(1, ranges)}) if sample else []

    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    dealt = settle(ranged.join(F.broadcast(starts), "range").select(
        "doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / total.bytes), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(inside) - 1).alias("rank")), "shard_ranks")
    first = dealt.groupBy("shard").agg(F.min("rank").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
