"""Tokenized corpora as Parquet list columns that can be read selectively.

Documents lie in id order.  Ids are dictionary-encoded lists; document ids and
positions are delta-encoded.  Small row groups and pages with a page index let
a reader fetch the tokens of a few documents, or the sizes of all of them,
without touching the rest of a file.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.tokens import encoder
from hourglass.session import ship_package

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#offset": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.row.count.limit": "200",
}


def write_token_table(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each closed by ``end_id``, in doc_id order.

    Columns: doc_id; part, the range of document ids that a task wrote; offset,
    the tokens before the document in its part; n_tokens; ids.  Null and empty
    texts hold the end id alone.  Repeated rows are written as often as they
    come, rows without doc_id first.  Other columns of ``docs`` are ignored.
    """
    def encode(batches):
        tokens, part, offset = encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text")
            for first in range(0, len(batch), 500):
                ids = [found + end for found in tokens.encode(texts[first:first + 500])]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:first + 500], pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(offset + ends - sizes), pa.array(sizes), lists],
                    ["doc_id", "part", "offset", "n_tokens", "ids"])
                offset += int(ends[-1])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(encode, "doc_id long, part int, offset long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with ``start``, the tokens of all documents before each one.

    Positions come from the small columns alone: the table of parts has one row
    for each task that wrote, so it is small enough to join by broadcast.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("first", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and CRC-32, taken over unsigned little-endian 32-bit values."""
    def sums(batches):
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(tokens.sparkSession)
    return tokens.select("doc_id", "start", "ids").mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
