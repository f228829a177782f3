"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of everything."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import settle
from hourglass.llm.words import text_bytes
from hourglass.session import ship_package

_BEGINNING = 64
_SPACES = b" \t\n\x0b\x0c\r"


def _without_spaces(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text without ASCII white space; null counts as empty."""
    raw, ends = text_bytes(texts)
    raw = raw.tobytes()
    return [raw[a:b].translate(None, _SPACES) for a, b in zip(ends.tolist(), ends[1:].tolist())]


def outline_texts(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, chars, and of the text without white space length, begun, text_sha256.

    ``begun`` is a hash of the first bytes.  The length is known only once a
    text has been read to its end, so the full hash is taken in the same pass;
    reading the texts again for it would cost more than it saves.
    """
    def outline(batches):
        for batch in batches:
            texts = _without_spaces(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64()),
                 pa.array([len(text) for text in texts], pa.int64()), pa.array([zlib.crc32(text[:_BEGINNING]) for text in texts], pa.int64()),
                 pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string())],
                ["doc_id", "chars", "length", "begun", "text_sha256"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        outline, "doc_id long, chars long, length long, begun long, text_sha256 string")


def possible_copies(outlines: DataFrame) -> DataFrame:
    """The rows of ``outlines`` that share first their length and then their beginning with another row.

    Both levels are counted over all rows, so they sort out as much in a large
    corpus as in a small one.
    """
    counts = outlines.groupBy("length", "begun").agg(F.count("*").alias("n"))
    shared = settle(counts.where("n > 1").select("length", "begun"), "shared_beginnings")
    return outlines.join(shared, ["length", "begun"], "left_semi")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after deleting ASCII white space; null
    texts count as empty.  The row with the most characters stays, on ties the
    one with the smallest doc_id.  Repeated rows belong to one group and share
    its keep_id, so all rows with that id are marked as kept.  A row without
    doc_id stays only where no equal text has one.  Other columns are ignored.
    """
    hashed = settle(outline_texts(docs), "text_outlines")
    groups = settle(possible_copies(hashed).groupBy("text_sha256")
                    .agg(F.min(F.struct(F.col("doc_id").isNull(), -F.col("chars"), "doc_id")).alias("best"), F.count("*").alias("group_size"))
                    .where("group_size > 1").select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size"), "duplicate_groups")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
