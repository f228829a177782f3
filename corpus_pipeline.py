"""A training corpus from raw documents: five stages, each written as Parquet and read again by the next.

Every stage takes (spark, docs, sf_dir) and works on all documents that its
predecessor kept.  The first four drop documents and keep all columns of the
rest; the last places the tokens of what remains in training sequences.
Rows without doc_id are dropped by the first stage.  Rows are told apart by
their doc_id and text together, so a text stays even where its doc_id is used
twice.  Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import exact, language, leaks, near, packing
from hourglass.llm.tables import settle
from hourglass.llm.tokens import read_vocabulary


def _row_id(docs: DataFrame) -> Column:
    """A number for each pair of doc_id and text, in the order of doc_id for ids below 2^39."""
    return F.shiftleft(docs["doc_id"].cast("long"), 24) + F.xxhash64(docs["text"]).bitwiseAND((1 << 24) - 1)


def _numbered(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under their row ids instead of their doc_id."""
    return docs.select(_row_id(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the row ids in ``dropped`` (row_id)."""
    return docs.join(dropped, _row_id(docs) == dropped["row_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and texts without a letter, the only ones whose language cannot be told.

    Text in a language that no label names is kept.
    """
    labelled = docs.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    languages = language.learn_languages(labelled)
    docs = docs.where("doc_id is not null")
    if languages.names == [language.UNDETERMINED]:
        # No language to tell apart, so only the letters count.
        return docs.where("text rlike '\\\\p{L}'")
    found = language.identify(_numbered(docs), languages)
    return _without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED).select(F.col("doc_id").alias("row_id")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    kept = exact.mark_duplicates(_numbered(docs)).where("kept").select(F.col("doc_id").alias("row_id"))
    return docs.join(kept, _row_id(docs) == kept["row_id"], "left_semi").dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the representative of each class of near-duplicate texts."""
    classes = near.near_duplicate_classes(_numbered(docs))
    return _without(docs, classes.where("not representative").select(F.col("doc_id").alias("row_id")))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    found = leaks.find_leaks(_numbered(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select(F.col("doc_id").alias("row_id")))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return packing.pack(packing.token_pieces(docs, read_vocabulary()))


STAGES = [
    ("known language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
