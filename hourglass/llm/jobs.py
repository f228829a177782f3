"""The corpus jobs: each takes a session and a folder of Parquet tables and covers every row and whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import cut_packing, exact, filter_audit, language, leaks, near, notices, packing, sharding, token_table, toxicity, warc
from hourglass.llm.tokens import read_vocabulary
from hourglass.session import run_folder


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024: one row for each piece of a document."""
    return packing.pack(packing.token_pieces(_documents(spark, sf_dir), read_vocabulary()))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, sf_dir)
    learned = language.learn_languages(docs.where(_fold(4) != 2))
    return language.identify(docs, learned).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    index = warc.write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), run_folder(spark, "archives"))
    return warc.read_archives(index).drop("url", "payload")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to eight shards of near-equal bytes."""
    return sharding.shard_by_size(_documents(spark, sf_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the license notices of every document and label it by them."""
    found = notices.find_notices(_documents(spark, sf_dir))
    base = F.filter("spans", lambda s: s.phrase.isin(*notices.BASE) & (s.errors == 0))
    sureness = F.transform("spans", lambda s: 1 - s.errors / F.length(s.phrase))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s.first_word)).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s.first_word)).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(sureness), F.lit(0.0)).alias("score"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark the documents that repeat another one but for white space."""
    return exact.mark_duplicates(_documents(spark, sf_dir))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tokens of all documents as a token table, read it back and list each document's place and checksum."""
    path = run_folder(spark, "tokens")
    token_table.write_token_table(_documents(spark, sf_dir), path, read_vocabulary())
    return token_table.token_checksums(token_table.read_token_table(spark, path))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that documents repeat, with their places: one row for each document and item."""
    return leaks.find_leaks(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near.near_duplicate_classes(_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, learned from labelled documents of two thirds of the table."""
    docs = _documents(spark, sf_dir)
    learned = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, learned).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def ordered_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents in their given order into sequences of up to 2048, cut where it costs least."""
    return cut_packing.pack_in_order(_documents(spark, sf_dir), read_vocabulary(name="word_bpe_49k.json"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every source and every order of five text filters, the documents that each step keeps, removes and loses."""
    return filter_audit.audit_filters(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
