"""Corpus operators against brute force, round trips and held-out texts, on small rows with nulls, ties, repeats and clashing columns."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hourglass.llm import exact, language, leaks, near, notices, packing, sharding, token_table, toxicity, warc
from hourglass.llm.tokens import Encoder, read_vocabulary
from hourglass.session import run_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, slot int, rank int, n int"


def words(seed: int, n: int, letters: str = "abcdefg") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n)]


def plain(seed: int, n: int, letters: str = "abcdefg") -> str:
    return " ".join(words(seed, n, letters))


@pytest.fixture(scope="module")
def texts() -> list:
    base = words(1, 120)
    edited = [*base[:60], "changed", *base[61:]]
    return [" ".join(base), " ".join(edited), " ".join(base), "  ".join(base) + "\n", None, "", "...", plain(2, 5000), plain(3, 3), "a", plain(4, 90), None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, None, 1, 2, 3) for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_cache_gives_the_ids_of_the_whole_text():
    encoder, draw = Encoder(read_vocabulary()), random.Random(5)
    whole = Tokenizer.from_str(read_vocabulary())
    texts = ["".join(draw.choices("abé1日ñ .,'\n\t%!s \u3000\xa0\x85\x0b\x1c" if n % 2 else "abé日 ,\n", k=draw.randint(0, 20))) for n in range(20_000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_packing_is_gapless_and_near_the_lower_bound(docs, empty):
    placed = packing.pack(packing.token_pieces(docs, read_vocabulary(), 64), 64).toPandas()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert placed.sequence_id.nunique() <= np.ceil(placed.length.sum() / 64) + 1
    assert packing.pack(packing.token_pieces(empty, read_vocabulary())).count() == 0


def test_runs_are_matched_like_best_fit_decreasing():
    draw = random.Random(3)
    for _ in range(50):
        sizes = [draw.randint(1, 50) for _ in range(draw.randint(1, 200))]
        gaps: list[int] = []
        for size in sorted(sizes, reverse=True):
            fit = min((gap for gap in gaps if gap >= size), default=None)
            if fit is not None:
                gaps.remove(fit)
            gaps.append((fit or 50) - size)
        matches = packing.match_runs(Counter(sizes), 50)
        ends = [*matches[1:, 0], len(sizes)]
        used = {sequence + n // each for (first, sequence, each, _), end in zip(matches, ends) for n in range(end - first)}
        assert len(used) == len(gaps)


def test_exact_duplicates_match_brute_force(docs, empty, texts):
    found = exact.mark_duplicates(docs.where("doc_id is not null")).toPandas()
    stripped = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    for row in found.itertuples():
        alike = [n for n, text in enumerate(stripped) if text == stripped[row.doc_id]]
        assert row.keep_id == min(alike, key=lambda n: (-len(texts[n] or ""), n))
        assert row.text_sha256 == hashlib.sha256(stripped[row.doc_id].encode()).hexdigest()
    assert exact.mark_duplicates(empty).count() == 0
    nameless = exact.mark_duplicates(docs.sparkSession.createDataFrame([(None, "a  b"), (5, "ab")], "doc_id long, text string"))
    assert {row.doc_id: row.kept for row in nameless.collect()} == {None: False, 5: True}


def test_only_texts_of_equal_length_and_beginning_are_compared_in_full(spark):
    begun = "x" * 64
    texts = ["one", "two", "o ne", begun + "ab", begun + "cd", begun + "abc", "four"]
    outlines = exact.outline_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id for row in exact.possible_copies(outlines).collect()} == {0, 2, 3, 4}


def test_near_duplicates_share_a_class(docs, empty):
    classes = {row.doc_id: row.class_id for row in near.near_duplicate_classes(docs).collect()}
    assert {classes[n] for n in range(4)} == {0}
    assert all(classes[n] == n for n in range(4, 12)) and classes[None] is None
    assert near.near_duplicate_classes(empty).count() == 0


def test_similar_pairs_are_found_among_many_texts_with_the_same_boilerplate(spark):
    # Invented pages: a long shared part, and an own part that only the two pages of a pair have in common.
    shared, rows = words(900, 450), []
    for n in range(200):
        own = words(1000 + n, 12)
        rows += [(2 * n, " ".join(shared + own + words(5000 + n, 5))), (2 * n + 1, " ".join(shared + own + words(7000 + n, 5)))]
    pages = spark.createDataFrame(rows, "doc_id long, text string")
    rarity = near.word_rarity(pages)
    shingles, weights = near.weighted_shingles(pa.array([text for _, text in rows]), rarity)
    sides = [(shingles.hashes[a:b], weights[a:b]) for a, b in zip(shingles.ends, shingles.ends[1:])]
    pairs = {(a, b) for a in range(400) for b in range(a + 1, 400) if near.similarity(sides[a], sides[b]) >= 0.8}
    assert pairs == {(2 * n, 2 * n + 1) for n in range(200)}
    alone = pages.withColumn("class_id", F.col("doc_id"))
    found = {(row.a, row.b) for row in near.crowded_pairs(alone, rarity, 0.8).collect()}
    assert pairs <= found and len(found) < 2 * len(pairs)
    assert all(row.class_id == row.doc_id // 2 * 2 for row in near.near_duplicate_classes(pages).collect())


def test_leaks_are_found_with_an_edit_and_clean_texts_left_alone(spark, docs, empty):
    item, host = words(50, 40), words(51, 200)
    changed = [*item[:20], "other", *item[21:]]
    rows = [(1, " ".join(host[:90] + item + host[90:])), (2, " ".join(changed + host)), (3, " ".join(host)), (4, None)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {row.doc_id: (row.item_id, row.first_word, row.edits) for row in leaks.find_leaks(corpus, benchmark).collect()}
    assert found == {1: (7, 90, 0), 2: (7, 0, 1)}
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0 and leaks.find_leaks(empty, benchmark).count() == 0


def test_edited_copies_of_items_of_any_length_are_found(spark):
    draw, items, rows = random.Random(5), [], []
    for size in (30, 60, 128, 250, 500):
        for n in range(60):
            # Invented passages with a tenth of the words replaced.
            item = words(size * 1000 + n, size, "abcdefghijklmnop")
            copy = list(item)
            for place in draw.sample(range(size), size // 10):
                copy[place] = f"other{place}"
            items.append((len(items), " ".join(item)))
            rows.append((len(rows), " ".join(words(n, 50) + copy + words(n + 99, 50))))
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    hits = Counter(row.doc_id // 60 for row in found.collect() if row.doc_id == row.item_id)
    assert all(hits[size] >= 0.95 * 60 for size in range(5)), hits


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"xx": "abcdefg", "yy": "defghijk"}
    rows = [(n, plain(n, 60, letters[lang]), lang) for n, lang in enumerate(["xx", "yy"] * 30)]
    corpus = spark.createDataFrame([*rows, (98, None, "xx"), (99, "123 !", None)], "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language.identify(corpus, language.learn_languages(corpus.where("doc_id < 30"))).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang in rows[30:])
    assert found[98].lang_pred == found[99].lang_pred == "und" and found[98].score == 0
    untaught = language.learn_languages(corpus.where("lang is null"))
    assert {(row.lang_pred, row.score) for row in language.identify(corpus, untaught).collect()} == {("und", 0.0)}


def test_toxic_texts_score_high_on_held_out_texts(spark, empty):
    # Invented insults stand for slang that no lexicon lists.
    rows = [(n, plain(n, 80) + (" zzorkan zzorkel" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.learn_toxicity(corpus, corpus.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(corpus, learned).collect()}
    assert all((scores[n] >= 0.7) == bool(toxic) for n, _, toxic in rows[300:])
    blank = toxicity.learn_toxicity(empty, corpus.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(spark.createDataFrame([(1, None)], "doc_id long, text string"), blank).first().score == 0.5


def test_archives_round_trip(spark):
    pages = [(n, f"http://x/{n}", f"<p>{plain(n % 30, 50)}</p>") for n in range(60)] + [(60, None, None), (61, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row for row in warc.read_archives(warc.write_archives(frame, run_folder(spark, "test"))).collect()}
    for page, _, html in pages:
        first = min(n for n, _, other in pages if (other or "") == (html or ""))
        row, payload = found[page], (html or "").encode()
        assert row.payload_bytes == len(payload) and row.payload_digest == warc.payload_digest(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert bytes(row.payload) == (payload if first == page else b"")
    assert warc.read_archives(warc.write_archives(frame.limit(0), run_folder(spark, "test"))).count() == 0


def test_archives_keep_pages_that_share_an_id_or_have_none(spark):
    pages = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, None)]
    frame = spark.createDataFrame([(page, None, html, 0) for page, html in pages], "page_id long, url string, html string, digest int")
    found = warc.read_archives(warc.write_archives(frame, run_folder(spark, "test"))).collect()
    assert Counter((row.page_id, bytes(row.payload), row.refers_to) for row in found) == Counter(
        [(1, b"a", None), (1, b"a", None), (2, b"", 1), (2, b"b", None), (None, b"a", None), (None, b"", None)])


def test_shards_are_near_equal_with_gapless_slots(spark, empty):
    rows = [(n, "same" * 50 if n % 3 else plain(n, n % 40)) for n in range(3000)]
    found = sharding.shard_by_size(spark.createDataFrame([*rows, (3000, None)], "doc_id long, text string"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3001 and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert sharding.shard_by_size(empty).count() == 0


def test_notices_count_exact_places_and_forgive_small_errors(spark):
    rows = [(1, "All rights reserved. CC-BY cc by! all rights  reserved"), (2, "x all rigths reserved"), (3, None), (4, "accc bye")]
    found = {row.doc_id: row for row in notices.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    exactly = [(span.label, span.first_word) for span in found[1].spans if span.errors == 0]
    assert sorted(exactly) == [("cc-by", 3), ("cc-by", 5), ("reserved", 0), ("reserved", 7)]
    assert found[1].n_words == 10 and found[3].n_words == 0 and not found[3].spans and not found[4].spans
    fuzzy = notices.Scanner(notices.BASE).scan("the general publik license")[1]
    assert [(span.notice.label, span.first, span.errors) for span in fuzzy] == [("gpl", 1, 1)]


def test_token_table_round_trip(spark, docs, empty, texts):
    path = run_folder(spark, "test")
    token_table.write_token_table(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, read_vocabulary())
    found = token_table.token_checksums(token_table.read_token_table(spark, path)).toPandas().sort_values("doc_id")
    whole = Tokenizer.from_str(read_vocabulary())
    ids = [np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for text in texts]
    assert list(found.ids_crc32) == [zlib.crc32(x) for x in ids]
    assert list(found.start) == [0, *np.cumsum([len(x) for x in ids])[:-1]]


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.known_language(spark, docs, folder)
    assert clean.columns == docs.columns
    assert clean.count() == docs.where("doc_id is not null and text rlike '\\\\p{L}'").count()


def test_pipeline_keeps_texts_where_no_language_is_labelled(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2, 3, 7, 8, 9, 10]


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, folder).count() == 0
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.training_sequences(spark, empty, folder).count() == 0
    # Of the first text, its copies and its edited version, one stays.
    kept = docs.withColumn("lang", F.lit("xx"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
    assert sorted(row.doc_id for row in kept.select("doc_id").collect()) == [1, 7, 8, 9, 10]


def test_pipeline_keeps_every_distinct_text_of_a_repeated_id(spark, odd):
    # Invented rows: one id for an exact copy, for an edited copy and for two texts of their own.
    base = words(40, 60)
    near_copy = " ".join([*base[:-1], "other"])
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, near_copy), (2, plain(41, 60)), (2, "..."), (2, plain(42, 60)), (2, plain(42, 60))]
    kept = spark.createDataFrame([(*row, "xx") for row in rows], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd)
    assert sorted(row.text for row in kept.collect()) == sorted([" ".join(base), plain(41, 60), plain(42, 60)])


def test_an_id_repeated_many_times_adds_one_row_to_a_sample(spark):
    # Invented rows: one id stands for 20,000 equal rows.
    rows = spark.range(20_000).selectExpr("7L doc_id", "'ein satz' text", "'de' lang").union(spark.createDataFrame([(8, "a sentence", "en")]))
    once = language.learn_languages(rows.distinct())
    found = language.learn_languages(rows)
    assert found.names == once.names and found.moves.tolist() == once.moves.tolist()
    labels = spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(rows, labels).weights.tolist() == toxicity.learn_toxicity(rows.distinct(), labels).weights.tolist()
