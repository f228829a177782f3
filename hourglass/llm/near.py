"""Near-duplicate texts by weighted min-hashing of TF-IDF shingles.

Every five words in a row form a shingle, which weighs as often as it occurs
times the mean rarity of its words.  Improved consistent weighted sampling
draws shingles so that two texts draw the same one with their weighted Jaccard
similarity as probability.  Bands of samples gather likely pairs, and the exact
similarity of the two whole texts decides.  Linked texts form classes.  Where a
band gathers too many texts to compare them all, pairs are found by the rare
shingles that similar texts must share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.tables import settle
from hourglass.llm.words import Words, blocks, hash_words, mix
from hourglass.session import ship_package

_SLOTS = 1 << 16
_BANDS, _ROWS = 10, 3
_DRAWS = 1 << 14
_TOGETHER = 8
_WEIGHT_STEP = 0.05


def word_rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of words over all texts, by hash slot.

    The table has a fixed size, whatever the vocabulary; words that share a
    slot share a weight.
    """
    def count(batches):
        total, texts = np.zeros(_SLOTS, np.int64), 0
        for batch in (part for whole in batches for part in blocks(whole)):
            words = hash_words(batch.column("text"))
            seen = np.unique(words.owner * _SLOTS + (words.hashes % np.uint64(_SLOTS)).astype(np.int64))
            total += np.bincount(seen % _SLOTS, minlength=_SLOTS)
            texts += len(batch)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(total[slots], texts))], ["slot", "n"])

    ship_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    found = {row.slot: row.n for row in counts}
    texts, table = found.pop(-1, 0), np.ones(_SLOTS)
    table[list(found)] = list(found.values())
    return np.log1p(max(texts, 1) / table).astype(np.float32)


def weighted_shingles(texts: pa.Array, rarity: np.ndarray) -> tuple[Words, np.ndarray]:
    """The distinct shingles of each text in ascending order, and their TF-IDF weights."""
    words = hash_words(texts)
    shingles = words.shingles()
    sums = np.concatenate([[0], np.cumsum(rarity[(words.hashes % np.uint64(_SLOTS)).astype(np.int64)], dtype=np.float64)])
    counts, sizes = np.diff(words.ends), np.diff(shingles.ends)
    first = np.arange(len(shingles.hashes)) + np.repeat(words.ends[:-1] - shingles.ends[:-1], sizes)
    span = np.repeat(np.minimum(counts, 5), sizes)
    weight = (sums[first + span] - sums[first]) / np.maximum(span, 1)
    order = np.concatenate([np.empty(0, np.int64), *(a + np.argsort(shingles.hashes[a:b]) for a, b in zip(shingles.ends, shingles.ends[1:]))])
    hashes = shingles.hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[shingles.ends[:-1][sizes > 0]] = True
    starts = np.flatnonzero(fresh)
    total = np.add.reduceat(weight[order], starts) if len(starts) else np.empty(0)
    return Words(hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[shingles.ends]), total


def _sampling_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    shape = (_BANDS * _ROWS, _DRAWS)
    return (random.gamma(2, 1, shape).astype(np.float32), np.log(random.gamma(2, 1, shape)).astype(np.float32),
            random.random(shape).astype(np.float32))


_RATE, _LOG_SCALE, _SHIFT = _sampling_tables()
_TURNS = np.random.default_rng(12).integers(1, 2**63, _BANDS * _ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def weighted_samples(shingles: Words, weights: np.ndarray) -> np.ndarray:
    """One 32-bit sample for each text and repetition (Ioffe 2010); texts without shingles get zeros."""
    out = np.zeros((len(shingles.ends) - 1, _BANDS * _ROWS), np.uint32)
    filled = np.diff(shingles.ends) > 0
    starts, size = shingles.ends[:-1][filled], np.log(weights).astype(np.float32)
    if not len(starts):
        return out
    for k, turn in enumerate(_TURNS):
        draw = ((shingles.hashes * turn) >> np.uint64(50)).astype(np.int64)
        rate, shift = _RATE[k][draw], _SHIFT[k][draw]
        level = np.floor(size / rate + shift)
        rank = (_LOG_SCALE[k][draw] - rate * (level - shift + 1)).view(np.uint32)
        rank = np.where(rank >> np.uint32(31), ~rank, rank | np.uint32(1 << 31)).astype(np.uint64)
        name = (shingles.hashes + level.astype(np.int64).astype(np.uint64) * turn) >> np.uint64(32)
        out[filled, k] = np.minimum.reduceat((rank << np.uint64(32)) | name, starts).astype(np.uint32)
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of (sorted hashes, weights)."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    place = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = b[0][place] == a[0]
    common = np.minimum(a[1][shared], b[1][place[shared]]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


def sign_texts(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """For each row: doc_id, a 128-bit name of its word sequence, and its samples (null without words)."""
    def sign(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            texts = batch.column("text")
            words = hash_words(texts)
            samples = weighted_samples(*weighted_shingles(texts, rarity))
            filled = np.diff(words.ends) > 0
            place = np.arange(len(words.hashes)) - np.repeat(words.ends[:-1], np.diff(words.ends))
            names = []
            for turn in (3, 5):
                parts = mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)) * np.uint64(turn)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(parts))])
                names.append(pa.array((sums[words.ends[1:]] - sums[words.ends[:-1]]).view(np.int64)))
            signed = pa.array([row.tobytes() if full else None for row, full in zip(samples, filled)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *names, signed], ["doc_id", "name1", "name2", "samples"])

    return docs.mapInArrow(sign, "doc_id long, name1 long, name2 long, samples binary")


def _bands(texts: DataFrame) -> DataFrame:
    """The buckets of each text: one for each band, and one for each two neighbouring bands, which divides large buckets."""
    def split(batches):
        for batch in batches:
            samples = np.frombuffer(b"".join(batch.column("samples").to_pylist()), np.uint32).reshape(-1, _BANDS, _ROWS).astype(np.uint64)
            band = np.arange(_BANDS, dtype=np.uint64)
            for k in range(_ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + samples[:, :, k] + np.uint64(k))
            keys = np.concatenate([band, mix(band + np.roll(band, 1, axis=1) * np.uint64(3))], axis=1)
            ids = np.repeat(batch.column("doc_id").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel().view(np.int64))], ["doc_id", "bucket"])

    return texts.select("doc_id", "samples").mapInArrow(split, "doc_id long, bucket long")


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """The buckets that distinct ``texts`` (doc_id, samples) share: bucket, n texts in it, doc_id, known.

    A text is known by the texts that it meets in all its buckets.
    """
    entries = settle(_bands(texts), "near_buckets")
    sizes = settle(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "near_bucket_sizes")
    shared = settle(entries.join(sizes, "bucket"), "near_shared_buckets")
    known = settle(shared.groupBy("doc_id").agg(F.sum("n").alias("known")), "near_popularity")
    return settle(shared.join(known, "doc_id"), "near_ranked_buckets")


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Each text of a bucket with the bucket's best-known text, which is nearest to all: a, b."""
    leaders = settle(shared.groupBy("bucket").agg(F.max(F.struct("known", (-F.col("doc_id")).alias("id"))).alias("best"))
                     .select("bucket", (-F.col("best.id")).alias("leader")), "near_leaders")
    pairs = shared.join(leaders, "bucket").where("doc_id != leader")
    return pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def neighbour_pairs(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts that meet in a bucket and are not yet in one class: a, b.

    A large bucket is dealt to tables of about eight, anew for each of its
    texts' twenty buckets, so the pairs grow with the texts.  This joins most
    classes before ``crowded_pairs`` looks for what is left.
    """
    seat = F.pmod(F.xxhash64("doc_id", "bucket"), F.ceil(F.col("n") / _TOGETHER))
    one = F.struct(F.coalesce("class_id", "doc_id").alias("class_id"), "doc_id")
    tables = shared.join(classes, "doc_id", "left").groupBy("bucket", seat.alias("seat")).agg(F.collect_list(one).alias("ids"))
    pairs = (tables.where("size(array_distinct(ids.class_id)) > 1").select("ids", F.explode("ids").alias("x"))
             .select("x", F.explode(F.filter("ids", lambda y: (y.class_id != F.col("x.class_id")) & (y.doc_id > F.col("x.doc_id")))).alias("y")))
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def _openings(texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The rarest shingles of each text, one of which it shares with every similar text.

    Texts of weights v and w are similar if they share threshold / (1 + threshold)
    of v + w.  Where the rarest shingle that both have leaves less than that in
    either text, they are not.  ``reach`` is the greatest weight of a partner
    for which a shingle leaves enough.
    """
    def take_apart(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            shingles, weights = weighted_shingles(batch.column("text"), rarity)
            sums, rows = np.concatenate([[0], np.cumsum(weights)]), pa.array(shingles.owner)
            total = (sums[shingles.ends[1:]] - sums[shingles.ends[:-1]])[shingles.owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles.hashes.view(np.int64)), batch.column("doc_id").take(rows), batch.column("class_id").take(rows),
                 pa.array(total), pa.array(weights.astype(np.float64))], ["shingle", "doc_id", "class_id", "weight", "part"])

    shingles = settle(texts.select("doc_id", "class_id", "text").mapInArrow(
        take_apart, "shingle long, doc_id long, class_id long, weight double, part double"), "near_shingles")
    often = settle(shingles.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1"), "near_common_shingles")
    # What a text holds from a shingle on, in the order from rare to common; shingles of one text alone come before all others.
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("often"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    # A little more than needed, for rounding.
    reach = F.sum("part").over(common_first) * ((1 + threshold) / threshold * (1 + 1e-6)) - F.col("weight")
    return (shingles.join(often, "shingle").withColumn("reach", reach).where(F.col("reach") >= threshold * F.col("weight"))
            .select("shingle", "doc_id", "class_id", "weight", "reach"))


def crowded_pairs(texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """All pairs of ``texts`` (doc_id, class_id, text) in different classes that can reach ``threshold``: a, b.

    Texts meet at a rare shingle and a range of weights.  Most texts at a
    common shingle are in one class, so only the others look for partners there.
    """
    ship_package(texts.sparkSession)
    openings = settle(_openings(texts, rarity, threshold), "near_openings")
    counts = openings.groupBy("shingle", "class_id").agg(F.count("*").alias("n"))
    usual = settle(counts.groupBy("shingle").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("usual"), F.count("*").alias("classes"))
                   .where("classes > 1").select("shingle", "usual"), "near_usual_classes")
    met = settle(openings.join(usual, "shingle").withColumn("other", F.col("class_id") != F.col("usual")).drop("usual"), "near_meetings")

    def step(weight: str) -> Column:
        return F.floor(F.log(weight) / _WEIGHT_STEP)

    # The lighter text of a pair looks for the heavier one.
    light = (met.where("reach >= weight").withColumn("step", F.explode(F.sequence(step("weight"), step("reach"))))
             .withColumn("seeks", F.explode(F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))))
    heavy = met.withColumn("step", step("weight")).withColumnRenamed("other", "seeks")
    light, heavy = settle(light.drop("other"), "near_light").alias("x"), settle(heavy, "near_heavy").alias("y")
    similar = ((F.col("x.class_id") != F.col("y.class_id")) & (F.col("y.weight") >= F.col("x.weight") * (1 - 1e-6))
               & (F.col("y.weight") <= F.col("x.reach")) & (F.col("x.weight") <= F.col("y.reach")))
    keys = [F.col(f"x.{name}") == F.col(f"y.{name}") for name in ("shingle", "step", "seeks")]
    pairs = light.join(heavy, [*keys, similar])
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _likely(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose samples agree in at least the share ``least``."""
    def agree(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint32).reshape(-1, _BANDS * _ROWS) for name in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= least))

    x = texts.select(F.col("doc_id").alias("a"), F.col("samples").alias("x"))
    y = texts.select(F.col("doc_id").alias("b"), F.col("samples").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(agree, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose whole texts reach the weighted Jaccard similarity ``threshold``."""
    def compare(batches):
        for batch in (part for whole in batches for part in blocks(whole, "x")):
            sides = []
            for name in ("x", "y"):
                shingles, weights = weighted_shingles(batch.column(name), rarity)
                sides.append([(shingles.hashes[a:b], weights[a:b]) for a, b in zip(shingles.ends, shingles.ends[1:])])
            near = [similarity(x, y) >= threshold for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    x = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("x"))
    y = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest id that each end of ``links`` (a, b) is connected with: doc_id, class_id.

    Each round takes the smallest class among a text's neighbours and then that
    class's own class, so long chains close in few rounds.
    """
    both = settle(links.union(links.select("b", "a")).toDF("doc_id", "other"), "near_links")
    classes = settle(both.groupBy("doc_id").agg(F.least(F.min("other"), F.col("doc_id")).alias("class_id")), "near_classes")
    while True:
        seen = both.join(classes.toDF("other", "near"), "other").groupBy("doc_id").agg(F.min("near").alias("near"))
        step = settle(classes.join(seen, "doc_id").select("doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id")), "near_classes")
        jump = classes.toDF("class_id", "further")
        after = settle(step.join(jump, "class_id", "left").select(
            "doc_id", F.least("class_id", F.coalesce("further", "class_id")).alias("class_id"), "old"), "near_classes")
        classes = after.select("doc_id", "class_id")
        if after.where("class_id != old").isEmpty():
            return classes


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text): doc_id, class_id, representative.

    The class is named by its smallest doc_id, whose row represents it.  Texts
    with the same words in the same order are copies and are compared once.
    Null texts and texts without words are classes of their own, as are rows
    without doc_id.  Repeated rows share a class.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rarity = word_rarity(docs)
    signed = settle(sign_texts(docs, rarity), "near_samples")
    usable = signed.where("samples is not null and doc_id is not null")
    texts = settle(usable.groupBy("name1", "name2").agg(F.min_by("samples", "doc_id").alias("samples"), F.min("doc_id").alias("doc_id")), "near_texts")
    whole = docs.where("doc_id is not null").join(texts.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def linked(pairs: DataFrame) -> DataFrame:
        likely = settle(_likely(pairs, texts, threshold - 0.25), "near_pairs")
        return settle(_verified(likely, whole, rarity, threshold), "near_verified")

    shared = _shared_buckets(texts)
    links = linked(leader_pairs(shared))
    links = links.union(linked(neighbour_pairs(shared, connected_classes(links))))
    classes = connected_classes(links)
    crowded = whole.join(shared.where(F.col("n") > _TOGETHER).select("doc_id").distinct(), "doc_id").join(classes, "doc_id", "left")
    crowded = settle(crowded.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "text"), "near_crowded")
    rest = settle(crowded_pairs(crowded, rarity, threshold), "near_crowded_pairs")
    classes = connected_classes(links.union(settle(_verified(rest, crowded, rarity, threshold), "near_verified")))
    named = settle(texts.join(classes, "doc_id", "left").select(
        "name1", "name2", F.coalesce("class_id", "doc_id").alias("class_id")), "near_named_classes")
    joined = signed.withColumn("usable", F.expr("samples is not null and doc_id is not null")).drop("samples").join(
        named.withColumn("usable", F.lit(True)), ["name1", "name2", "usable"], "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn(
        "representative", F.col("doc_id").eqNullSafe(F.col("class_id")))
