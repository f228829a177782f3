"""Toxicity scores by weak supervision.

Many simple voters, words of a lexicon, word beginnings that labelled toxic
texts have in common, and patterns of hostile writing, each mark some texts.
The learned beginnings cover languages and slang that no fixed lexicon knows.
A generative model of the votes estimates how often each
voter fires on toxic and on clean texts, and how far voters repeat each other.
It turns the votes on a sample into posterior labels, and a linear classifier
trained on these scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import settle
from hourglass.llm.words import blocks, hash_phrase, hash_words, text_bytes
from hourglass.session import ship_package

#: Words that insult or demean; each is a voter.
LEXICON = (
    "bastard", "brainless", "clown", "coward", "creep", "cretin", "degenerate", "disgusting", "dumb", "fool", "filthy",
    "freak", "garbage", "hateful", "idiot", "imbecile", "jerk", "liar", "loser", "lowlife", "moron", "pathetic", "pig",
    "rat", "repulsive", "retard", "scum", "stupid", "subhuman", "trash", "ugly", "vermin", "vile", "worthless",
)
#: Hostile phrases of two words; each is a voter.
PHRASES = ("shut up", "get lost", "hate you", "go die", "screw you", "you people", "kill yourself", "drop dead")
_BEGINNINGS = (4, 5, 6, 7)
_HASHED = 256


def _counts(hashes: np.ndarray, owner: np.ndarray, known: np.ndarray, texts: int) -> np.ndarray:
    """How often each of the ``known`` hashes occurs in each text."""
    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
    hit = known[order][place] == hashes
    cells = np.bincount(owner[hit] * len(known) + order[place[hit]], minlength=texts * len(known))
    return cells.reshape(texts, len(known))


def cast_votes(texts: pa.Array, beginnings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The votes of all voters on each text (0 or 1), and the share of its words in each of 256 hash slots."""
    words, n = hash_words(texts), len(texts)
    owner, size = words.owner, np.maximum(np.diff(words.ends), 1)
    insults = _counts(words.hashes, owner, np.concatenate([hash_phrase(word) for word in LEXICON]), n)
    step = np.uint64(0x9E3779B97F4A7C15)
    pairs = words.hashes[:-1] * step + words.hashes[1:]
    known = np.array([hash_phrase(phrase) for phrase in PHRASES])
    inside = owner[:-1] == owner[1:]
    phrases = _counts(pairs[inside], owner[:-1][inside], known[:, 0] * step + known[:, 1], n)
    learned = np.zeros((n, len(beginnings)), np.int64)
    if len(beginnings):
        for length in _BEGINNINGS:
            learned += _counts(hash_words(texts, length).hashes, owner, beginnings, n)

    raw, ends = text_bytes(texts)

    def in_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])

    capitals, small, marks = in_text((raw >= 65) & (raw <= 90)), in_text((raw >= 97) & (raw <= 122)), in_text(raw == 33)
    total = insults.sum(axis=1)
    patterns = np.column_stack([(insults > 0).sum(axis=1) >= 2, total >= 3, total * 50 >= size, capitals > small, marks * 10 > size])
    slots = np.bincount(owner * _HASHED + (words.hashes % np.uint64(_HASHED)).astype(np.int64), minlength=n * _HASHED)
    return (np.column_stack([insults > 0, phrases > 0, patterns, learned > 0]).astype(np.float32),
            (slots.reshape(n, _HASHED) / size[:, None]).astype(np.float32))


@dataclass
class LabelModel:
    """How votes come about: the share of toxic texts, each voter's rates on clean and toxic texts, and its independent weight."""

    share: float
    rates: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a text with these votes is toxic."""
        clean, toxic = self.rates
        gain = votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))
        return 1 / (1 + np.exp(-np.clip(np.log(self.share / (1 - self.share)) + gain @ self.weight, -30, 30)))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> LabelModel:
    """Fit the label model by expectation maximisation; ``labels`` are 0, 1 or NaN where unknown.

    Known labels anchor the two classes.  Without any, texts that hold a word of
    the lexicon start as toxic.  A voter that moves together with others within a class counts
    by the inverse of the variance they share with it, the sum of squared correlations.
    """
    known = ~np.isnan(labels)
    belief = np.where(known, np.nan_to_num(labels), np.where(votes[:, :len(LEXICON)].any(axis=1), 0.9, 0.05))
    for _ in range(rounds):
        belief = np.clip(belief, 1e-6, 1 - 1e-6)
        rates, alike = [], np.zeros((votes.shape[1],) * 2)
        for part, prior in ((1 - belief, 0.001), (belief, 0.02)):
            rate = (part @ votes + prior * 10) / (part.sum() + 10)
            apart = (votes - rate) * np.sqrt(part)[:, None]
            spread = np.sqrt((apart**2).sum(axis=0)) + 1e-9
            alike = np.maximum(alike, (apart.T @ apart) / np.outer(spread, spread))
            rates.append(np.clip(rate, 1e-5, 1 - 1e-5))
        np.fill_diagonal(alike, 1)
        model = LabelModel(float(np.clip(belief.mean(), 0.001, 0.999)), np.array(rates),
                           1 / (alike**2).sum(axis=1))
        belief = np.where(known, np.nan_to_num(labels), model.posterior(votes))
    return model


def fit_classifier(features: np.ndarray, posterior: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps with an L2 ``penalty``; the last is the constant."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (posterior - chance) - ridge * weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def find_beginnings(labelled: DataFrame, most: int = 100) -> np.ndarray:
    """Hashes of up to ``most`` word beginnings that mark the toxic texts of ``labelled`` (toxic, text).

    A beginning counts only if its share of toxic texts could not come about by
    chance among all the beginnings tried.
    """
    def count(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            toxic = batch.column("toxic").to_numpy() > 0.5
            for length in _BEGINNINGS:
                words = hash_words(batch.column("text"), length)
                order = np.lexsort((words.owner, words.hashes))
                name, owner = words.hashes[order], words.owner[order]
                fresh = np.ones(len(name), bool)
                fresh[1:] = (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])
                names, which = np.unique(name[fresh], return_inverse=True)
                marked = np.bincount(which, toxic[owner[fresh]], len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(marked), pa.array(np.bincount(which, minlength=len(names)))], ["name", "toxic", "n"])

    texts = labelled.agg(F.avg("toxic").alias("share")).first()
    if not texts.share or texts.share == 1:
        return np.empty(0, np.uint64)
    found = (labelled.mapInArrow(count, "name long, toxic long, n long").groupBy("name")
             .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))).persist()
    part = F.least(F.col("toxic") / F.col("n"), F.lit(1 - 1e-9))
    surprise = F.col("n") * (part * F.log(part / texts.share) + (1 - part) * F.log((1 - part) / (1 - texts.share)))
    chosen = (found.where("toxic * 4 > n * 3").withColumn("surprise", surprise)
              .where(F.col("surprise") > np.log(20 * max(found.count(), 1))).orderBy(F.desc("surprise"), "name").limit(most).collect())
    found.unpersist()
    return np.array([row.name for row in chosen], np.int64).view(np.uint64)


@dataclass
class Classifier:
    """The learned word beginnings, and the weights of all votes, word slots and the constant."""

    beginnings: np.ndarray
    weights: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = 20_000) -> Classifier:
    """Learn from a bounded sample of ``docs`` (doc_id, text): the ``sample_texts`` documents of ``labels`` (doc_id, toxic) with the smallest id hashes.

    Null labels teach nothing, and of rows that repeat an id one is used.  Without labelled documents every text scores 0.5.
    """
    picks = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
             .orderBy(F.xxhash64("doc_id", F.lit("toxicity")), "doc_id").limit(sample_texts))
    ship_package(docs.sparkSession)
    labelled = settle(docs.select("doc_id", "text").join(F.broadcast(picks), "doc_id").dropDuplicates(["doc_id"]).select("toxic", "text"), "toxicity_sample")
    beginnings = find_beginnings(labelled)

    def features(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            rows = np.column_stack(cast_votes(batch.column("text"), beginnings))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "features"])

    sample = labelled.mapInArrow(features, "toxic double, features array<float>").toArrow()
    width = cast_votes(pa.array([""]), beginnings)[0].shape[1]
    rows = np.concatenate([np.empty(0, np.float32), *(chunk.flatten().to_numpy() for chunk in sample["features"].chunks)]).reshape(-1, width + _HASHED)
    if not len(rows):
        return Classifier(beginnings, np.zeros(width + _HASHED + 1))
    votes = rows[:, :width]
    posterior = fit_label_model(votes, sample["toxic"].to_numpy()).posterior(votes)
    return Classifier(beginnings, fit_classifier(rows, posterior))


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id, score.

    A null or empty text has no votes and gets the score of a text without
    evidence.  Rows come back as often as they are given; other columns are
    ignored.
    """
    def score(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            odds = np.column_stack(cast_votes(batch.column("text"), classifier.beginnings)) @ classifier.weights[:-1] + classifier.weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
