"""Benchmark passages in a corpus, found by CGK embedding and bit sampling.

The embedding reads a text by a random walk: at each step it emits the current
word and moves on, or stays, by a random bit of that word.  Two passages a few
edits apart walk side by side again soon after each edit, so edit distance
becomes Hamming distance, and a few sampled steps agree with fair odds.  The
walk is repeated with other bits and steps until the wanted recall is reached.
It starts at every word of every text and spans a short window, of which a long
item has several.  Candidates are settled by their exact edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import blocks, hash_words, mix
from hourglass.session import ship_package

_SAMPLED_STEPS = 4
_SLOT_BITS = 18
_LONGEST_WINDOW = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Walk:
    """One repetition for one window size: the steps it samples and, for each, which slots the items' keys fall in so far.

    Each key belongs to the window that begins at ``places`` in ``items``.
    """

    size: int
    seed: np.uint64
    steps: list[int]
    prefixes: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _follow(hashes: np.ndarray, starts: np.ndarray, size: int, walk_seed: np.uint64, steps: list[int], prefixes: list[np.ndarray] | None):
    """Keys of the sampled steps of the walks from ``starts``, which read nothing after ``size`` words.

    With ``prefixes``, a walk ends as soon as what it has emitted belongs to no
    item, since its full key could not match one either.
    """
    bits = mix(hashes ^ walk_seed)
    at, key, step = starts.copy(), np.zeros(len(starts), np.uint64), 0
    for n, sampled in enumerate(steps):
        while step < sampled:
            at += ((bits[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
            step += 1
        key = (key + np.where(at - starts < size, hashes[at], 0)) * _STEP
        key ^= key >> np.uint64(31)
        if prefixes is not None:
            alive = prefixes[n][_slot(key)]
            starts, at, key = starts[alive], at[alive], key[alive]
    return starts, key


def plan_walks(items: list[np.ndarray], edits: float = 0.1, recall: float = 0.95, seed: int = 1) -> list[Walk]:
    """Walks that find an item with ``edits`` of its words changed with probability ``recall``.

    Items are grouped by size, down to a power of two.  In a short window an
    edited word disturbs the walk for about as long again, so a sampled step
    agrees with probability 1 - 2 * edits, and all sampled steps with that to
    their number.  In a long one the walk takes longer to fall back in step, so
    items above ``_LONGEST_WINDOW`` words are covered by several windows, any of
    which finds them.
    """
    agree = (1 - 2 * edits) ** _SAMPLED_STEPS
    repeats = int(np.ceil(np.log(1 - recall) / np.log(1 - agree)))
    random, walks = np.random.default_rng(seed), []
    sizes = np.array([min(_LONGEST_WINDOW, 1 << (len(item).bit_length() - 1)) for item in items])
    for size in np.unique(sizes).tolist():
        chosen = np.flatnonzero(sizes == size)
        padded = np.concatenate([np.concatenate([items[i], np.zeros(2 * size + 1, np.uint64)]) for i in chosen])
        firsts = np.cumsum([0, *(len(items[i]) + 2 * size + 1 for i in chosen)])[:-1]
        windows = [np.linspace(0, len(items[i]) - size, -(-len(items[i]) // size)).astype(np.int64) for i in chosen]
        counts, places = [len(window) for window in windows], np.concatenate(windows)
        owners, starts = np.repeat(chosen, counts), np.repeat(firsts, counts) + places
        for _ in range(repeats):
            # One step from each quarter of the window; the first lies near its start, where most walks end.
            quarter = 2 * size / _SAMPLED_STEPS
            steps = sorted({int(n * quarter + random.integers(0, max(1, min(quarter, 4 if n == 0 else quarter)))) for n in range(_SAMPLED_STEPS)})
            walk_seed = random.integers(1, 2**63, dtype=np.uint64)
            prefixes = []
            for n in range(1, len(steps) + 1):
                _, key = _follow(padded, starts, size, walk_seed, steps[:n], None)
                prefixes.append(np.zeros(1 << _SLOT_BITS, bool))
                prefixes[-1][_slot(key)] = True
            order = np.argsort(key, kind="stable")
            walks.append(Walk(size, walk_seed, steps, prefixes, key[order], owners[order], places[order]))
    return walks


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits that turn a stretch of ``text`` into ``item``, and where that stretch begins and ends."""
    cost, begin, places = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1), np.arange(len(text) + 1)
    for n, word in enumerate(item, 1):
        change = np.concatenate([[n], cost[:-1] + (text != word)])
        skip = cost + 1
        best = np.minimum(change, skip)
        source = np.where(change <= skip, np.concatenate([[0], begin[:-1]]), begin)
        # Words of the text left out: the least cost to the left plus the distance from there.
        key = (best - places) * (len(text) + 2) - places
        least = np.minimum.accumulate(key)
        origin = np.maximum.accumulate(np.where(key == least, places, 0))
        cost, begin = best[origin] + places - origin, source[origin]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, recall: float = 0.95, block_items: int = 20_000) -> DataFrame:
    """Benchmark items in whole texts of ``docs`` (doc_id, text): doc_id, item_id, first_word, end_word, edits.

    A row is an item of ``benchmark`` (item_id, text) that some stretch of the
    text repeats with at most the share ``edits`` of its words changed, at the
    place with the fewest edits.  Items are searched in blocks of
    ``block_items``, so a benchmark of any size can be given.  Null and empty
    texts and items match nothing.  Repeated rows are searched one by one;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found, block = None, []
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(row)
        if len(block) == block_items:
            part = _search(docs, block, edits, recall)
            found, block = part if found is None else found.union(part), []
    if block or found is None:
        part = _search(docs, block, edits, recall)
        found = part if found is None else found.union(part)
    return found


def _search(docs: DataFrame, block: list, edits: float, recall: float) -> DataFrame:
    words = hash_words(pa.array([row.text for row in block], pa.string()))
    parts = [(row.item_id, words.hashes[a:b]) for row, a, b in zip(block, words.ends, words.ends[1:]) if b > a]
    ids, items = [i for i, _ in parts], [item for _, item in parts]
    walks = plan_walks(items, edits, recall)
    margin = max([0, *map(len, items)])

    def search(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            texts = hash_words(batch.column("text"))
            padded = np.concatenate([texts.hashes, np.zeros(2 * margin + 2, np.uint64)])
            hits = [np.empty((0, 3), np.int64)]
            for walk in walks:
                start, key = _follow(padded, np.arange(len(texts.hashes)), walk.size, walk.seed, walk.steps, walk.prefixes)
                low, high = np.searchsorted(walk.keys, key, "left"), np.searchsorted(walk.keys, key, "right")
                n = high - low
                window = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                start = np.repeat(start, n)
                owner = np.searchsorted(texts.ends, start, "right") - 1
                hits.append(np.column_stack([owner, walk.items[window], start - walk.places[window]]))
            yield _verified(np.unique(np.concatenate(hits), axis=0), texts, batch.column("doc_id"), ids, items, edits)

    return docs.mapInArrow(search, "doc_id long, item_id long, first_word long, end_word long, edits int")


def _verified(hits: np.ndarray, texts, doc_ids: pa.Array, ids: list, items: list[np.ndarray], edits: float) -> pa.RecordBatch:
    """The best place of each item in each text, where it is near enough.

    ``hits`` are sorted rows of text, item and where the item would begin.
    Those that lie close together are compared as one stretch.
    """
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    stretches: list[list[int]] = []
    for text, item, start in hits.tolist():
        if stretches and stretches[-1][:2] == [text, item] and start - stretches[-1][2] <= len(items[item]):
            stretches[-1][3] = start
        else:
            stretches.append([text, item, start, start])
    for text, item, start, end in stretches:
        if best.get((text, item), (1,))[0] == 0:
            continue
        words, (first, last) = items[item], texts.ends[text:text + 2]
        allowed = int(edits * len(words))
        begin = max(first, start - allowed)
        wrong, a, b = edit_distance(words, texts.hashes[begin:min(last, end + len(words) + allowed)])
        if wrong <= allowed:
            place = (wrong, int(begin + a - first), int(begin + b - first))
            best[text, item] = min(place, best.get((text, item), place))
    rows = [(doc_ids[text].as_py(), ids[item], a, b, wrong) for (text, item), (wrong, a, b) in best.items()]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)],
                                      ["doc_id", "item_id", "first_word", "end_word", "edits"])
