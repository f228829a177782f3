"""How text filters overlap, and what each would remove under every order of applying them.

The corpus is read once: each document becomes a mask of the filters it fails,
and each part of the corpus a handful of counted masks.  From these a decision
diagram is built per part: a level for each filter, a branch for passing and
one for failing it, and at every node the documents that reach it.  Swapping
neighbouring levels walks through all orders without counting anything again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import settle
from hourglass.llm.words import blocks
from hourglass.session import ship_package

FILTERS = "ABCDE"
MEASURES = ("n", "good", "toxic")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOL = re.compile(rb"[#$%&*|]")
# Filter E fails for copies of an earlier document, which no text tells by itself.
_COPY = 1 << FILTERS.index("E")


def failure_mask(text: bytes, characters: int) -> int:
    """The filters that a UTF-8 text fails by itself, one bit each.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2 %
    of the characters are capitals from A to Z.  D: it holds one of #$%&*|.
    Words end at ASCII white space.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * characters, bool(_SYMBOL.search(text)))
    return sum(fail << bit for bit, fail in enumerate(fails))


class Node(NamedTuple):
    """Documents that reach a node, and its branches for passing and failing the level's filter."""

    totals: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


_NOTHING = Node((0,) * len(MEASURES))


def _node(passed: Node, failed: Node) -> Node:
    """A node over two branches; one that nothing reaches needs no branches."""
    totals = tuple(map(sum, zip(passed.totals, failed.totals)))
    return Node(totals, passed, failed) if any(totals) else _NOTHING


def build_diagram(counts: dict[int, tuple[int, ...]], levels: int, mask: int = 0, level: int = 0) -> Node:
    """The diagram of counted failure masks; bit k of a mask says that the filter of level k fails."""
    if level == levels:
        return Node(counts[mask]) if mask in counts else _NOTHING
    return _node(build_diagram(counts, levels, mask, level + 1), build_diagram(counts, levels, mask | 1 << level, level + 1))


def swap_levels(top: Node, level: int) -> Node:
    """The same diagram with ``level`` and the next one exchanged."""
    if top is _NOTHING:
        return top
    if level:
        return _node(swap_levels(top.passed, level - 1), swap_levels(top.failed, level - 1))
    (pp, pf), (fp, ff) = ((side.passed or _NOTHING, side.failed or _NOTHING) for side in (top.passed, top.failed))
    return _node(_node(pp, fp), _node(pf, ff))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after another, so that ``n`` filters pass through all their orders."""
    if n < 2:
        return
    for step, inner in enumerate([*neighbour_swaps(n - 1), None]):
        # The last filter travels through the others, up and down in turn, between two swaps of theirs.
        yield from reversed(range(n - 1)) if step % 2 == 0 else range(n - 1)
        if inner is not None:
            yield inner + (step % 2 == 0)


def all_pass_path(top: Node, levels: int) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """What is kept and removed at each level when documents leave at the first filter that they fail."""
    steps = []
    for _ in range(levels):
        passed, failed = top.passed or _NOTHING, top.failed or _NOTHING
        steps.append((passed.totals, failed.totals))
        top = passed
    return steps


def order_steps(counts: dict[int, tuple[int, ...]], filters: Sequence[str]) -> list[tuple]:
    """Every order of ``filters`` step by step, from counted failure masks of one part.

    Rows: order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley.
    """
    order, top = list(filters), build_diagram(counts, len(filters))
    paths = {"".join(order): all_pass_path(top, len(order))}
    for level in neighbour_swaps(len(order)):
        order[level], order[level + 1] = order[level + 1], order[level]
        top = swap_levels(top, level)
        paths["".join(order)] = all_pass_path(top, len(order))
    removed_ever, fails, alone = dict.fromkeys(filters, 0), {}, {}
    for names, steps in paths.items():
        for name, (_, removed) in zip(names, steps):
            removed_ever[name] += removed[0]
        # The first filter removes all that fail it, the last one those that fail nothing else.
        fails[names[0]], alone[names[-1]] = steps[0][1][0], steps[-1][1][0]
    return [(names, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], removed_ever[name])
            for names, steps in paths.items() for step, (name, (kept, removed)) in enumerate(zip(names, steps), 1)]


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by the filters they fail: part, mask, n, good, toxic.

    ``docs`` has doc_id, text and the column named by ``part``; ``labels`` has
    doc_id, quality and toxic.  Null texts and parts count as empty.  Of equal
    texts the row with the smallest doc_id is the original; rows that repeat
    its doc_id too are copies of each other, and one of them passes.  An id
    labelled several times counts as good or toxic if any of its labels says so.
    """
    def check(batches):
        for batch in (part for whole in batches for part in blocks(whole)):
            texts = pc.fill_null(batch.column("text"), "")
            raw, sizes = texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(failure_mask, raw, sizes), pa.int32()),
                 pa.array([hashlib.sha256(text).digest() for text in raw], pa.binary())], ["doc_id", "part", "mask", "text_hash"])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    facts = rows.mapInArrow(check, "doc_id long, part string, mask int, text_hash binary")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = settle(facts.join(marks, "doc_id", "left").select(
        "doc_id", "part", "mask", "text_hash", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("good", "toxic"))), "filter_failures")

    # All rows are counted as copies; the first row of each text then moves to those that are none.
    key = ["part", "mask", "good", "toxic"]
    first = facts.groupBy("text_hash").agg(F.min(F.struct("doc_id", *key)).alias("first")).select("first.*")
    move = F.array(F.struct("mask", F.lit(1).alias("n")), F.struct((F.col("mask") + _COPY).alias("mask"), F.lit(-1).alias("n")))
    moved = first.withColumn("move", F.explode(move)).select("part", "move.mask", "good", "toxic", "move.n")
    rows = facts.select("part", (F.col("mask") + _COPY).alias("mask"), "good", "toxic", F.lit(1).alias("n")).union(moved)
    return rows.groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(name)).alias(name) for name in ("good", "toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """For each part of ``docs`` and every order of the filters, what each step keeps, removes and loses.

    One row for each part, filter_order and step, with document counts: kept
    after the step; removed by it; redundant, those failing its filter that an
    earlier one removed; unique_fails, those failing no other filter; good_lost
    and toxic_lost, the removed ones labelled so; shapley, what the filter
    removes summed over all orders.  See :func:`count_failures` for odd rows.
    No documents give no rows.
    """
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = {mask["mask"]: tuple(mask[name] for name in MEASURES) for mask in row["masks"]}
                rows = [(row["part"], *step) for step in order_steps(counts, FILTERS)]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    ship_package(docs.sparkSession)
    # At most 2^5 masks a part.
    masks = count_failures(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("masks"))
    return masks.mapInArrow(audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                   "unique_fails long, good_lost long, toxic_lost long, shapley long")
