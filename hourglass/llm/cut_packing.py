"""Pack texts into training sequences in their given order, cutting where it costs least.

A sequence is a window over the stream of tokens.  It may end after a document,
after a sentence, or, where a sentence runs on, at every 64th token.  Ending
inside a document or a sentence has a price, and so has padding.  The best cuts
are found by dynamic programming: the cheapest way to reach a place follows
from that of the places one window before it, of which a queue keeps only those
that can still win, so each place is looked at once.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tokens import spaceless_encoder
from hourglass.llm.words import blocks
from hourglass.session import ship_package

_BLOCK_TOKENS = 1 << 18
_RUN_ON = 64
_OPEN_SEQUENCES = 4


class Costs(NamedTuple):
    """Prices in padding tokens: of each sequence, and of one that ends inside a document or inside a sentence."""

    sequence: float = 32
    document_cut: float = 8
    sentence_cut: float = 64


def sentence_ends(vocabulary: str) -> np.ndarray:
    """For every token id, whether a sentence may end with it."""
    ids = json.loads(vocabulary)["model"]["vocab"]
    ends = np.zeros(max(ids.values()) + 1, bool)
    ends[[number for token, number in ids.items() if re.search(r"[.!?]['\")\]]*</w>$", token)]] = True
    return ends


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of ``ids`` may be cut, its beginning and end included, and the price of each cut."""
    price = np.full(len(ids) + 1, np.inf)
    price[1:][ends_sentence[ids]] = costs.document_cut
    price[0] = price[doc_ends] = 0
    sure = np.flatnonzero(price < np.inf)
    more = np.diff(sure) // _RUN_ON
    steps = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    run_on = np.repeat(sure[:-1], more) + _RUN_ON * steps
    price[run_on] = np.minimum(price[run_on], costs.sentence_cut)
    places = np.flatnonzero(price < np.inf)
    return places, price[places]


def choose_cuts(places: np.ndarray, prices: np.ndarray, capacity: int, sequence_cost: float = 0) -> np.ndarray:
    """The cheapest of ``places`` to cut at, from the first to the last one, with at most ``capacity`` tokens between two.

    A sequence costs its padding up to ``capacity``, none if its length is a
    power of two, ``sequence_cost`` and the price of the cut that ends it.  No
    two neighbouring places may lie further apart than ``capacity``.
    """
    # Places that lie a power of two before each place.
    number = np.full(places[-1] + 1, -1)
    number[places] = np.arange(len(places))
    before = places[:, None] - (1 << np.arange(capacity.bit_length()))
    exact = np.where(before >= 0, number[np.maximum(before, 0)], -1)
    row, column = np.nonzero(exact >= 0)
    starts = np.searchsorted(row, np.arange(len(places) + 1)).tolist()
    exact, spots, prices = exact[row, column].tolist(), places.tolist(), (prices + sequence_cost).tolist()

    best, back = [0.0] * len(spots), [0] * len(spots)
    queue: deque[tuple[float, int]] = deque()
    for end in range(1, len(spots)):
        # Of two starts the later one wins for good once it is as cheap, padding included.
        spot, last = spots[end], end - 1
        value = best[last] + spots[last]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, last))
        while spots[queue[0][1]] < spot - capacity:
            queue.popleft()
        cost, start = queue[0]
        cost += capacity - spot
        for other in exact[starts[end]:starts[end + 1]]:
            if best[other] < cost:
                cost, start = best[other], other
        best[end], back[end] = cost + prices[end], start
    cuts = [len(spots) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def pack_in_order(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, costs: Costs = Costs(), with_ids: bool = False) -> DataFrame:
    """Pack the tokens of every text of ``docs`` (doc_id, text), each closed by ``end_id``, in the order of the rows.

    One row for each piece of a document: doc_id, start (the document's tokens
    before it), length, ids_crc32 (over little-endian 32-bit ids), doc_tokens,
    sequence_id, offset in the sequence and, on request, the ids themselves.
    ``vocabulary`` must drop white space and mark the ends of words.

    Every partition of ``docs`` is packed by itself as it is read, so nothing is
    shuffled and only a partition's last sequence ends early.  Cuts are chosen
    for about 262,144 tokens at a time; the last sequences of such a block are
    chosen again with the next one.  A null or empty text holds the end id
    alone, repeated rows are packed as often as they come, other columns are
    ignored and no rows give no rows.
    """
    fields = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + (", ids array<int>" if with_ids else ""))

    def cut(held: list[tuple], first_sequence: int, ends_sentence: np.ndarray, final: bool) -> tuple[pa.RecordBatch, int, list[tuple]]:
        """Pack the ``held`` (doc_id, tokens gone, ids): the pieces, the sequences made, and what is left for later."""
        ids = np.concatenate([rest for _, _, rest in held])
        doc_ends = np.cumsum([len(rest) for _, _, rest in held])
        cuts = choose_cuts(*cut_places(ids, doc_ends, ends_sentence, costs), capacity, costs.sequence)
        if not final:
            cuts = cuts[:max(1, len(cuts) - _OPEN_SEQUENCES)]
        edges = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
        begin, end = edges[:-1], edges[1:]
        doc, sequence = np.searchsorted(doc_ends, begin, "right"), np.searchsorted(cuts, begin, "right") - 1
        gone, sizes = np.array([gone for _, gone, _ in held]), np.diff(doc_ends, prepend=0)
        raw = memoryview(ids.tobytes())
        columns = [pa.array([held[n][0] for n in doc.tolist()], pa.int64()), pa.array(gone[doc] + begin - (doc_ends - sizes)[doc]), pa.array(end - begin),
                   pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64()),
                   pa.array((gone + sizes)[doc]), pa.array(first_sequence + sequence), pa.array(begin - cuts[sequence])]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[:cuts[-1]].astype(np.int32))))
        open_doc = int(np.searchsorted(doc_ends, cuts[-1], "right"))
        left = held[open_doc:]
        if left:
            doc_id, before, rest = left[0]
            done = int(cuts[-1] - (doc_ends - sizes)[open_doc])
            left[0] = (doc_id, before + done, rest[done:])
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in fields.split(", ")]), len(cuts) - 1, left

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ends_sentence, end = spaceless_encoder(vocabulary), sentence_ends(vocabulary), np.array([end_id], "<u4").tobytes()
        held, size, sequence = [], 0, TaskContext.get().partitionId() << 33
        for batch in (part for whole in batches for part in blocks(whole)):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text"))):
                held.append((doc_id, 0, np.frombuffer(ids + end, "<u4")))
                size += len(held[-1][2])
                if size >= _BLOCK_TOKENS:
                    pieces, made, held = cut(held, sequence, ends_sentence, final=False)
                    sequence, size = sequence + made, sum(len(rest) for _, _, rest in held)
                    yield pieces
        if held:
            yield cut(held, sequence, ends_sentence, final=True)[0]

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, fields)
