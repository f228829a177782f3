"""Best-fit packing of tokenized documents into training sequences of one fixed length.

Pieces are range-sorted by length.  Pieces of one length are interchangeable,
as are sequences with one amount of free room, so a sweep works on runs of
equals: from the longest run down, each run is matched with its successor, the
smallest gaps that hold it.  Where pieces contend for a gap, their rank in the
sorted order decides.  The gaps shrink and the next run follows.  The runs and
their matches number at most the square of the sequence length, however large
the corpus is; the pieces themselves stay distributed and look up their place
by rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.tables import settle
from hourglass.llm.tokens import encoder
from hourglass.session import ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut the tokens of every text of ``docs`` (doc_id, text), closed by ``end_id``, into pieces of at most ``capacity``.

    Only documents longer than a sequence are cut; their first piece takes the
    odd rest.  A null or empty text is one piece that holds the end id.  Rows
    come back as often as they are given; other columns are ignored.
    """
    def cut(batches):
        tokens, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 500):
                out = []
                for doc, found in zip(batch.column("doc_id")[first:first + 500], tokens.encode(batch.column("text")[first:first + 500])):
                    ids = memoryview(found + end)
                    size, doc = len(ids) // 4, doc.as_py()
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    out += [(doc, n, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def match_runs(runs: dict[int, int], capacity: int) -> np.ndarray:
    """Match runs of equal lengths (length: number) with gaps, longest first, each piece to the smallest gap that holds it.

    Rows, in ascending order of length and rank: first piece of the match in
    that order, its first sequence, pieces for each sequence, tokens already
    in those sequences.
    """
    first_of = dict(zip(sorted(runs), np.cumsum([0, *(runs[n] for n in sorted(runs))]).tolist()))
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences, matches = 0, []
    for length in sorted(runs, reverse=True):
        piece, left = first_of[length], runs[length]
        for gap in range(length, capacity + 1):
            each = gap // length
            while left and (gaps[gap] or gap == capacity):
                wanted = -(-left // each)
                if gap == capacity:
                    sequence, n = sequences, wanted
                    sequences += wanted
                else:
                    sequence, n = gaps[gap].pop()
                used = min(n, wanted)
                if n > used:
                    gaps[gap].append((sequence + used, n - used))
                placed = min(left, used * each)
                matches.append((piece, sequence, each, capacity - gap))
                full, rest = divmod(placed, each)
                gaps[gap - each * length].append((sequence, full)) if full else None
                gaps[gap - rest * length].append((sequence + full, 1)) if rest else None
                piece, left = piece + placed, left - placed
            if not left:
                break
    return np.array(sorted(matches), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place ``pieces`` (any columns, among them doc_id, piece and length) into as few sequences as best fit needs.

    Adds sequence_id and offset, in place of columns so named, and drops one named rank; the pieces of a sequence follow each other
    without a gap from offset 0.  Every length must lie between 1 and
    ``capacity``.  No pieces give no rows.
    """
    pieces = pieces.drop("rank", "sequence_id", "offset")
    pieces = settle(pieces, "pieces")
    names, order = pieces.columns, ["length", "doc_id", "piece"]
    ranked = settle(pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("rank", F.monotonically_increasing_id()), "ranked_pieces")
    # The rank holds the number of the range above its lowest 33 bits: one row for each length in each range.
    found = (ranked.groupBy("length", F.shiftright("rank", 33).alias("range"))
             .agg(F.min("rank").alias("first"), F.count("*").alias("n")).orderBy("length", "range").collect())
    runs: dict[int, int] = defaultdict(int)
    for row in found:
        runs[row.length] += row.n
    if runs and not 1 <= min(runs) <= max(runs) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    matches = match_runs(runs, capacity)
    keys = np.array([(row.first, row.length) for row in found], np.int64).reshape(-1, 2)
    before = np.cumsum([0, *(row.n for row in found)])[:-1]
    by_rank = np.argsort(keys[:, 0])

    def place(batches):
        firsts = keys[by_rank, 0]
        for batch in batches:
            rank, length = batch.column("rank").to_numpy(), batch.column("length").to_numpy()
            run = by_rank[np.searchsorted(firsts, rank, "right") - 1]
            piece = before[run] + rank - keys[run, 0]
            match = matches[np.searchsorted(matches[:, 0], piece, "right") - 1]
            sequence, place = np.divmod(piece - match[:, 0], match[:, 2])
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(match[:, 1] + sequence), pa.array(match[:, 3] + place * length)],
                [*names, "sequence_id", "offset"])

    ship_package(pieces.sparkSession)
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return ranked.mapInArrow(place, T.StructType([*pieces.schema.fields, *added]))
