"""Language identification by cross-parsing entropy.

Each language is known by a sample of its text, held as a suffix automaton.  A
text is parsed from left to right into the longest phrases that occur in the
sample.  A sample of the right language offers long phrases, so few are needed;
a phrase costs as many bits as it takes to point into the sample, and the
language with the fewest bits wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import blocks, text_bytes
from hourglass.session import ship_package

UNDETERMINED = "und"
_STRIP = 256
_SPACE = 32
_PAD = 0
_LETTER = np.array([c if c >= 128 or chr(c).isalpha() else _SPACE for c in range(256)], np.uint8)


@dataclass
class Languages:
    """Parsing tables of all languages in one array.

    codes maps a byte to its column; moves[state, column] is twice the next
    state, plus 1 where a new phrase begins.
    """

    names: list[str]
    codes: np.ndarray
    moves: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters as bytes, with one space for any run of other characters."""
    raw, ends = text_bytes(pc.utf8_lower(texts))
    letters = _LETTER[raw]
    kept = letters != _SPACE
    kept[1:] |= letters[:-1] != _SPACE
    return letters[kept], np.concatenate([[0], np.cumsum(kept)])[ends]


def _suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``sample``; state 0 is the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in sample:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = moves[state][symbol]
        if length[target] != length[state] + 1:
            copy = len(moves)
            moves.append(dict(moves[target]))
            link.append(link[target])
            length.append(length[state] + 1)
            while state >= 0 and moves[state].get(symbol) == target:
                moves[state][symbol] = copy
                state = link[state]
            link[target] = copy
            target = copy
        link[new] = target
    return moves


def build_languages(samples: dict[str, list[str]], sample_bytes: int = 40_000) -> Languages:
    """Tables from sample texts of each language, of which ``sample_bytes`` are taken in the given order."""
    names = sorted(samples)
    texts = [_letters(pa.array([" ".join(samples[name])]))[0][:sample_bytes] for name in names]
    used = np.unique(np.concatenate([*texts, np.array([_SPACE], np.uint8)]))
    codes = np.full(256, len(used) + 1, np.int64)
    codes[used] = np.arange(1, len(used) + 1)
    tables, roots, base = [], [], 0
    for text in texts:
        automaton = _suffix_automaton(codes[text].tolist())
        fresh = np.full(len(used) + 2, 2 * base + 1, np.int64)
        for code, state in automaton[0].items():
            fresh[code] = 2 * (base + state) + 1
        fresh[_PAD] = 2 * base
        table = np.tile(fresh, (len(automaton), 1))
        row, column, state = np.array([(n, c, s) for n, found in enumerate(automaton) for c, s in found.items()], np.int64).reshape(-1, 3).T
        inside = row > 0
        table[row[inside], column[inside]] = 2 * (base + state[inside])
        tables.append(table)
        roots.append(base)
        base += len(automaton)
    return Languages(names, codes, np.concatenate(tables).astype(np.int32), np.array(roots),
                     np.log2([max(2, len(text)) for text in texts]))


def learn_languages(labelled: DataFrame, sample_texts: int = 64, sample_bytes: int = 40_000) -> Languages:
    """Learn every value of lang in ``labelled`` (doc_id, text, lang) from a bounded sample.

    The sample is the document with the smallest hash from each of
    ``sample_texts`` slots, up to ``sample_bytes`` letters a language.  Rows
    without lang or text teach nothing; if there are no others, every text is
    ``und``.  Of rows that repeat an id and a lang, one is used.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang", "text")
    drawn = F.xxhash64("doc_id")
    picks = (labelled.groupBy("lang", F.pmod(drawn, F.lit(sample_texts)).alias("slot"))
             .agg(F.min_by("doc_id", drawn).alias("doc_id")).select("lang", "doc_id"))
    samples: dict[str, list[str]] = {}
    for row in labelled.join(F.broadcast(picks), ["lang", "doc_id"]).dropDuplicates(["lang", "doc_id"]).orderBy(drawn).collect():
        samples.setdefault(row.lang, []).append(row.text)
    return build_languages(samples or {UNDETERMINED: [""]}, sample_bytes)


def count_phrases(texts: pa.Array, languages: Languages) -> np.ndarray:
    """Phrases that each text needs in each language.

    Long texts are parsed in strips side by side, all of them in full; a strip's
    end closes a phrase in every language alike.
    """
    letters, ends = _letters(texts)
    sizes = np.diff(ends)
    strips = -(-sizes // _STRIP)
    first = np.concatenate([[0], np.cumsum(strips)])
    grid = np.full(first[-1] * _STRIP, _PAD, np.int64)
    grid[np.arange(len(letters)) + np.repeat(first[:-1] * _STRIP - ends[:-1], sizes)] = languages.codes[letters]
    columns = np.ascontiguousarray(grid.reshape(-1, _STRIP).T)
    width, moves = languages.moves.shape[1], languages.moves.ravel()
    state = np.repeat(languages.roots[:, None], first[-1], axis=1)
    phrases = np.zeros(state.shape, np.int64)
    for column in columns:
        step = moves[state * width + column]
        phrases += step & 1
        state = step >> 1
    total = np.concatenate([np.zeros((len(state), 1), np.int64), np.cumsum(phrases, axis=1)], axis=1)
    return (total[:, first[1:]] - total[:, first[:-1]]).T


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    The score is the language's share of the probability that the code lengths
    imply.  A text that is null or has no letter is ``und`` with score 0.  On a
    tie the first name in order wins.  Rows come back as often as they are
    given; other columns are ignored.
    """
    def label(batches):
        names = np.array(languages.names, object)
        for batch in (part for whole in batches for part in blocks(whole)):
            bits = count_phrases(batch.column("text"), languages) * languages.bits
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
            known = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            found = np.where(known, names[bits.argmin(axis=1)], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(np.where(found == UNDETERMINED, 0.0, 1 / odds.sum(axis=1)))],
                ["doc_id", "lang_pred", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double")
