"""Fuzzy search for short license notices in whole texts.

A notice of which at most k characters are wrong still holds one of its k + 1
parts unharmed.  Exact search for these parts finds the few places worth a
look, and bounded-error matching by the regex library settles them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import ship_package

#: Exact phrases that every scan counts, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, found like those above with small errors.
FURTHER = {
    "released under the mit license": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase, its label and the number of wrong characters allowed: one in ten."""

    phrase: str
    label: str

    @property
    def errors(self) -> int:
        return len(self.phrase) // 10

    def parts(self) -> list[tuple[int, str]]:
        """The phrase cut into one part more than errors are allowed, with each part's place."""
        cuts = [len(self.phrase) * n // (self.errors + 1) for n in range(self.errors + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


@dataclass(frozen=True)
class Span:
    """A notice found in a text: its words from ``first`` to before ``last``, and its wrong characters."""

    notice: Notice
    first: int
    last: int
    errors: int


class Scanner:
    """Finds the spans of all notices in a text."""

    def __init__(self, notices: dict[str, str]):
        parts: dict[str, list[tuple[Notice, int]]] = {}
        self.patterns = {}
        for notice in (Notice(*item) for item in notices.items()):
            self.patterns[notice] = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice.phrase)}){{e<={notice.errors}}}(?= )")
            for place, part in notice.parts():
                parts.setdefault(part, []).append((notice, place))
        self.seeds = ahocorasick.Automaton()
        for part, owners in parts.items():
            self.seeds.add_word(part, (len(part), owners))
        self.seeds.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[Span]]:
        """The number of words of ``text`` and the notices in it, in order of phrase and place."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
        plain = " " + b" ".join(words).decode("utf-8", "surrogatepass") + " "
        found: dict[Notice, dict[int, tuple[int, int]]] = {}
        looked = set()
        for end, (size, owners) in self.seeds.iter(plain):
            for notice, place in owners:
                start = end + 1 - size - place - notice.errors - 1
                if (notice, start) not in looked:
                    looked.add((notice, start))
                    stop = start + len(notice.phrase) + 2 * notice.errors + 2
                    if match := self.patterns[notice].search(plain, max(0, start), stop):
                        found.setdefault(notice, {})[match.start()] = (match.end(), sum(match.fuzzy_counts))
        spans: list[Span] = []
        for notice, places in found.items():
            best: list[tuple[int, int, int]] = []
            for start, (stop, errors) in sorted(places.items()):
                if best and start < best[-1][1]:
                    if errors >= best[-1][2]:
                        continue
                    best.pop()
                best.append((start, stop, errors))
            word, at = -1, 0
            for start, stop, errors in best:
                word, at = word + plain.count(" ", at, start), start
                spans.append(Span(notice, word, word + plain.count(" ", start, stop) + 1, errors))
        return len(words), sorted(spans, key=lambda span: (span.notice.phrase, span.first))


@lru_cache(maxsize=4)
def scanner(notices: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(notices))


_SPANS = "array<struct<phrase string, label string, first_word long, end_word long, errors int>>"


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Search every whole text of ``docs`` (doc_id, text): doc_id, n_words, spans.

    ``notices`` maps a phrase in lower case to its label.  A span names the
    phrase, its label, its first word, the word after its last, and the number
    of wrong characters.  Null and empty texts have no words and no spans.  Of
    overlapping finds of one phrase the one with fewest errors counts.  Rows
    come back as often as they are given; other columns are ignored.
    """
    chosen = tuple((notices or {**BASE, **FURTHER}).items())

    def search(batches):
        scan = scanner(chosen).scan
        kind = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                                   ("end_word", pa.int64()), ("errors", pa.int32())]))
        for batch in batches:
            found = [scan(text.as_py()) for text in batch.column("text")]
            spans = [[{"phrase": s.notice.phrase, "label": s.notice.label, "first_word": s.first, "end_word": s.last,
                       "errors": s.errors} for s in spans] for _, spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(spans, kind)], ["doc_id", "n_words", "spans"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, n_words long, spans {_SPANS}")
