"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII
characters; case does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODES = np.arange(256)
_IS_WORD = (_CODES >= 128) | np.isin(_CODES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BACK: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(max(size, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` end to end, and where each text begins, with the end last; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and ends[-1] > ends[0] else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text, which bounds memory and fits the cache."""
    texts = batch.column(column)
    total = np.cumsum(np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1))
    first = 0
    while first < len(batch):
        reached = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, reached + size, "right")))
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """Hashes of all words of some texts; text i holds those from ends[i] to ends[i + 1]."""

    hashes: np.ndarray
    ends: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))

    def shingles(self, size: int = 5) -> Words:
        """Hashes of every ``size`` words in a row; a shorter text has one shingle of all its words."""
        n = len(self.hashes)
        counts = np.diff(self.ends)
        left = np.repeat(self.ends[1:], counts) - np.arange(n)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += np.where(left > k, padded[k:k + n], 0) * np.uint64(pow(_BASE, 2 * k + 1, 2**64))
        kept = (left >= size) | (left == np.repeat(counts, counts))
        return Words(mix(total[kept]), np.concatenate([[0], np.cumsum(kept)])[self.ends])


def hash_words(texts: pa.Array, beginning: int | None = None) -> Words:
    """The words of ``texts``, or only the ``beginning`` of each in bytes; a null text has none."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    if not len(raw):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = _IS_WORD[raw]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~fresh[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~fresh[1:]
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    if beginning:
        last = np.minimum(last, first + beginning - 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * _power_table(_BASE, len(raw)))])
    hashes = (sums[last + 1] - sums[first]) * _power_table(_BACK, len(raw))[first]
    return Words(mix(hashes), np.searchsorted(first, bounds))


def hash_phrase(phrase: str) -> np.ndarray:
    """The word hashes of one phrase."""
    return hash_words(pa.array([phrase])).hashes
