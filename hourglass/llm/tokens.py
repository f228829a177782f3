"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CUT = re.compile(r"(?<=\S) (?=\S)")
# A space at the end of a text or beside other white space, which begins no piece of its own.
_LOOSE = r" $| [\s\x0B\x1C-\x1F\x{85}\p{Z}]|[\s\x0B\x1C-\x1F\x{85}\p{Z}] "
_MARKS = ".,;:!?%&$#*"
_CACHED_WORDS = 1_600_000


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, read where the job starts so that workers need no copy of the file.

    ``name`` is the file's name in the folder TOKENIZER_DIR where no ``path`` is given.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids; maps a word after a space, or one with the line break before it, to its ids.

    A byte-level vocabulary begins a new piece at every single space between two
    other characters.  Texts are cut there and each distinct word is encoded
    once per worker, with the same ids as the whole text at a third of the time.
    Other kinds of vocabulary encode whole texts.  Strings of special tokens in
    a text are ordinary text.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        rules = json.loads(vocabulary)
        split = rules["pre_tokenizer"] or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not rules["normalizer"])
        self.marks: dict[str, bytes] = {}
        # Byte-level vocabularies write a byte as its Latin-1 character if that is printable, else as one from 256 on.
        hidden = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173)]
        self.letters = "".join(chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # A line break between two words and marks after a letter begin new pieces too.
        line = word.find("\n", 1)
        if line > 0 and not word[line - 1].isspace() and not word[line + 1:line + 2].isspace() and line + 1 < len(word):
            return self[word[:line]] + self[word[line:]]
        bare = word.rstrip(_MARKS)
        if bare != word and bare[-1:].isalpha():
            marks = word[len(bare):]
            ids = self[bare] + (self.marks.get(marks) or self.marks.setdefault(marks, self._ids(marks)))
        elif word.isalpha():
            # One piece, so only the merges are left to do.
            found = self.merge(charmap_decode((" " + word).encode(), "strict", self.letters)[0])
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        else:
            ids = self._ids(word if word[0] == "\n" else " " + word)
        if len(word) <= 40 and len(self) < _CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of ``texts``; none for an empty or null text."""
        loose = pc.match_substring_regex(texts, _LOOSE)
        for text, odd in zip(texts, loose):
            text = text.as_py()
            if not text:
                yield b""
            elif not self.by_word:
                yield self._ids(text)
            else:
                first, *words = _CUT.split(text) if odd.as_py() else text.split(" ")
                yield self._ids(first) + b"".join(map(self.__getitem__, words))


class SpacelessEncoder(dict):
    """Encodes texts by a vocabulary that drops white space, ignores case and splits letters from marks; maps words to their ids.

    No piece crosses white space, so each distinct word is encoded once per
    worker, with the same ids as in the whole text.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(_MARKS)
        # Some capitals end in a mark once they are lower-cased.
        if bare != word and bare[-1:].lower()[-1:].isalpha():
            ids = self[bare] + self[word[len(bare):]]
        elif word.isascii() and word.isalpha():
            found = self.merge(word.lower())
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        else:
            ids = self._ids(word)
        if len(word) <= 40 and len(self) < _CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of ``texts``; none for an empty or null text."""
        # These control characters end words for Python but are marks to the vocabulary.
        for text, odd in zip(texts, pc.match_substring_regex(texts, r"[\x1C-\x1F]")):
            text = text.as_py() or ""
            yield self._ids(text) if odd.as_py() else b"".join(map(self.__getitem__, text.split()))


_encoder = lru_cache(maxsize=1)(Encoder)


def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder; it keeps its words from task to task until it is full."""
    found = _encoder(vocabulary)
    if len(found) >= _CACHED_WORDS:
        found.clear()
        found.marks.clear()
    return found


@lru_cache(maxsize=1)
def spaceless_encoder(vocabulary: str) -> SpacelessEncoder:
    """This worker's encoder for a vocabulary without white space."""
    return SpacelessEncoder(vocabulary)
