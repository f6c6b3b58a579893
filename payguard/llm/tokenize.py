"""Token ids of whole texts from a public tokenizer file.

The supported tokenizers first cut a text into words and then merge bytes
inside each word, so ids never depend on what stands beyond the nearest white
space. Words repeat far more often than texts do: each worker encodes a word
once with the `tokenizers` library and joins remembered ids from then on.
Words of plain letters and punctuation go straight to the library's merge
model; all others, and texts with unusual white space, take its full path.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np

# White space, and the mark used for cutting, that need the full path.
UNUSUAL = re.compile("[\x00\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
SPACE_RUNS = ("  ", "\n\n", " \n", "\n ")
PLAIN_WORD = re.compile("([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?|#$%&*()-]*)")
PROBE = "Plain words, né à côté.\nAND more: ones; to-"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLetters(dict):
    """The letters that stand for a character's bytes in the merge model, asked
    of the library when a character first appears."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.level.pre_tokenize_str(chr(code)))
        return self[code]


class WordEncoder:
    """Encodes texts with the tokenizer at `path`.

    Special tokens written out in a text become their ids, as by the library's
    default; with `literal` they count as ordinary text. `remembered` bounds the
    words kept in memory: later new words are encoded each time they appear, with
    the same result.
    """

    def __init__(self, path: str, remembered: int = 600_000, literal: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.written_out = () if literal else tuple(t.content for t in added)
        self.model = self.tokenizer.model
        self.folds = self.tokenizer.normalizer is not None
        self.letters = ByteLetters()
        self.remembered = remembered
        self.ids: dict[str, bytes] = {}
        self.marks = lru_cache(4096)(self._merged)
        probed = b"".join(map(self._plain, re.findall("[ \n]?[^ \n]+", PROBE)))
        self.shortcut = probed == self._full(PROBE)

    def _full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _merged(self, piece: str) -> bytes:
        found = [t.id for t in self.model.tokenize(piece.translate(self.letters))]
        return struct.pack(f"<{len(found)}I", *found)

    def _plain(self, word: str) -> bytes:
        found = PLAIN_WORD.fullmatch(word)
        if not found:
            return self._full(word)
        space, letters, marks = found.groups()
        if not letters and marks and space == " " and not self.folds:
            return self._merged(word)  # a space belongs to what follows it
        ids = self.ids.get(word[:-len(marks)]) if marks and letters else None
        if ids is None:
            if self.folds:  # white space is dropped, letters are lower-cased
                pieces = (letters.lower(),)
            else:
                pieces = (" " + letters,) if space == " " else (space, letters)
            ids = b"".join([self._merged(p) for p in pieces if p])
        return ids + self.marks(marks) if marks else ids

    def _words(self, text: str) -> list[str]:
        if not self.shortcut or UNUSUAL.search(text) or any(run in text for run in SPACE_RUNS) \
                or any(token in text for token in self.written_out):
            return [text]
        if self.folds:
            return text.split()
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit integers."""
        words = self._words(text)
        if len(words) == 1:
            return np.frombuffer(self._full(text), dtype="<u4")
        found = [*map(self.ids.get, words)]
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    found[at] = self._plain(words[at])
                    if len(self.ids) < self.remembered:
                        self.ids[words[at]] = found[at]
        return np.frombuffer(b"".join(found), dtype="<u4")


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
