"""SentencePiece ids of whole texts, from a table of last tokens per prefix.

A model of the merge type repeatedly joins the best-scored neighbours. Every
prefix of the result is itself what the model makes of that prefix, so each
prefix of a text has one last token: the one that ends there and may follow the
last token of the prefix before it. An automaton names the tokens that end at a
position, a test of the two tokens alone decides whether they may stand side by
side, and the ids are read off the table from the end.

No token reaches over the start of a word, so the table is made per word, and
words that repeat are looked up.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
CUT = "\x00"
NEVER = float("-inf")
REMEMBERED_PAIRS = 1_000_000


class PieceEncoder:
    """Encodes texts with the merge-type SentencePiece model at `path`.

    `remembered` bounds the words kept in memory; others are encoded each time
    they appear, with the same result.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        rules = model.normalizer_spec
        kinds = type(model.pieces[0])
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces)
                or model.trainer_spec.treat_whitespace_as_suffix or not model.trainer_spec.byte_fallback
                or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError("the model must be of the merge type, keep texts as they are and fall back to bytes")
        self.bytes = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.pieces = [p.piece for p in model.pieces]
        self.growth = [self._grown(p) if p in self.scores else [] for p in self.pieces]
        self.tokens = ahocorasick.Automaton()
        self.letters = {p: i for i, p in enumerate(self.pieces) if p in self.scores and len(p) == 1}
        for number, piece in enumerate(self.pieces):
            if piece in self.scores and len(piece) > 1 and self.growth[number][-1][1] == piece:  # merging can make it
                self.tokens.add_word(piece, (number, len(piece)))
        self.tokens.make_automaton()
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("a token of the model reaches over the start of a word")
        # What no longer token contains stands alone, and so bounds words as spaces do.
        inner = re.escape("".join({c for p in self.scores if len(p) > 1 for c in p if c != SPACE}))
        self.words = re.compile(f"{SPACE}+[{inner}]*|[{inner}]+|[^{SPACE}{inner}]")
        self.lines_stand_alone = "\n" not in inner
        self.remembered = remembered
        self.known: dict[str, tuple[int, ...]] = {}
        self.fits: dict[int, bool] = {}

    def _grown(self, token: str) -> list[tuple[float, str, str]]:
        """How merging makes a token out of its characters: before each merge its
        score and the outermost parts, at the end the parts that remain."""
        parts, states = [*token], []
        while True:
            found = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(found, default=NEVER)
            states.append((best, parts[0], parts[-1]))
            if best == NEVER:
                return states
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are side by side: no merge over their
        border comes before the merges inside them that use up its parts. Of
        equal scores the leftmost comes first."""
        first, second, i, j = self.growth[left], self.growth[right], 0, 0
        while True:
            (a, _, end), (b, start, _) = first[i], second[j]
            across = self.scores.get(end + start, NEVER)
            if across > a and across >= b:
                return False
            if a == b == NEVER:
                return True
            if a >= b:
                i += 1
            else:
                j += 1

    def last_tokens(self, word: str) -> list[int]:
        """The id of the last token of every prefix but the empty one: a longer token
        that fits, else the last character; -1 where that is no token."""
        last, done, fits, size = [self.letters.get(c, -1) for c in word], -1, self.fits, len(self.pieces)
        for end, (token, length) in self.tokens.iter(word):
            if end == done:
                continue
            before = last[end - length] if length <= end else -1
            if before >= 0:
                pair = before * size + token
                fit = fits.get(pair)
                if fit is None:
                    fit = self.fit(before, token)
                    if len(fits) < REMEMBERED_PAIRS:
                        fits[pair] = fit
                if not fit:
                    continue
            last[end], done = token, end
        return last

    def _word(self, word: str) -> tuple[int, ...]:
        last, end, found = self.last_tokens(word), len(word) - 1, []
        while end >= 0:
            token = last[end]
            if token >= 0:
                found.append(token)
                end -= len(self.pieces[token])
            else:
                found += [self.bytes[f"<0x{b:02X}>"] for b in reversed(word[end].encode())]
                end -= 1
        found.reverse()
        return tuple(found)

    def _words(self, text: str) -> list[str]:
        if CUT in text or SPACE + SPACE in text:
            return self.words.findall(text)
        text = text.replace(SPACE, CUT + SPACE)
        if self.lines_stand_alone:
            text = text.replace("\n", f"{CUT}\n{CUT}")
        return text.split(CUT)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without marks for its begin and end."""
        if not text:
            return np.empty(0, np.int32)
        words = self._words(SPACE + text.replace(" ", SPACE))
        found = [*map(self.known.get, words)]
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    found[at] = self.known.get(words[at]) or self._word(words[at])
                    if len(self.known) < self.remembered:
                        self.known[words[at]] = found[at]
        return np.fromiter(chain.from_iterable(found), np.int32)


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a model file, loaded once."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode(text: Column, path: str) -> Column:
    """The SentencePiece ids of a text column, an empty list for null and for
    empty texts. Texts are encoded whole, however long."""

    @F.arrow_udf("array<int>")
    def encoded(column: pa.Array) -> pa.Array:
        found = [encoder(path).encode(value.as_py() or "") for value in column]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*found, np.empty(0, np.int32)]))

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text that a column of id lists stands for; null counts as an empty list."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        library, numbers = encoder(path).library, column.flatten().to_numpy()
        ends = np.cumsum([0, *pc.list_value_length(column).fill_null(0).to_pylist()]).tolist()
        return pa.array([library.decode(numbers[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return decoded(ids)
