"""Benchmark passages in training text, found with the Wu-Manber search.

Words are the letters of the search: a pattern is a window of consecutive
words of a benchmark item. A shift table, indexed by a hash of a block of
words, tells how far a search position can move without missing a pattern.
Where it says zero, a pattern may end: the block's bucket names the patterns
with that suffix, and comparing the words themselves decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.columns import LOWER_ASCII, picked, text_bytes, texts

# Digits, letters in lower case and all bytes beyond ASCII; anything else is a space.
WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in LOWER_ASCII)
SHIFT_BITS = 18
BLOCK = 3
LANE = 64
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
FOUND = "struct<n_words:bigint,spans:array<int>,items:array<string>>"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS = _powers(BASE, 2 * CHUNK_BYTES)
INVERSE_POWERS = _powers(INVERSE, 2 * CHUNK_BYTES)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _codes(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code per word that depends on its bytes alone. Of a word longer
    than a chunk the first bytes count; the comparison later sees all."""
    data, codes, first = np.frombuffer(buffer, np.uint8), np.empty(len(starts), np.uint64), 0
    ends = np.minimum(ends, starts + CHUNK_BYTES)
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + 2 * CHUNK_BYTES, side="right"))
        values = data[base:ends[last - 1]].astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * POWERS[:len(values)])])
        a, b = starts[first:last] - base, ends[first:last] - base
        codes[first:last] = (sums[b] - sums[a]) * INVERSE_POWERS[a]
        first = last
    return codes ^ (codes >> np.uint64(29))


def _blocks(codes: np.ndarray, width: int) -> np.ndarray:
    """At each word, the slot of the block of `width` words that ends there."""
    mixed = np.zeros(len(codes), np.uint64)
    for back in range(width):
        mixed[back:] = mixed[back:] + codes[:len(codes) - back] * np.uint64(pow(BASE, 2 * back + 3, 1 << 64))
    return (mixed >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


@dataclass
class Patterns:
    """The patterns of one length in words, with their shift table and buckets."""

    length: int
    shifts: np.ndarray
    buckets: dict[int, dict[bytes, list[str]]]

    @classmethod
    def of(cls, length: int, windows: dict[bytes, list[str]]) -> Patterns:
        width = min(BLOCK, length)
        shifts = np.full(1 << SHIFT_BITS, length - width + 1, np.uint8 if length < 256 else np.int32)
        buckets: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        for text, items in windows.items():
            words = text.split(b" ")
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            slots = _blocks(_codes(text, starts, ends), width)
            for at in range(width - 1, length):
                shifts[slots[at]] = min(shifts[slots[at]], length - 1 - at)
            buckets[int(slots[-1])][text] = items
        return cls(length, shifts, dict(buckets))

    def ends(self, slots: np.ndarray) -> np.ndarray:
        """Words at which a pattern may end, by skipping through lanes side by side."""
        at = np.arange(0, len(slots), LANE)
        last = np.minimum(at + LANE, len(slots))
        at = np.maximum(at, self.length - 1)
        stops = []
        while True:
            going = at < last
            at, last = at[going], last[going]
            if not len(at):
                return np.concatenate(stops) if stops else at
            shift = self.shifts[slots[at]]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)


def item_windows(items: DataFrame, width: int, id_column: str, text_column: str,
                 block_bytes: int) -> Iterator[dict[int, dict[bytes, list[str]]]]:
    """Windows by length, in blocks of items of about `block_bytes` of text, so
    that a block's tables fit in memory however large the benchmark is."""
    rows = picked(items, item_id=id_column, text=text_column)
    blocks = max(1, -(-text_bytes(rows, "text") // block_bytes))
    for block in range(blocks):
        windows: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        for item, text in part.collect():
            words = words_of((text or "").encode())
            length = min(width, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                windows[length][b" ".join(words[start:start + length])].append("" if item is None else str(item))
        yield windows


def _search(patterns: list[Patterns], buffer: bytes, offsets: np.ndarray) -> Iterator[tuple[int, tuple]]:
    """Per text of `buffer`, whose texts begin at `offsets`: its number of words,
    and hits as (first word, words, items)."""
    is_word = np.frombuffer(buffer, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, offsets)
    counts = np.diff(np.append(first, len(starts)))
    hits: dict[int, list] = defaultdict(list)
    codes = _codes(buffer, starts, ends)
    slots = {width: _blocks(codes, width) for width in {min(BLOCK, p.length) for p in patterns}}
    for p in patterns:
        own = slots[min(BLOCK, p.length)]
        ends_at = p.ends(own)
        text_of = np.searchsorted(first, ends_at, side="right") - 1
        inside = ends_at - first[text_of] >= p.length - 1
        for end, text in zip(ends_at[inside].tolist(), text_of[inside].tolist()):
            bucket = p.buckets.get(int(own[end]))
            if bucket:
                begin = end - p.length + 1
                items = bucket.get(b" ".join(buffer[starts[begin]:ends[end]].split()))
                if items:
                    hits[text].append((begin - int(first[text]), p.length, items))
    for text, count in enumerate(counts.tolist()):
        yield count, hits.get(text, ())


def _chunks(column: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts joined with a space, in chunks of about CHUNK_BYTES, and where each begins."""
    held, size = [], 0
    for text in texts(column):
        if held and size + len(text) > CHUNK_BYTES:
            yield _joined(held)
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield _joined(held)


def _joined(held: list[bytes]) -> tuple[bytes, np.ndarray]:
    return b" ".join(held).translate(WORD_BYTES), np.cumsum([0, *(len(t) + 1 for t in held[:-1])])


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans as a flat list: first word, word after the last, ..."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def occurrences(text: Column, items: DataFrame, width: int = 10, id_column: str = "item_id",
                text_column: str = "text", block_bytes: int = 32 << 20) -> Column:
    """A struct column for a text column: n_words, spans (hit words as a flat
    list of starts and ends) and items (sorted ids of items with a hit).

    A pattern is `width` consecutive words of an item, or all words of a
    shorter one. A null text has no words; items without words have no
    patterns; items that share a passage are all named. Without items nothing
    is hit.
    """
    found = F.lit(None).cast(FOUND)
    for windows in item_windows(items, width, id_column, text_column, block_bytes):
        patterns = [Patterns.of(length, held) for length, held in sorted(windows.items())]
        found = _searched(patterns)(text, found)
    return found


def _searched(patterns: list[Patterns]):
    @F.arrow_udf(FOUND)
    def searched(text: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        earlier = iter(before.to_pylist())
        for buffer, offsets in _chunks(text):
            for n_words, hits in _search(patterns, buffer, offsets):
                old = next(earlier) or {"spans": [], "items": []}
                if hits or old["items"]:
                    spans = [*zip(old["spans"][::2], old["spans"][1::2])]
                    items = set(old["items"]).union(*(i for _, _, i in hits))
                    rows.append((n_words, _merged(spans + [(s, s + n) for s, n, _ in hits]), sorted(items)))
                else:
                    rows.append((n_words, [], []))
        columns = [*zip(*rows)] or [()] * 3
        kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["n_words", "spans", "items"])

    return searched


def covered(spans: Column) -> Column:
    """Words in a flat list of spans: the ends less the starts."""
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)
