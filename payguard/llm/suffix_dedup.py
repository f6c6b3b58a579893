"""Removing passages that an earlier document already has, byte for byte.

A passage counts from `length` bytes on. Every stretch of that length has an
anchor: the piece of `PIECE` bytes in it with the least hash. Equal stretches
have equal anchors, so only stretches whose anchor stands in several documents
can repeat, and they are compared where their anchor's key belongs.

There, stretches arrive in the order of their documents. Each batch gets a suffix
array, ordered by as many bytes as a passage needs, which is merge-scanned against
the suffix arrays of an index for stretches that smaller documents have. Then it
becomes a level of the index itself, and levels of like size are merged, so that
there are never more levels than the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.blocks import arrays, by_shard, table
from payguard.llm.columns import text_bytes, texts

PIECE = 24
CHUNK = 1 << 17
PLACE_BITS = 18
BATCH = 1 << 18
BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max

ASKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("keys", pa.binary())])
REPLIES = pa.schema([("block", pa.int32()), ("shard", pa.int32()), ("bits", pa.binary())])
PASSAGES = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("text", pa.binary()),
                      ("counts", pa.binary()), ("places", pa.binary()), ("docs", pa.binary())])
REPEATS = pa.schema([("block", pa.int32()), ("places", pa.binary()), ("counts", pa.binary())])
KEPT = pa.schema([("n_bytes", pa.int64()), ("spans", pa.list_(pa.int64())), ("kept", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


@dataclass
class Runs:
    """Neighbouring stretches with one anchor: first place, how many, anchor's key."""

    places: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> Runs:
    """The runs of all stretches of `length` bytes inside the texts of `data`,
    which end at `ends`."""
    window = length - PIECE + 1
    parts: list[tuple] = []
    low = np.uint64((1 << PLACE_BITS) - 1)
    for first in range(0, len(data) - length + 1, CHUNK):
        part = data[first:first + CHUNK + length - 1]
        words = np.zeros(len(part) - 7, "<u8")
        for shift in range(8):
            held = part[shift:shift + (len(part) - shift) // 8 * 8].view("<u8")
            words[shift::8] = held
        n = len(part) - PIECE + 1
        keys = words[:n] * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
        keys += words[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
        keys ^= keys >> np.uint64(29)
        keys += words[16:16 + n] * np.uint64(0x165667B19E3779F9)
        keys ^= keys >> np.uint64(32)
        keys *= np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
        least = (keys & ~low) | np.arange(n, dtype=np.uint64)
        step = 1
        while 2 * step <= window:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < window:
            least = np.minimum(least[:step - window], least[window - step:])
        anchors = (least & low).astype(np.int64)
        places = np.arange(first, first + len(anchors))
        text = np.searchsorted(ends, places, side="right")
        inside = places + length <= ends[np.minimum(text, len(ends) - 1)]
        anchors, places = anchors[inside], places[inside]
        if len(places):
            new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(places) != 1)) + 1
            starts = np.concatenate([[0], new])
            # Anchors have small hashes: mixed once more, they spread over all shards.
            spread = keys[anchors[starts]] * np.uint64(0x9E3779B97F4A7C15)
            parts.append((places[starts], np.diff(np.append(starts, len(places))), spread ^ (spread >> np.uint64(31))))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]
    return Runs(*columns)


class Block:
    """The texts of one block in a fixed order; of equal texts only the first is compared."""

    def __init__(self, rows: pa.Table, length: int):
        ids = [NO_ID if i is None else i for i in rows["doc_id"].to_pylist()]
        held = [*texts(rows["text"])]
        marks = [xxhash.xxh3_128_digest(t) for t in held]
        firsts: dict[bytes, int] = {}
        order, self.copies, self.sizes = [], [], [len(t) for t in held]
        for at in sorted(range(len(ids)), key=lambda i: (ids[i], marks[i])):
            if firsts.setdefault(marks[at], ids[at]) < ids[at] and len(held[at]) >= length:
                self.copies.append(at)
            else:
                order.append(at)
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.texts = [held[i] for i in order]
        self.order = order
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in self.texts]) if order else np.zeros(1, np.int64)

    def keyed(self, length: int) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray]:
        """Runs, each run's document, distinct keys, and which of those several documents here have."""
        runs = anchor_runs(self.data, self.ends, length)
        docs = self.ids[np.searchsorted(self.ends, runs.places, side="right")]
        order = np.argsort(runs.keys, kind="stable")  # documents ascend within a key
        keys = runs.keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        lasts = np.append(starts[1:], len(keys)) - 1 if len(keys) else starts
        return runs, docs, keys[starts], docs[order[starts]] != docs[order[lasts]]


class SuffixIndex:
    """Suffix arrays over one text: each level has places of the text in the order of
    the `length` bytes that start there, every distinct stretch once, and the least
    document that has it."""

    def __init__(self, data: np.ndarray, length: int):
        self.stretches = np.lib.stride_tricks.sliding_window_view(data, length)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def _strings(self, places: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.stretches[places]).view(f"S{self.stretches.shape[1]}").ravel()

    def _scan(self, strings: np.ndarray, level: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Goes through sorted strings and a level side by side. Gives, part by part,
        where in the level the strings stand or would stand, and which are there."""
        done = 0
        for start in range(0, len(level), BATCH):
            held = self._strings(level[start:start + BATCH])
            end = done + int(np.searchsorted(strings[done:], held[-1], side="right"))
            at = np.searchsorted(held, strings[done:end])
            yield slice(done, end), start + at, held[at] == strings[done:end]
            done = end
        rest = len(strings) - done
        yield slice(done, len(strings)), np.full(rest, len(level)), np.zeros(rest, bool)

    def add(self, places: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add a batch of stretches in the order of their documents, none of which is
        before any added earlier; tells which stretches a smaller document has."""
        strings = self._strings(places)
        order = np.argsort(strings, kind="stable")
        ranked = strings[order]
        first = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        suffixes, owners = places[order[first]], docs[order[first]]
        ranked, least = ranked[first], owners.copy()
        for level, level_docs in self.levels:
            for part, at, known in self._scan(ranked, level):
                least[part][known] = np.minimum(least[part][known], level_docs[at[known]])
        repeated = np.zeros(len(places), bool)
        repeated[order] = least[np.cumsum(first) - 1] < docs[order]
        self._merge(suffixes, owners)
        return repeated

    def _merge(self, places: np.ndarray, docs: np.ndarray) -> None:
        """Adds a level, merged with those before it that are not twice its size."""
        while self.levels and len(self.levels[-1][0]) < 2 * len(places):
            level, level_docs = self.levels.pop()
            found = [(at[~known], np.arange(part.start, part.stop)[~known])
                     for part, at, known in self._scan(self._strings(places), level)]
            at, new = (np.concatenate(c) for c in zip(*found))
            places, docs = np.insert(level, at, places[new]), np.insert(level_docs, at, docs[new])
        self.levels.append((places, docs))


def _repeats(passages: pa.Table, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per block, places of stretches that a smaller document has, for one shard."""
    counts, places, docs = (arrays(passages, c, k) for c, k in (("counts", "u1"), ("places", "<u4"), ("docs", "<i8")))
    blocks = np.repeat(passages["block"].to_numpy(), [len(c) for c in counts])
    data = np.frombuffer(b"".join(v.as_py() for v in passages["text"]), np.uint8)
    counts, places, docs = (np.concatenate(c) for c in (counts, places, docs))
    starts = np.cumsum(np.append(0, counts.astype(np.int64) + length - 1))[:-1]
    order = np.argsort(docs, kind="stable")
    sizes = np.cumsum(counts[order].astype(np.int64))
    index = SuffixIndex(data, length)
    for cut in np.split(order, np.searchsorted(sizes, np.arange(BATCH, sizes[-1], BATCH))):
        if not len(cut):
            continue
        n = counts[cut].astype(np.int64)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = index.add(np.repeat(starts[cut], n) + within, np.repeat(docs[cut], n))
        found, owner = (np.repeat(places[cut].astype(np.int64), n) + within)[hit], np.repeat(blocks[cut], n)[hit]
        for block in np.unique(owner):
            yield int(block), np.sort(found[owner == block])


def _ranges(places: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted places as starts and lengths of unbroken runs."""
    starts = np.flatnonzero(np.append(True, np.diff(places) != 1))
    counts = np.diff(np.append(starts, len(places)))
    return places[starts].astype("<u4").tobytes(), counts.astype("<u4").tobytes()


def _without_copies(length: int):
    """Drops texts that a smaller document of the same task has: a group of many
    copies leaves one text per task. Copies stay as rows without text."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        for batch in batches:
            kept, sizes = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                doc_id = NO_ID if doc_id is None else doc_id
                mark = xxhash.xxh3_128_digest(text)
                copy = len(text) >= length and least.get(mark, NO_ID) < doc_id
                least[mark] = min(doc_id, least.get(mark, NO_ID))
                kept.append(None if copy else text)
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["others"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array([xxhash.xxh3_64_intdigest(t or b"") >> 1 for t in kept], pa.int64())],
                ["doc_id", "others", "text", "n_bytes", "mark"])

    return reduced


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (removed bytes, as a flat
    list of starts and ends), kept (the bytes that remain, end to end), and
    others, a struct of the table's other columns.

    A byte goes when a stretch of `length` bytes around it also starts in a
    document with a smaller id. Null counts as an empty text. Rows without an id
    count as the last documents; of rows that share an id neither removes from
    the other. Matches never cross documents.
    """
    others = [docs[c] for c in docs.columns if c not in (id_column, text_column)] or [F.lit(0).alias("none")]
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), F.struct(*others).alias("others"))
    kind = rows.schema["others"].dataType.simpleString()
    blocks = max(1, -(-text_bytes(rows, "text") // BLOCK_BYTES))
    reduced = rows.mapInArrow(_without_copies(length),
                              f"doc_id long, others {kind}, text binary, n_bytes long, mark long")
    dealt = reduced.withColumn("block", F.when(F.col("text").isNull(), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
                               .otherwise(F.pmod("mark", F.lit(blocks))).cast("int")).drop("mark")

    def present(rows: pa.Table) -> pa.Table:
        return rows.filter(rows["text"].is_valid())

    def ask(rows: pa.Table) -> pa.Table:
        _, _, keys, _ = Block(present(rows), length).keyed(length)
        number = rows["block"][0].as_py()
        return table(ASKS, [(shard, number, keys[part].tobytes()) for shard, part in by_shard(keys, blocks)])

    def answer(asked: pa.Table) -> pa.Table:
        held = arrays(asked, "keys", "<u8")
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        shared = counts > 1
        shard = asked["shard"][0].as_py()
        return table(REPLIES, [(block, shard, np.packbits(shared[np.searchsorted(keys, own)]).tobytes())
                               for block, own in zip(asked["block"].to_pylist(), held)])

    def send(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return table(PASSAGES, [])
        block, number = Block(present(rows), length), rows["block"][0].as_py()
        runs, docs, keys, shared = block.keyed(length)
        bits = dict(zip(replies["shard"].to_pylist(), arrays(replies, "bits", "u1")))
        for shard, part in by_shard(keys, blocks):
            shared[part] |= np.unpackbits(bits[shard], count=part.stop - part.start).astype(bool)
        sent = np.flatnonzero(shared[np.searchsorted(keys, runs.keys)]) if len(keys) else runs.places
        sent = sent[np.argsort(runs.keys[sent], kind="stable")]
        text, out = block.data.tobytes(), []
        for shard, part in by_shard(runs.keys[sent], blocks):
            own = sent[part]
            cut = [text[a:a + n + length - 1] for a, n in zip(runs.places[own].tolist(), runs.counts[own].tolist())]
            out.append((shard, number, b"".join(cut), runs.counts[own].astype("u1").tobytes(),
                        runs.places[own].astype("<u4").tobytes(), docs[own].astype("<i8").tobytes()))
        return table(PASSAGES, out)

    def compare(passages: pa.Table) -> pa.Table:
        return table(REPEATS, [(block, *_ranges(places)) for block, places in _repeats(passages, length)])

    def cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        held = present(rows)
        block = Block(held, length)
        change = np.zeros(len(block.data) + 1, np.int32)
        for places, counts in zip(arrays(repeats, "places", "<u4"), arrays(repeats, "counts", "<u4")):
            np.add.at(change, places, 1)
            np.add.at(change, places.astype(np.int64) + counts + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        out, start = [], 0
        for text in block.texts:
            own = gone[start:start + len(text)]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            kept = block.data[start:start + len(text)][~own].tobytes() if len(edges) else text
            out.append((len(text), edges.tolist(), kept))
            start += len(text)
        out += [(block.sizes[at], [0, block.sizes[at]], b"") for at in block.copies]
        copies = rows.filter(rows["text"].is_null())
        out += [(n, [0, n], b"") for n in copies["n_bytes"].to_pylist()]
        names = pa.concat_tables([held.take(pa.array(block.order + block.copies, pa.int64())), copies])
        found = table(KEPT, out)
        return found.add_column(0, "others", names["others"]).add_column(0, "doc_id", names["doc_id"])

    replies = dealt.groupBy("block").applyInArrow(ask, _ddl(ASKS)).groupBy("shard").applyInArrow(answer, _ddl(REPLIES))
    passages = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(send, _ddl(PASSAGES))
    repeats = passages.groupBy("shard").applyInArrow(compare, _ddl(REPEATS))
    return dealt.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        cut, f"doc_id long, others {kind}, {_ddl(KEPT)}")
