"""Near-duplicates by SimHash fingerprints, compared exactly in tiles.

Fingerprints within the radius agree fully in at least two of radius + 2 bit
segments, so rows that share two segments are brought together. There, sorted
runs are compared tile against tile with exclusive-or and bit counts; tiles
whose bit counts differ by more than the radius are skipped. A tile yields a
few links that connect what it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.columns import LOWER_ASCII, picked, texts
from payguard.operators.components import connected_components
from payguard.session import materialize

TILE = 512
# Rows that share two segments beyond this many are compared in parts.
GROUP_ROWS = 20_000
SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """Bits set in over half the hashes of all word windows, repeats included."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    code = xxhash.xxh64_intdigest
    ends = ends.tolist()[min(width, len(words)) - 1:]
    hashes = np.array([code(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * votes > len(hashes)).tolist())


def fingerprints(text: Column, width: int = 4) -> Column:
    """The 64-bit fingerprint of a text column; zero for null and texts without words."""

    @F.arrow_udf("long")
    def computed(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, width) for t in texts(column)], np.uint64)
        return pa.array(found.view(np.int64))

    return computed(text)


def _segment_pairs(code: Column, radius: int) -> Column:
    """One key per two of radius + 2 segments of the fingerprint."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def _tile_links(keys: np.ndarray, codes: np.ndarray, nodes: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Links between rows of equal keys; rows are sorted by key and bit count."""
    counts = np.bitwise_count(codes).astype(np.int16)
    for a in range(0, len(keys), TILE):
        b = min(a + TILE, len(keys))
        for c in range(a, len(keys), TILE):
            d = min(c + TILE, len(keys))
            if keys[c] > keys[b - 1]:
                break
            if keys[a] == keys[d - 1] and counts[c] - counts[b - 1] > radius:
                break
            near = np.bitwise_count(codes[a:b, None] ^ codes[None, c:d]) <= radius
            near &= keys[a:b, None] == keys[None, c:d]
            x, y = np.nonzero(near)
            x, y = x + a, y + c
            x, y = x[x < y], y[x < y]
            if not len(x):
                continue
            label = np.arange(a, d) if c == a else np.concatenate([np.arange(a, b), np.arange(c, d)])
            x, y = x - a, y - a if c == a else y - c + b - a
            least = np.arange(len(label))
            while True:
                before = least.copy()
                np.minimum.at(least, y, least[x])
                np.minimum.at(least, x, least[y])
                if (before == least).all():
                    break
            moved = np.flatnonzero(least != np.arange(len(label)))
            yield np.stack([nodes[label[moved]], nodes[label[least[moved]]]])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Key, code and node of rows sorted by key, in runs that hold all rows of their keys."""
    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        if batch.num_rows:
            held = [np.concatenate([h, batch[name].to_numpy()]) for h, name in zip(held, ("key", "code", "node"))]
            ready = np.searchsorted(held[0], held[0][-1])
            yield [h[:ready] for h in held]
            held = [h[ready:] for h in held]
    yield held


def links(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between nodes that connect all distinct fingerprints within
    `radius` bits of each other. `codes` has one row per fingerprint: code, node."""
    keyed = codes.withColumn("key", F.explode(_segment_pairs(F.col("code"), radius)))
    large = keyed.groupBy("key").count().filter(F.col("count") > GROUP_ROWS).select(
        "key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    dealt = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.greatest(own, other) * F.col("parts") + F.least(own, other))
    dealt = dealt.withColumn("part", F.explode(pairs)).select(
        F.xxhash64("key", "part").alias("key"), "code", "node", F.bit_count("code").alias("bits"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, codes, nodes in _whole_keys(batches):
            for a, b in _tile_links(keys, codes.view(np.uint64), nodes, radius):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, text_mark (a hash of its text), code (its
    fingerprint), group (the smallest fingerprint reachable over links of at most
    `radius` differing bits) and component_id, the smallest id in that group.

    Texts without words have fingerprint zero and are linked like any others.
    Rows without an id are left out. Rows that repeat an id are rows of their own,
    linked by their texts alone. An empty table gives no rows.
    """
    rows = picked(docs, doc_id=id_column, text=text_column).filter("doc_id is not null")
    coded = materialize(rows.select("doc_id", F.xxhash64("text").alias("text_mark"),
                                    fingerprints(F.col("text"), width).alias("code")))
    codes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("least")).withColumn("node", F.col("code")))
    found = connected_components(links(codes.select("code", "node"), radius))
    grouped = codes.join(found, "node", "left").select("code", "least", F.coalesce("component", "code").alias("group"))
    reached = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group")
    return coded.join(reached, "code").select("doc_id", "text_mark", "code", "group", "component_id")
