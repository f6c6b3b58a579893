"""Asking questions about the whole corpus from blocks of documents.

Some operators need a fact from all documents for many pieces of a text: is
this passage elsewhere, how often did this word appear. A block of documents
asks for each distinct piece once, in one sorted array per shard of the key
space; a shard answers all blocks; the answers come back to the text. So no
task holds more than a block's text or a shard's keys, and a piece that a third
of all documents share is one key per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted 64-bit keys fall into, each an equal range of keys,
    with their part of the keys."""
    of = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    starts = np.flatnonzero(np.append(len(keys) > 0, of[1:] != of[:-1])).tolist() if len(keys) else []
    for a, b in zip(starts, [*starts[1:], len(keys)]):
        yield int(of[a]), slice(a, b)


def arrays(table: pa.Table, column: str, kind: str) -> list[np.ndarray]:
    """A binary column's values as arrays of numbers."""
    return [np.frombuffer(v.as_py(), kind) for v in table[column]]


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = [*zip(*rows)] or [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
