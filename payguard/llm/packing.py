"""Packing documents into training sequences of a fixed length.

A worker cuts what is longer than a sequence into full sequences and collects
the rest in blocks. Each block is spread over windows by multiway number
differencing: every piece starts as a partition of its own; the two partitions
with the largest imbalance are merged so that the fullest window of one meets
the emptiest of the other, until one partition with near-equal windows is left.
Where a window exceeds the length, one more window is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from payguard.llm.columns import picked
from payguard.llm.tokenize import encoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
# Sequence ids hold the task's number above this many bits.
TASK_BITS = 33


def near_equal_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of `sizes` spread over `windows` with near-equal sums.

    A partition holds (sum above its emptiest window, indices) per window that
    is not at that minimum; missing windows are at it.
    """
    heap = [(-size, at, [(size, [at])]) for at, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        a = a + [(0, [])] * (windows - len(a)) if len(a) + len(b) > windows else a
        if len(a) == windows:  # the fullest windows of b meet the emptiest of a
            kept = windows - len(b)
            met = [(x + y, i + j) for (x, i), (y, j) in zip(a[kept:], reversed(b))]
            merged = a[:kept] + met
        else:
            merged = a + b
        merged.sort(key=lambda w: -w[0])
        if len(merged) == windows and merged[-1][0]:
            least = merged[-1][0]
            merged = [(size - least, held) for size, held in merged]
        spread = merged[0][0]
        tie += 1
        heapq.heappush(heap, (-spread, tie, merged))
    return [held for _, held in heap[0][2]] if heap else []


def fitted_windows(sizes: list[int], length: int) -> list[list[int]]:
    """The near-equal windows of the fewest found that all fit in `length`."""
    windows = max(1, -(-sum(sizes) // length))
    while True:
        found = near_equal_windows(sizes, windows)
        if all(sum(sizes[i] for i in held) <= length for held in found):
            return found
        windows += 1


class _Packer:
    """Packs one task's documents; sequence ids are unique over all tasks."""

    def __init__(self, length: int, windows: int, slack: int, first_sequence: int):
        self.length, self.room = length, windows * (length - slack)
        self.next_sequence = first_sequence
        self.block: list[tuple] = []
        self.held = 0
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self._sequence([(doc_id, start, ids[start:start + self.length], total)])
            start += self.length
        while start < total:
            piece = ids[start:start + self.room - self.held]
            self.block.append((doc_id, start, piece, total))
            self.held += len(piece)
            start += len(piece)
            if self.held == self.room:
                self.close()

    def close(self) -> None:
        """Spread the collected pieces over windows."""
        for held in fitted_windows([len(piece[2]) for piece in self.block], self.length):
            if held:
                self._sequence([self.block[i] for i in held])
        self.block, self.held = [], 0

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def taken(self) -> pa.RecordBatch:
        columns = [*zip(*self.done)] or [()] * 7
        self.done = []
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096,
         id_column: str = "doc_id", text_column: str = "text",
         windows: int = 128, slack: int = 16) -> DataFrame:
    """Pieces of all documents, laid out in sequences of at most `length` ids.

    A document's ids are those of its whole text followed by `end_id`; a null
    or empty text has the end id alone. Returns one row per piece: doc_id,
    start (the document's ids before it), length, ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id and offset in that sequence.
    Equal texts and repeated document ids are packed like any others; an empty
    table gives no rows. There is no shuffle: each task packs the rows it
    reads, in blocks of `windows` windows filled up to `slack` ids each.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        packer = _Packer(length, windows, slack, TaskContext.get().partitionId() << TASK_BITS)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    packer.add(doc_id, np.concatenate([words.encode(text or ""), end]))
                yield packer.taken()
        packer.close()
        yield packer.taken()

    return picked(docs, doc_id=id_column, text=text_column).mapInArrow(packed, PIECES)
