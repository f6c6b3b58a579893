"""Token ids in Arrow files with rows of equal length.

`write` lays the ids of all documents end to end in ascending id order and
cuts them into rows of `length` ids, each with a mask that is false for the
padding of a file's last row. A row's place follows from its number, so any
sequence can be mapped into memory without a copy. A second, small file holds
each document's place. `read` gives the documents back from the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.columns import picked
from payguard.llm.tokenize import encoder

PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
BATCH_ROWS = 256


def row_schema(length: int, vocabulary: int) -> pa.Schema:
    """Rows of the token file; ids take two bytes where the vocabulary allows."""
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class _Rows:
    """Cuts a stream of ids into full record batches of a token file."""

    def __init__(self, writer: pa.RecordBatchFileWriter, schema: pa.Schema):
        self.writer, self.schema = writer, schema
        self.length = schema.field("ids").type.list_size
        self.kind = schema.field("ids").type.value_type
        self.parts: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.kind.to_pandas_dtype()))
        self.waiting += len(ids)
        size = BATCH_ROWS * self.length
        if self.waiting >= size:
            flat = np.concatenate(self.parts)
            whole = len(flat) // size * size
            for start in range(0, whole, size):
                self._write(flat[start:start + size], size)
            self.parts, self.waiting = [flat[whole:]], len(flat) - whole

    def close(self) -> None:
        if self.waiting:
            flat = np.concatenate(self.parts)
            padded = np.zeros(-(-len(flat) // self.length) * self.length, flat.dtype)
            padded[:len(flat)] = flat
            self._write(padded, len(flat))
        self.writer.close()

    def _write(self, flat: np.ndarray, real: int) -> None:
        mask = np.arange(len(flat)) < real
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (flat, mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the token files of all documents into a new folder under `folder`,
    which all executors must share, and return the list of files: part, path,
    n_tokens, n_docs.

    A null or empty text has the end id alone. Documents without an id come
    first; documents that share an id keep no particular order among them. An
    empty table gives no files. Each attempt of a task writes files of its own
    and only those of finished tasks are listed, so a lost executor leaves no
    half-written file in the result.
    """
    base = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    rows = picked(docs, doc_id=id_column, text=text_column)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rows, end = encoder(tokenizer), None, np.array([end_id], dtype="<u4")
        ids, counts = [], []
        for batch in batches:
            if rows is None and batch.num_rows:
                context = TaskContext.get()
                path = f"{base}/part-{context.partitionId():06d}-{context.taskAttemptId()}"
                store, place = pa.fs.FileSystem.from_uri(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                schema = row_schema(length, words.tokenizer.get_vocab_size())
                out = store.open_output_stream(f"{place}.arrow")
                rows = _Rows(pa.ipc.new_file(out, schema), schema)
            ids += batch["doc_id"].to_pylist()
            for text in batch["text"]:
                found = np.concatenate([words.encode(text.as_py() or ""), end])
                counts.append(len(found))
                rows.add(found)
        if rows is None:
            return
        rows.close()
        out.close()
        starts = np.cumsum([0, *counts[:-1]])
        with store.open_output_stream(f"{place}.docs.arrow") as out, pa.ipc.new_file(out, PLACES) as index:
            index.write_table(pa.table([pa.array(ids, pa.int64()), starts, counts], schema=PLACES), 65536)
        yield pa.RecordBatch.from_pydict({
            "part": [context.partitionId()], "path": [path], "n_tokens": [sum(counts)], "n_docs": [len(ids)]})

    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first())
    files = ordered.mapInArrow(written, "part long, path string, n_tokens long, n_docs long")
    files.write.parquet(f"{base}/files")
    return docs.sparkSession.read.parquet(f"{base}/files")


def _slices(values: pa.ipc.RecordBatchFileReader, places: pa.Table) -> Iterator[bytes]:
    """The ids of each place, in order, as little-endian unsigned 32-bit integers."""
    length = values.schema.field("ids").type.list_size
    size = BATCH_ROWS * length
    at, flat = -1, None
    for start, count in zip(places["start"].to_pylist(), places["n_tokens"].to_pylist()):
        parts = []
        while count:
            if start // size != at:
                at = start // size
                flat = values.get_batch(at)["ids"].flatten().to_numpy()
            part = flat[start % size:start % size + count]
            parts.append(part.astype("<u4").tobytes())
            start, count = start + len(part), count - len(part)
        yield b"".join(parts)


def read(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The documents of the listed token files: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                store, place = pa.fs.FileSystem.from_uri(path)
                with store.open_input_file(f"{place}.docs.arrow") as f, store.open_input_file(f"{place}.arrow") as g:
                    places, values = pa.ipc.open_file(f).read_all(), pa.ipc.open_file(g)
                    for start in range(0, places.num_rows, 512):
                        part = places.slice(start, 512)
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": part["doc_id"].combine_chunks(),
                            "start": pa.array(part["start"].to_numpy() + first),
                            "n_tokens": part["n_tokens"].combine_chunks(),
                            "ids": pa.array([*_slices(values, part)], pa.binary())})

    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
