"""Small helpers shared by the operators that read text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def picked(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, renamed. Other columns of `df`, whatever their
    names, never meet the operator's own columns."""
    return df.select(*[df[source].alias(name) for name, source in columns.items()])


def texts(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each value; null counts as empty."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(binary):
        yield value.as_py() or b""


def text_bytes(df: DataFrame, column: str) -> int:
    """UTF-8 bytes of a text column over the whole table."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def block_of(column: Column, blocks: int) -> Column:
    """An even spread of rows over `blocks` blocks by a hash of the id."""
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
