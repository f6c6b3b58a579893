"""Splitting documents into shards of near-equal bytes, equal texts together.

Texts are ordered by a hash, and cells of that order hold whole groups of equal
texts. The smallest shard capacity that still allows the wanted number of
contiguous runs of cells is found by binary search: for each capacity, filling
the shards in order tells whether it suffices. Cells above a fair share get
shards of their own first, so one large group doesn't leave others uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.columns import picked

# Cells of the hash order, a table that fits in one row at any input size; and
# the buckets of a shard in which rows are numbered side by side.
CELL_BITS = 14
BUCKETS = 512


def _filled(cells: Column, capacity: Column) -> Column:
    """First cells of the shards made by filling each up to `capacity` in order."""
    start = F.struct(F.array().cast("array<long>").alias("starts"), F.lit(0).cast("long").alias("held"))

    def step(shard: Column, cell: Column) -> Column:
        full = (F.size(shard.starts) == 0) | (shard.held + cell.size > capacity)
        return F.struct(
            F.when(full, F.concat(shard.starts, F.array(cell.cell))).otherwise(shard.starts).alias("starts"),
            F.when(full, cell.size).otherwise(shard.held + cell.size).alias("held"))

    return F.aggregate(cells, start, step, lambda shard: shard.starts)


def _needed(cells: Column, capacity: Column) -> Column:
    """How many shards of `capacity` the cells fill in order."""
    start = F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("held"))

    def step(shard: Column, cell: Column) -> Column:
        full = shard.held + cell.size > capacity
        return F.struct((shard.n + full.cast("int")).alias("n"),
                        F.when(full, cell.size).otherwise(shard.held + cell.size).alias("held"))

    return F.aggregate(cells, start, step, lambda shard: shard.n)


def _cuts(sizes: DataFrame, shards: int) -> DataFrame:
    """From (cell, size): one row with the cells that get shards of their own,
    and the first cells of the other shards."""
    largest = F.reverse(F.sort_array(F.collect_list(F.struct("size", "cell"))))
    state = F.struct(F.sum("size").alias("rest"), F.lit(0).alias("alone"))

    def peel(s: Column, cell: Column) -> Column:
        own = (s.alone < shards - 1) & (cell.size * (shards - s.alone) > s.rest)
        return F.struct((s.rest - F.when(own, cell.size).otherwise(0)).alias("rest"),
                        (s.alone + own.cast("int")).alias("alone"))

    row = sizes.agg(largest.alias("cells"), state.alias("state")).select(
        "cells", F.aggregate(F.slice("cells", 1, shards), F.col("state"), peel).alias("state"))
    row = row.select(
        F.transform(F.slice("cells", F.lit(1), F.col("state.alone")), lambda c: c.cell).alias("alone"),
        F.sort_array(F.transform(F.slice("cells", F.col("state.alone") + 1, F.greatest(F.size("cells"), F.lit(1))),
                                 lambda c: F.struct(c.cell.alias("cell"), c["size"].alias("size")))).alias("cells"),
        (shards - F.col("state.alone")).alias("left"), "state.rest")
    bounds = F.struct(F.coalesce(F.array_max(F.transform("cells", lambda c: c["size"])), F.lit(0)).alias("low"),
                      F.coalesce("rest", F.lit(0).cast("long")).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.floor((b.low + b.high) / 2).cast("long")
        return F.transform(F.array(middle), lambda m: F.when(
            _needed(F.col("cells"), m) <= F.col("left"), F.struct(b.low.alias("low"), m.alias("high"))).otherwise(
            F.struct(F.least(m + 1, b.high).alias("low"), b.high.alias("high"))))[0]

    capacity = F.aggregate(F.sequence(F.lit(1), F.lit(50)), bounds, halve, lambda b: b.high)
    return row.withColumn("capacity", capacity).select("alone", _filled(F.col("cells"), F.col("capacity")).alias("starts"))


def assign(docs: DataFrame, shards: int, overhead: int = 16,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    A document's size is its text's UTF-8 bytes plus `overhead`; null counts as
    an empty text. Equal texts share a shard. Slots number a shard's documents
    from 0 without gaps. Repeated document ids keep their own slots; an empty
    table gives no rows. The largest shard is as small as the hash order
    allows, unless one group of equal texts is larger than that.
    """
    text = F.coalesce("text", F.lit(""))
    rows = picked(docs, doc_id=id_column, text=text_column).select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell"))
    cuts = _cuts(rows.groupBy("cell").agg(F.sum("size").alias("size")), shards).first()
    alone = F.array(*map(F.lit, cuts.alone)).cast("array<long>")
    later = sum([(F.col("cell") >= first).cast("int") for first in cuts.starts[1:]], F.lit(len(cuts.alone)))
    own = F.array_position(alone, F.col("cell")).cast("int")
    placed = rows.withColumn("shard", F.when(own > 0, own - 1).otherwise(later)).drop("cell")

    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id"))
    # At most shards x BUCKETS rows.
    return placed.withColumn("at", within).join(F.broadcast(counts), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("at") - 1).alias("slot"))
