"""Model training helpers and model-table utilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_counts(nodes: DataFrame) -> DataFrame:
    """Split count per feature over inner nodes, ranked (ties share a rank)."""
    inner = nodes.dropDuplicates(["tree", "node"]).where(F.col("feature").isNotNull())
    c = inner.groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    return c.withColumn("rank", F.rank().over(Window.orderBy(F.desc("splits"))).cast("int"))
