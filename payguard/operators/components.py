"""Connected components of a graph too large for one task.

Each round moves every node's links to the smallest node it can see, first
from the side of the smaller node and then of the larger. The links turn into
stars in a number of rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.session import materialize


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (big, small) after one step: of every node, all larger neighbours
    (both_ways), or the node itself and all smaller ones, link to the smallest."""
    seen = links.select(F.col("big").alias("node"), F.col("small").alias("other"))
    if both_ways:
        seen = seen.union(links.select("small", "big"))
    least = seen.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = seen.join(least, "node")
    if both_ways:
        moved = moved.filter("other > node").select("other", "least")
    else:
        moved = moved.select("other", "least").union(least.select("node", "least"))
    return moved.toDF("big", "small").filter("big != small").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, whose first two columns are
    the ends of a link; the component is its smallest node. Links with a null
    end and links of a node to itself connect nothing."""
    a, b = (F.col(name) for name in links.columns[:2])
    current = materialize(links.filter(a != b).select(
        F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct())
    state = None
    while True:
        mark = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())
        if mark == state or not mark[0]:
            break
        state = mark
        current = materialize(_toward_least(_toward_least(current, True), False))
    nodes = current.select(F.col("big").alias("node"), F.col("small").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
