"""Graph, split and fraud-pattern queries over the payment tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from payguard.operators import features as feat
from payguard.operators import graph, patterns
from payguard.plans import common
from payguard.session import shared_checkpoint_dir


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables inside the shared
    checkpoint folder of the cluster."""
    root = shared_checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need it")
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_vertices(common.clean(spark, data_dir), common.accounts(spark, data_dir))


def graph_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build the vertex and edge tables, write them and read them back."""
    clean = common.clean_table(spark, data_dir)
    v = graph.graph_vertices(clean, common.accounts(spark, data_dir))
    e = graph.graph_edges(clean, v)
    return graph.write_graph(v, e, output_folder(spark, "graph"))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_tables(spark, data_dir)[1]


def ring_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.ring_labels(common.clean(spark, data_dir), common.accounts(spark, data_dir))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean_table(spark, data_dir)
    accounts = common.accounts(spark, data_dir)
    edges = graph.graph_edges(clean, graph.graph_vertices(clean, accounts))
    return graph.degree_stats(edges, graph.ring_labels(clean, accounts))


def neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = graph_tables(spark, data_dir)
    return graph.neighbor_mean(v, e)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return graph.stratified_split(ring_labels(spark, data_dir), seed=seed)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = graph_tables(spark, data_dir)
    return graph.graph_summary(v, e, stratified_split(spark, data_dir))


def bank_shards(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return graph.bank_shards(common.accounts(spark, data_dir), ring_labels(spark, data_dir),
                             seed=seed)


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.shared_device_rings(common.clean_table(spark, data_dir))


def coordinated_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean_table(spark, data_dir)
    return patterns.coordinated_activity(clean, graph.shared_device_rings(clean))


def seeding_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.seeding_runs(common.clean_table(spark, data_dir))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.circular_transfers(common.clean_table(spark, data_dir))


def _drains(spark: SparkSession, data_dir: str):
    clean = common.clean_table(spark, data_dir)
    return patterns.drain_transfers(clean, common.swaps(spark, data_dir),
                                    feat.new_device_first_tx(clean))


def swap_drain_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.swap_drain_sequences(*_drains(spark, data_dir))


def mule_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    _, drain = _drains(spark, data_dir)
    return patterns.mule_watchlist(drain, circular_transfers(spark, data_dir))
