"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.operators.quality import clean_payments
from payguard.session import written
from payguard.sources.tables import read_table


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments: the contract-valid row per transaction id."""
    return clean_payments(payments(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments written once as a table in the shared folder, for jobs that
    read them along several branches of one plan, each only the columns it needs."""
    return written(clean(spark, data_dir), "clean_payments")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sim_swaps")


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outages")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_snapshots")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")
