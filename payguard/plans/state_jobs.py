"""Velocity, device, feature-store and outage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import intervals, profiles, velocity
from payguard.plans import common
from payguard.session import written


def prior_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.prior_velocity(common.clean_table(spark, data_dir))


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.distinct_devices(common.clean_table(spark, data_dir))


def velocity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.velocity_rules(velocity.prior_velocity(common.clean_table(spark, data_dir)))


def velocity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.velocity_snapshot(common.clean_table(spark, data_dir))


def device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.device_accounts(common.clean_table(spark, data_dir))


def lookup_account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.lookup_account_snapshot(common.clean_table(spark, data_dir),
                                            common.snapshots(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: write the enriched payments, by date, and return the table."""
    rows = velocity.enrich_transactions(common.clean_table(spark, data_dir), common.snapshots(spark, data_dir))
    return written(rows.withColumn("date", F.to_date("timestamp")), "enriched", ["date"]).drop("date")


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.limit_breaches(common.clean_table(spark, data_dir))


def active_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.active_outage(common.clean_table(spark, data_dir), common.outages(spark, data_dir))


def nearest_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.nearest_outage(common.clean_table(spark, data_dir),
                                    common.outages(spark, data_dir))


def outage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.outage_features(common.clean_table(spark, data_dir),
                                     common.outages(spark, data_dir))


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.account_profile(common.clean_table(spark, data_dir), common.accounts(spark, data_dir),
                                    common.swaps(spark, data_dir))
