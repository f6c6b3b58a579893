"""Data-quality and feature queries over the payment tables.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.operators import features as feat
from payguard.operators import quality
from payguard.plans import common
from payguard.session import gathered, written


def quarantine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_payments(common.payments(spark, data_dir))


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: write the accounts that keep the contract, and the others with the
    rules they break; return the verdict on every account."""
    return ingest_account_rows(common.accounts(spark, data_dir))[2]


def ingest_account_rows(accounts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written tables of valid and of invalid accounts, and all verdicts."""
    judged = quality.validate_accounts(accounts)
    columns = [F.col(c) for c in accounts.columns]
    valid = written(judged.where("valid").select(columns), "accounts/valid")
    invalid = written(judged.where("not valid").select(*columns, "reasons"), "accounts/invalid")
    none = F.array().cast("array<string>")
    return valid, invalid, valid.select("account_id", F.lit(True).alias("valid"), none.alias("reasons")).unionByName(
        invalid.select("account_id", F.lit(False).alias("valid"), "reasons"))


def audit_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_national_ids(common.accounts(spark, data_dir))


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_phones(common.accounts(spark, data_dir))


def audit_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_payment_ids(common.accounts(spark, data_dir))


def check_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_dataset(common.payments(spark, data_dir),
                                 common.accounts(spark, data_dir))


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_dataset(common.clean(spark, data_dir))


def device_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.device_changed(common.clean_table(spark, data_dir))


def new_device_first_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.new_device_first_tx(common.clean_table(spark, data_dir))


def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_velocity(common.clean_table(spark, data_dir))


def velocity_spike_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.velocity_spike_ratio(common.clean_table(spark, data_dir))


def sim_swap_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.sim_swap_proximity(common.clean_table(spark, data_dir),
                                   common.swaps(spark, data_dir))


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.account_features(common.clean_table(spark, data_dir),
                                 common.accounts(spark, data_dir))


def amount_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.amount_time_features(common.clean(spark, data_dir))


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_transactions(common.clean(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.one_hot_categories(common.clean(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: write the feature table with labels and return it."""
    return written(feat.build_features(common.clean_table(spark, data_dir), common.accounts(spark, data_dir),
                                       common.swaps(spark, data_dir)), "features")


def phone_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.phone_accounts(common.accounts(spark, data_dir), common.swaps(spark, data_dir))


def ingest_payments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch ingest: conform payments to the transaction contract, write the
    clean table partitioned by date (overwriting), write quarantined rows
    with their broken rules, and write the counts of both; return the clean
    table as written."""
    from payguard.plans.graph_jobs import output_folder
    out = out or output_folder(spark, "ingest")
    clean, bad = quality.split_payments(common.payments(spark, data_dir))
    gathered(clean, ["date"]).write.mode("overwrite").partitionBy("date").parquet(out + "/clean")
    bad.write.mode("overwrite").parquet(out + "/quarantine")
    written = spark.read.parquet(out + "/clean")
    quarantined = spark.read.parquet(out + "/quarantine")
    counts = written.agg(F.count(F.lit(1)).alias("valid")).crossJoin(
        quarantined.agg(F.sum("count").alias("quarantined_rows"),
                        F.count(F.lit(1)).alias("quarantined_distinct")))
    counts.write.mode("overwrite").parquet(out + "/counts")
    return written.select(*quality.PAYMENT_COLUMNS, "date")
