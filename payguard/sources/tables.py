"""Reading and writing the project's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("sender_account_id", T.StringType()),
    T.StructField("receiver_account_id", T.StringType()),
    T.StructField("amount_zar", T.DoubleType()),
    T.StructField("payment_rail", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("sender_device_id", T.StringType()),
    T.StructField("sender_province", T.StringType()),
    T.StructField("receiver_province", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("sim_swap_detected", T.BooleanType()),
    T.StructField("sim_swap_timestamp", T.TimestampType()),
    T.StructField("loadshedding_active", T.BooleanType()),
    T.StructField("loadshedding_stage", T.IntegerType()),
])

SIM_SWAPS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("swap_timestamp", T.TimestampType()),
    T.StructField("activation_timestamp", T.TimestampType()),
    T.StructField("insider_collusion", T.BooleanType()),
    T.StructField("loadshedding_overlap", T.BooleanType()),
])

# The account columns that per-payment features look up.
ACCOUNT_LOOKUP_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("balance_zar", T.DoubleType()),
])

OUTAGES_SCHEMA = T.StructType([
    T.StructField("province_code", T.StringType()),
    T.StructField("stage", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
])

TREE_NODES_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("count", T.LongType()),
])

# Tables that may legitimately be absent; reading one gives an empty frame.
OPTIONAL_SCHEMAS = {"sim_swaps": SIM_SWAPS_SCHEMA, "outages": OUTAGES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of the data folder.

    Optional tables (SIM swaps, outage schedules) that are missing come back
    as typed empty frames, so a deployment without them scores as if no
    swap or outage ever happened. Hours, dates and months are those of UTC,
    so reading a table puts the session in that time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    path = table_path(data_dir, name)
    if name in OPTIONAL_SCHEMAS and not _exists(spark, path):
        return spark.createDataFrame([], OPTIONAL_SCHEMAS[name])
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)
