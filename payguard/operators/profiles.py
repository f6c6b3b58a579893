"""The feature store's record of every account at one instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions import vocab

SENDER = "sender_account_id"
USUAL = {"usual_provinces": "sender_province", "usual_device_ids": "sender_device_id",
         "usual_merchant_categories": "merchant_category"}


def _usual_values(recent: DataFrame, k: int = 3) -> DataFrame:
    """Per sender, the k values used most of each kind, ties by name."""
    values = recent.select(SENDER, F.explode(F.create_map(*[
        x for name, c in USUAL.items() for x in (F.lit(name), F.col(c))])).alias("kind", "value")).where("value is not null")
    counts = values.groupBy(SENDER, "kind", "value").count()
    place = F.row_number().over(Window.partitionBy(SENDER, "kind").orderBy(F.desc("count"), "value"))
    top = counts.withColumn("place", place).where(F.col("place") <= k)
    ordered = {name: F.array_sort(F.collect_list(F.when(F.col("kind") == name, F.struct("place", "value"))))
               for name in USUAL}
    return top.groupBy(SENDER).agg(*[c["value"].alias(name) for name, c in ordered.items()])


def _device_flags(past: DataFrame, day_ago) -> DataFrame:
    """Per sender: whether the last day saw another device than the one before
    it, or several; and whether the latest payment was the first on its device."""
    t = F.col("timestamp")
    devices = past.where("sender_device_id is not null").groupBy(SENDER, "sender_device_id").agg(
        F.count("*").alias("uses"), F.max("timestamp").alias("last"),
        F.max(F.when(t < day_ago, t)).alias("last_before"))
    today = F.col("last") >= day_ago
    flags = devices.groupBy(SENDER).agg(
        F.count_if(today).alias("today"), F.max_by(today, "last_before").alias("kept"),
        F.max_by(F.col("uses") == 1, F.struct("last", "sender_device_id")).alias("new_device_first_tx"))
    other_before = F.when(F.col("kept"), 0).when(F.col("kept").isNull(), 0).otherwise(1)
    return flags.select(SENDER, "new_device_first_tx", (
        (F.col("today") > 0) & (F.col("today") + other_before > 1)).alias("device_change_24h"))


def account_profile(clean: DataFrame, accounts: DataFrame, swaps: DataFrame, as_of: str = "2024-12-31T00:00:00Z",
                    risk_provinces: tuple[str, ...] = ()) -> DataFrame:
    """One record per account: activity up to `as_of`, what it usually does
    over 30 days, its latest SIM activation and its risk flags.

    Averages are null for an account without payments in those 30 days. A SIM
    swap is reported for 30 days; earlier fraud is counted by confirmed fraud
    payments. Which provinces carry a high risk is the caller's judgement.
    """
    at = F.lit(as_of).cast("timestamp")
    t = F.col("timestamp")

    def ago(seconds: int):
        return at - F.make_dt_interval(secs=F.lit(seconds))

    month = ago(30 * 86400)
    past = clean.where(t <= at)
    recent = past.where(t >= month)
    counts = [F.count_if(t >= ago(s)).alias(f"tx_count_{w}") for w, s in vocab.VELOCITY_WINDOWS.items()]
    sums = [F.sum(F.when(t >= ago(vocab.VELOCITY_WINDOWS[w]), F.col("amount_zar"))).alias(f"amount_sum_{w}")
            for w in ("24hr", "7day")]
    activity = recent.groupBy(SENDER).agg(
        *counts, *sums, F.avg("amount_zar").cast("decimal(18,2)").alias("avg_tx_amount_30d"),
        (F.count("*") / 30).alias("avg_daily_tx_count_30d"), F.count_if("is_fraud").alias("prior_fraud_alerts_30d"))
    active = swaps.where((F.col("activation_timestamp") <= at) & (F.col("activation_timestamp") >= month)).groupBy(
        F.col("account_id").alias(SENDER)).agg(F.max("activation_timestamp").alias("sim_swap_timestamp"))
    rows = accounts.withColumnRenamed("account_id", SENDER)
    for part in (activity, _usual_values(recent), _device_flags(past, ago(86400)), active):
        rows = rows.join(part, SENDER, "left")
    none = F.array().cast("array<string>")
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.select(
        F.col(SENDER).alias("account_id"), at.alias("computed_at"),
        *[F.coalesce(f"tx_count_{w}", F.lit(0)).alias(f"tx_count_{w}") for w in vocab.VELOCITY_WINDOWS],
        *[F.coalesce(f"amount_sum_{w}", zero).cast("decimal(18,2)").alias(f"amount_sum_{w}") for w in ("24hr", "7day")],
        "avg_tx_amount_30d", "avg_daily_tx_count_30d", *[F.coalesce(name, none).alias(name) for name in USUAL],
        F.col("sim_swap_timestamp").isNotNull().alias("sim_swap_detected"), "sim_swap_timestamp",
        *[F.coalesce(f, F.lit(False)).alias(f) for f in ("device_change_24h", "new_device_first_tx")],
        F.greatest("account_age_days", F.lit(0)).cast("long").alias("days_since_account_open"),
        F.coalesce(F.col("province").isin(*risk_provinces), F.lit(False)).alias("is_high_risk_province"),
        F.coalesce("prior_fraud_alerts_30d", F.lit(0)).alias("prior_fraud_alerts_30d"))
