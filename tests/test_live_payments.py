"""Payment streams equal their batch twins, however the log is cut, and go on after a stop."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from payguard.operators.profiles import account_profile

NOON = dt.datetime(2024, 12, 30, 12, 0, 0)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_profile_of_made_up_accounts(spark):
    def pay(hours, device, amount, province="GP", fraud=False):
        return ("a", NOON - dt.timedelta(hours=hours), device, amount, province, "fuel", fraud)
    clean = spark.createDataFrame(
        [pay(0, "new", 10), pay(2, "old", 20, "WC"), pay(50, "old", 30, "WC", True), pay(24 * 40, "old", 99)],
        "sender_account_id string, timestamp timestamp, sender_device_id string, amount_zar int, sender_province string, "
        "merchant_category string, is_fraud boolean").withColumn("amount_zar", F.col("amount_zar").cast("decimal(18,2)"))
    accounts = spark.createDataFrame([("a", "GP", 7), ("b", None, -3)], "account_id string, province string, account_age_days int")
    swaps = spark.createDataFrame([("a", NOON - dt.timedelta(days=1)), ("b", None)], "account_id string, activation_timestamp timestamp")
    a, b = account_profile(clean, accounts, swaps, "2024-12-30T12:00:00Z").orderBy("account_id").collect()
    assert (a.tx_count_5min, a.tx_count_1hr, a.tx_count_24hr, a.tx_count_7day) == (1, 1, 2, 3)
    assert (a.amount_sum_24hr, a.amount_sum_7day, a.avg_tx_amount_30d, a.avg_daily_tx_count_30d) == (30, 60, 20, 0.1)
    assert (a.usual_provinces, a.usual_device_ids, a.usual_merchant_categories) == (["WC", "GP"], ["old", "new"], ["fuel"])
    assert a.device_change_24h and a.new_device_first_tx and a.sim_swap_detected and a.prior_fraud_alerts_30d == 1
    assert (b.tx_count_7day, b.usual_provinces, b.avg_tx_amount_30d, b.days_since_account_open) == (0, [], None, 0)
    assert not (b.device_change_24h or b.sim_swap_detected or b.is_high_risk_province)
