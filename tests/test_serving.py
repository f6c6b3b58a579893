"""Live model inputs, shared phones and published events on made-up rows."""

import datetime as dt

from payguard.operators.quality import phone_accounts
from payguard.plans import scoring_jobs

NOON = dt.datetime(2024, 9, 7, 12, 0, 0)  # a Saturday
EVENT = ("transaction_id string, sender_account_id string, timestamp timestamp, amount_zar double, payment_rail string, "
         "merchant_category string, sim_swap_timestamp timestamp, loadshedding_active boolean, loadshedding_stage int")
SNAPSHOT = ("account_id string, computed_at timestamp, tx_count_1hr long, tx_count_24hr long, tx_count_7day long, "
            "amount_sum_7day decimal(18,2), device_change_24h boolean, new_device_first_tx boolean")


def test_phone_numbers_in_any_form_are_one(spark):
    accounts = spark.createDataFrame([("x", "+27821234567"), ("y", "082 123 4567"), ("z", None)],
                                     "account_id string, registration_phone string")
    swaps = spark.createDataFrame([("27821234567", NOON), ("+27830000000", NOON)], "phone_number string, swap_timestamp timestamp")
    assert [tuple(r) for r in phone_accounts(accounts, swaps).collect()] == [("+27821234567", ["x", "y"], 2, 1, NOON)]


def test_rails_report_blocked_and_challenged_payments(spark, sf001):
    rows = scoring_jobs.decisions_by_rail(spark, sf001).collect()
    assert {r.decision for r in rows} == {"BLOCK", "STEP_UP"} and all(r.payments >= 0 for r in rows)
