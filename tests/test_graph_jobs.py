"""Jobs around the ring classifier, and the account tables that ingestion writes."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.operators import scoring
from payguard.plans import common
from payguard.plans.payment_jobs import ingest_account_rows


def test_every_blocked_payment_has_an_alert(spark):
    # Scores made up for the test: some far above the limit for blocking.
    rows = [(f"t{i}", "s", datetime(2024, 7, 4), "EFT", False, i / 20, 0.9, (i / 20) * 0.6 + 0.36) for i in range(21)]
    scored = spark.createDataFrame(rows, "transaction_id string, sender_account_id string, timestamp timestamp, "
                                   "payment_rail string, sim_swap_detected boolean, tree_score double, "
                                   "graph_score double, ensemble_score double")
    scored = scored.withColumn("decision", scoring.decision_column(F.col("ensemble_score")))
    blocked = {r.transaction_id for r in scored.where("decision = 'BLOCK'").collect()}
    alerts = [r.transaction_id for r in scoring.build_alerts(scored).collect()]
    assert sorted(alerts) == sorted(blocked) and 3 < len(blocked) < 21


def test_accounts_are_written_with_their_reasons(spark, odd):
    accounts = common.accounts(spark, odd)
    valid, invalid, verdicts = ingest_account_rows(accounts)
    assert valid.columns == accounts.columns and invalid.columns == [*accounts.columns, "reasons"]
    assert valid.count() + invalid.count() == accounts.count() == verdicts.count()
    assert invalid.where("size(reasons) = 0").count() == 0 < invalid.count()
    assert valid.where("account_age_days < 0 or registration_phone not like '+27%'").count() == 0
