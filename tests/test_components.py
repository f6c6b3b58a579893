"""Components, rings, runs and splits on small made-up graphs and payments."""

import datetime as dt
import random
from payguard.operators.components import connected_components
from payguard.operators.graph import shared_device_rings, stratified_split
from payguard.operators.quality import split_payments

T0 = dt.datetime(2024, 9, 1, 8, 0, 0)
PAYMENT = ("transaction_id string, sender_account_id string, receiver_account_id string, payment_rail string, "
           "amount_zar double, timestamp timestamp")


def test_components_of_a_long_path_and_odd_links(spark):
    links = [(i, i + 1) for i in range(0, 100)] + [(500, 501), (501, 500), (7, 7), (None, 3), (900, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {500: 500, 501: 500}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_a_chain_of_eighty_accounts_is_one_ring(spark):
    rows = [(f"acc{i:03d}", f"dev{j:03d}") for i in range(80) for j in (i, i + 1)]
    clean = spark.createDataFrame(rows, "sender_account_id string, sender_device_id string")
    (ring,) = shared_device_rings(clean).collect()
    assert (ring.ring_id, ring.n_accounts, ring.n_devices) == ("acc000", 80, 81)


def test_split_counts_are_whole_percentages(spark):
    rows = [(f"a{i}", 0) for i in range(90)]
    got = stratified_split(spark.createDataFrame(rows, "account_id string, label int")).groupBy("split").count()
    assert dict(map(tuple, got.collect())) == {"train": 63, "validation": 13, "test": 14}


def test_every_payment_is_clean_or_quarantined(spark, sf001):
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    clean, bad = split_payments(payments)
    kept = clean.select("transaction_id", "timestamp").union(bad.select("transaction_id", "timestamp"))
    assert clean.count() + bad.count() == payments.distinct().count()
    assert payments.select("transaction_id", "timestamp").subtract(kept).count() == 0
