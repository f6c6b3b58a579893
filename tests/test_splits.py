"""Laws of the seeded splits: exact per-class counts, every row once."""

import math

from payguard.plans import graph_jobs as gj
from pyspark.sql import functions as F


def _check(df, strata):
    counts = {}
    for r in df.groupBy(*strata, "split").count().collect():
        key = tuple(r[s] for s in strata)
        counts.setdefault(key, {})[r["split"]] = r["count"]
    for key, c in counts.items():
        n = sum(c.values())
        assert c.get("train", 0) == math.floor(0.70 * n), (key, c)
        assert c.get("validation", 0) == math.floor(0.15 * n), (key, c)


def test_stratified_split_counts(spark, odd):
    df = gj.stratified_split(spark, odd)
    assert df.count() == df.select("account_id").distinct().count()
    assert df.count() == spark.read.parquet(odd + "/accounts.parquet").count()
    _check(df, ["label"])


def test_stratified_split_is_reproducible(spark, odd):
    a = gj.stratified_split(spark, odd, seed=7)
    b = gj.stratified_split(spark, odd, seed=7)
    assert a.exceptAll(b).count() == 0


def test_bank_shards_counts(spark, odd):
    df = gj.bank_shards(spark, odd)
    assert df.where(F.col("shard").isin("tymebank", "discovery", "african_bank")).count() == 0
    _check(df, ["shard", "label"])
