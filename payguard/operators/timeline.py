"""All ordered per-payment features of a sender in one partitioned pass.

The training features that look at a sender's history (device change,
first use of a device, trailing-hour count, latest SIM activation) and the
account-level ones (province, balance, daily baseline) are computed on one
"timeline": the sender's payments, split into (sender, hour bucket)
partitions so that one very busy sender is spread over many tasks.

Everything a bucket needs from outside itself arrives as extra rows in the
same partition, so the payments are shuffled once:

* halo rows: copies of the previous bucket's payments that fall inside the
  trailing window, so range frames see across the bucket edge;
* swap rows: SIM activations of the sender, for the as-of lookup;
* first-use markers: for each (sender, device), a row carrying the id of
  its first payment, found by a partial aggregate;
* one carry row per (sender, bucket): the sender's last payment and latest
  activation before the bucket (a running max over a per-bucket summary
  that has one row per active sender-hour), the account's province and
  balance, and the sender's daily baseline.

The partition is sorted once by (time, id, kind) and every window reads
that order, so the plan has a single sort per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.operators.sequence import micros

SENDER = "sender_account_id"
TID = "transaction_id"
DEV = "sender_device_id"
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

# Row kinds of the timeline. Swaps carry a null id, so at an equal time
# they sort before payments and count as "at or before" them.
SWAP, PAY, HALO, FIRST, CARRY = 0, 1, 2, 3, 4


def _activations(swaps: DataFrame) -> DataFrame:
    """One row per (account, activation time): a pending swap (no
    activation) is ignored; among swaps activated at the same instant the
    one with the smallest event id decides the outage flag."""
    return (swaps.where(F.col("activation_timestamp").isNotNull())
            .groupBy(F.col("account_id").alias(SENDER), "activation_timestamp")
            .agg(F.min_by("loadshedding_overlap", "event_id").alias("overlap"),
                 F.min("event_id").alias("event_id"))
            .select(SENDER, micros("activation_timestamp").alias("act"), "overlap",
                    "event_id"))


def _carry_rows(clean: DataFrame, acts: DataFrame, accounts: DataFrame,
                bucket_us: int) -> DataFrame:
    """One row per (sender, bucket with payments): what the bucket inherits."""
    pay = clean.select(
        SENDER, F.floor(micros("timestamp") / bucket_us).alias("b"),
        F.struct(micros("timestamp").alias("t"), F.col(TID).alias("id"),
                 F.col(DEV).alias("dev")).alias("pay"),
        F.lit(None).cast("struct<act:bigint,overlap:boolean,event_id:string>").alias("swap"))
    sw = acts.select(
        SENDER, F.floor(F.col("act") / bucket_us).alias("b"),
        F.lit(None).cast(pay.schema["pay"].dataType).alias("pay"),
        F.struct("act", "overlap", "event_id").alias("swap"))
    summary = pay.unionByName(sw).groupBy(SENDER, "b").agg(
        F.max("pay").alias("last_pay"), F.max("swap").alias("last_swap"))
    before = Window.partitionBy(SENDER).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        SENDER, "b", F.col("last_pay").isNotNull().alias("has_pay"),
        F.max("last_pay").over(before).alias("carry_pay"),
        F.max("last_swap").over(before).alias("carry_swap")).where("has_pay")
    daily = (clean.groupBy(SENDER, F.to_date("timestamp").alias("d")).count()
             .groupBy(SENDER).agg((F.sum("count") / F.count(F.lit(1))).alias("baseline")))
    acc = accounts.select(F.col("account_id").alias(SENDER),
                          F.col("province").alias("acc_province"),
                          F.col("balance_zar").alias("acc_balance"))
    return (carry.join(acc, SENDER, "left").join(daily, SENDER, "left")
            .select(SENDER, "b", "carry_pay", "carry_swap", "acc_province", "acc_balance",
                    "baseline", F.lit(CARRY).alias("kind")))


def sender_timeline(clean: DataFrame, accounts: DataFrame, swaps: DataFrame,
                    bucket_us: int = HOUR_US, window_us: int = HOUR_US) -> DataFrame:
    """Clean payments with the raw history columns the features are built from.

    Added columns: `velocity_1h` (payments in (t - window, t], this one and
    earlier ties by id), `prev_pay` (struct of the previous payment's time,
    id and device, or null), `first_use` (first payment of its (sender,
    device)), `swap` (latest activation at or before t, or null),
    `acc_province`, `acc_balance` and `baseline` (payments per active day).
    """
    if window_us > bucket_us:
        raise ValueError("the trailing window may not exceed the bucket width")
    t = micros("timestamp")
    b = F.floor(t / bucket_us)
    acts = _activations(swaps)
    pays = clean.withColumns({"t": t, "b": b, "kind": F.lit(PAY)})
    halo = (clean.select(SENDER, TID, t.alias("t"), (b + 1).alias("b"),
                         F.lit(HALO).alias("kind"))
            .where(F.col("t") > (F.col("b")) * bucket_us - window_us))
    swap_rows = acts.select(SENDER, F.col("act").alias("t"), F.floor(F.col("act") / bucket_us)
                            .alias("b"), F.struct("act", "overlap", "event_id").alias("swap_row"),
                            F.lit(SWAP).alias("kind"))
    firsts = (clean.where(F.col(DEV).isNotNull()).groupBy(SENDER, DEV)
              .agg(F.min(F.struct(t.alias("t"), F.col(TID).alias("id"))).alias("f"))
              .select(SENDER, F.col("f.t").alias("t"), F.floor(F.col("f.t") / bucket_us).alias("b"),
                      F.col("f.id").alias(TID), F.lit(FIRST).alias("kind")))
    carry = _carry_rows(clean, acts, accounts, bucket_us)
    u = (pays.unionByName(halo, allowMissingColumns=True)
         .unionByName(swap_rows, allowMissingColumns=True)
         .unionByName(firsts, allowMissingColumns=True)
         .unionByName(carry, allowMissingColumns=True))
    u = u.repartition(SENDER, "b").sortWithinPartitions(SENDER, "b", "t", TID, "kind")

    part = Window.partitionBy(SENDER, "b")
    seq = part.orderBy("t", TID, "kind")
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    upto = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = part.orderBy("t").rangeBetween(-(window_us - 1), -1)
    ties = Window.partitionBy(SENDER, "b", "t").orderBy(TID, "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_id = Window.partitionBy(SENDER, "b", "t", TID)
    kind = F.col("kind")
    is_pay = kind == PAY
    out = u.select(
        "*",
        (F.coalesce(F.sum(F.when(kind.isin(PAY, HALO), 1).otherwise(0)).over(trailing),
                    F.lit(0))
         + F.sum(F.when(is_pay, 1).otherwise(0)).over(ties)).alias("__vel"),
        F.last(F.when(is_pay, F.struct(F.col("t").alias("t"), F.col(TID).alias("id"),
                                       F.col(DEV).alias("dev"))),
               ignorenulls=True).over(before).alias("__prev_in"),
        F.last("swap_row", ignorenulls=True).over(upto).alias("__swap_in"),
        F.max((kind == FIRST).cast("int")).over(same_id).alias("__first"),
        F.first("carry_pay", ignorenulls=True).over(part).alias("__carry_pay"),
        F.first("carry_swap", ignorenulls=True).over(part).alias("__carry_swap"),
        F.first("acc_province", ignorenulls=True).over(part).alias("__acc_province"),
        F.first("acc_balance", ignorenulls=True).over(part).alias("__acc_balance"),
        F.first("baseline", ignorenulls=True).over(part).alias("__baseline"),
    ).where(is_pay)
    return out.select(
        *clean.columns,
        F.col("__vel").cast("long").alias("velocity_1h"),
        F.coalesce("__prev_in", "__carry_pay").alias("prev_pay"),
        ((F.col("__first") == 1) & F.col(DEV).isNotNull()).alias("first_use"),
        F.coalesce("__swap_in", "__carry_swap").alias("swap"),
        F.col("__acc_province").alias("acc_province"),
        F.col("__acc_balance").alias("acc_balance"),
        F.col("__baseline").alias("baseline"),
    )


def history_features(timeline: DataFrame, cap_minutes: float = 1440.0,
                     default_baseline: float = 2.5,
                     default_balance: float = 10000.0) -> dict:
    """The model inputs derived from a timeline, as named column expressions."""
    dev, prev = F.col(DEV), F.col("prev_pay")
    same = prev.isNotNull() & dev.isNotNull() & prev["dev"].isNotNull() & (dev == prev["dev"])
    minutes = (micros("timestamp") - F.col("swap.act")) / F.lit(MINUTE_US)
    base = F.coalesce(F.col("baseline"), F.lit(default_baseline))
    bal = F.coalesce(F.col("acc_balance"), F.lit(default_balance))
    return {
        "time_since_sim_swap_minutes": F.when(F.col("swap").isNull(), F.lit(-1.0))
        .otherwise(F.least(minutes, F.lit(cap_minutes))).cast("double"),
        "is_loadshedding_coincident": F.when(F.coalesce(F.col("swap.overlap"), F.lit(False)), 1)
        .otherwise(0).cast("int"),
        "device_changed": F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1).cast("int"),
        "new_device_first_tx": F.col("first_use").cast("int"),
        "velocity_1h": F.col("velocity_1h"),
        "velocity_spike_ratio": (F.col("velocity_1h") / (base / 24 + 0.1)).cast("double"),
        "province_mismatch": (F.coalesce("sender_province", F.lit(""))
                              != F.coalesce("acc_province", F.lit(""))).cast("int"),
        "amount_to_balance_ratio": F.try_divide(F.col("amount_zar").cast("double"), bal + 1.0),
    }
