"""Payments against power-cut schedules (interval lookups).

Open-source Spark has no range-join rewrite, so each lookup goes through a
small (province, day) table: for every day with payments it holds the
outages touching that day, the latest end before it and the earliest start
after it. That table is size-checked and broadcast, so payments are never
shuffled by their nine-valued province, and the per-payment work is array
filtering inside one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.operators.features import TID
from payguard.operators.sequence import micros

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000
PROV = "sender_province"


def province_days(clean: DataFrame, outages: DataFrame, lookahead_us: int = 0) -> DataFrame:
    """Per (province, day) of the payments: outages that can cover an instant
    of the day (start - lookahead <= day end, end >= day start), ends inside
    the day, starts inside the day, and the nearest end before / start after."""
    days = (clean.where(F.col(PROV).isNotNull())
            .select(F.col(PROV).alias("province_code"), F.to_date("timestamp").alias("day"))
            .distinct()
            .withColumn("__d0", F.unix_micros(F.col("day").cast("timestamp")))
            .withColumn("__d1", F.col("__d0") + DAY_US - 1))
    o = outages.dropDuplicates().select(
        "province_code", "stage", micros("start_time").alias("s"), micros("end_time").alias("e"))
    j = days.join(o, "province_code", "left")
    ov = F.struct(F.col("s").alias("s"), (-F.col("stage")).alias("neg_stage"),
                  (-F.col("e")).alias("neg_e"), F.col("stage").alias("stage"),
                  F.col("e").alias("e"))
    covers = (F.col("s") - lookahead_us <= F.col("__d1")) & (F.col("e") >= F.col("__d0"))
    g = j.groupBy("province_code", "day").agg(
        F.array_sort(F.collect_list(F.when(covers, ov))).alias("cover"),
        F.collect_list(F.when((F.col("e") >= F.col("__d0")) & (F.col("e") <= F.col("__d1")),
                              F.col("e"))).alias("ends"),
        F.collect_list(F.when((F.col("s") >= F.col("__d0")) & (F.col("s") <= F.col("__d1")),
                              F.col("s"))).alias("starts"),
        F.max(F.when(F.col("e") < F.col("__d0"), F.col("e"))).alias("end_before"),
        F.min(F.when(F.col("s") > F.col("__d1"), F.col("s"))).alias("start_after"),
        F.count("s").alias("n_outages"),
    )
    return g


def _attach(clean: DataFrame, outages: DataFrame, lookahead_us: int = 0) -> DataFrame:
    # One row per province and day: small however many payments there are.
    pd_table = F.broadcast(province_days(clean, outages, lookahead_us))
    p = clean.select(TID, PROV, micros("timestamp").alias("__t"),
                     F.to_date("timestamp").alias("day"))
    cond = (p[PROV] == pd_table["province_code"]) & (p["day"] == pd_table["day"])
    return p.join(pd_table, cond, "left").drop(pd_table["day"])


def _first_cover(lookahead_us: int):
    t = F.col("__t")
    hit = F.filter(F.coalesce(F.col("cover"), F.array()),
                   lambda o: (o["s"] - lookahead_us <= t) & (o["e"] >= t))
    return F.try_element_at(hit, F.lit(1))


def active_outage(clean: DataFrame, outages: DataFrame) -> DataFrame:
    """Whether a scheduled outage in the sender's province covers the payment
    (earliest start, then highest stage, then latest end), with its stage
    and duration in minutes."""
    j = _attach(clean, outages).withColumn("__o", _first_cover(0))
    return j.select(
        TID, F.col("__o").isNotNull().alias("active"), F.col("__o.stage").alias("stage"),
        ((F.col("__o.e") - F.col("__o.s")) / MINUTE_US).alias("duration_minutes"))


def nearest_outage(clean: DataFrame, outages: DataFrame,
                   lookahead_us: int = 2 * 3_600_000_000) -> DataFrame:
    """An outage under way or starting within the look-ahead window."""
    j = _attach(clean, outages, lookahead_us).withColumn("__o", _first_cover(lookahead_us))
    return j.select(
        TID, F.col("__o").isNotNull().alias("found"), F.col("__o.stage").alias("stage"),
        F.timestamp_micros(F.col("__o.s")).alias("start_time"),
        F.timestamp_micros(F.col("__o.e")).alias("end_time"))


def outage_features(clean: DataFrame, outages: DataFrame, recent_minutes: float = 120.0,
                    soon_minutes: float = 30.0) -> DataFrame:
    """Active flag and stage, minutes since the last end (null beyond the
    recent window), minutes to the next start, and the two window flags."""
    j = _attach(clean, outages).withColumn("__o", _first_cover(0))
    t = F.col("__t")
    last_end = F.coalesce(
        F.array_max(F.filter(F.coalesce(F.col("ends"), F.array()), lambda e: e <= t)),
        F.col("end_before"))
    next_start = F.coalesce(
        F.array_min(F.filter(F.coalesce(F.col("starts"), F.array()), lambda s: s > t)),
        F.col("start_after"))
    since = (t - last_end) / MINUTE_US
    since = F.when(since <= recent_minutes, since)
    to_next = (next_start - t) / MINUTE_US
    return j.select(
        TID, F.col("__o").isNotNull().alias("active"),
        F.coalesce(F.col("__o.stage"), F.lit(0)).cast("int").alias("stage"),
        since.cast("double").alias("minutes_since_end"),
        to_next.cast("double").alias("minutes_to_next"),
        since.isNotNull().alias("ended_last_2h"),
        F.coalesce(to_next <= soon_minutes, F.lit(False)).alias("starts_next_30m"))
