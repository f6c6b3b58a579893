"""Per-payment model inputs for the SIM-swap fraud model.

Every function takes clean payments (one row per transaction id) and
returns one row per payment keyed by transaction_id. Order within a sender
is (timestamp, transaction_id). Ordered steps go through the skew-safe
helpers of `sequence`, so one very busy sender never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions import vocab
from payguard.operators.sequence import DEFAULT_BUCKET_US, micros, with_lookback
from payguard.operators.timeline import history_features, sender_timeline
from payguard.sources.tables import ACCOUNT_LOOKUP_SCHEMA, SIM_SWAPS_SCHEMA

SENDER = "sender_account_id"
TID = "transaction_id"
MINUTE_US = 60_000_000


def _timeline(clean: DataFrame, accounts: DataFrame | None = None,
              swaps: DataFrame | None = None, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    spark = clean.sparkSession
    if accounts is None:
        accounts = spark.createDataFrame([], ACCOUNT_LOOKUP_SCHEMA)
    if swaps is None:
        swaps = spark.createDataFrame([], SIM_SWAPS_SCHEMA)
    return sender_timeline(clean, accounts, swaps, bucket_us=bucket_us)


def device_changed(clean: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """1 when the sender's previous payment used a different device, and on
    the first payment or when either device is null."""
    h = history_features
    tl = _timeline(clean, bucket_us=bucket_us)
    return tl.select(TID, h(tl)["device_changed"].alias("device_changed"))


def new_device_first_tx(clean: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """1 on the first payment of each (sender, device) pair; 0 for a null device."""
    tl = _timeline(clean, bucket_us=bucket_us)
    return tl.select(TID, history_features(tl)["new_device_first_tx"].alias("new_device_first_tx"))


def trailing_counts(clean: DataFrame, windows_us: dict[str, int], *, include_self: bool,
                    closed_lower: bool, amounts: bool = False,
                    bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Per payment, counts (and optionally decimal amount sums) of the
    sender's payments in trailing windows.

    With include_self the window holds this payment and the earlier ones in
    (timestamp, id) order; otherwise only the earlier ones. The lower bound
    t - w is inclusive when closed_lower. Each window is a difference of two
    prefix sums: the prefix at this payment and at a probe row placed at
    t - w, so the cost does not grow with the window length.
    """
    amount = F.col("amount_zar").cast("decimal(18,2)") if amounts else F.lit(0)
    rows = clean.select(SENDER, TID, micros("timestamp").alias("__t"), amount.alias("__amt"))
    near = with_lookback(rows, rows.withColumn(TID, F.lit(None).cast("string")), [SENDER],
                         max(windows_us.values()), bucket_us)
    # Each payment also asks for the running totals at the start of each window.
    probe_kind = 0 if closed_lower else 2
    steps = [F.struct(F.col("__t").alias("at"), F.lit(1).alias("kind"), F.lit("").alias("tag"))]
    probes = [F.struct((F.col("__t") - w).alias("at"), F.lit(probe_kind).alias("kind"), F.lit(name).alias("tag"))
              for name, w in windows_us.items()]
    u = near.withColumn("__s", F.explode(F.when(F.col("__own"), F.array(*steps, *probes)).otherwise(F.array(*steps))))
    run = Window.partitionBy(SENDER, "__b").orderBy("__s.at", "__s.kind", TID, "__s.tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    is_data = F.col("__s.kind") == 1
    totals = {"c": F.count_if(is_data).over(run)}
    if amounts:
        totals["s"] = F.sum(F.when(is_data, F.col("__amt")).otherwise(F.lit(0))).over(run)
    r = u.select(SENDER, "__b", TID, "__own", "__amt", F.col("__s.tag").alias("__tag"),
                 *[c.alias(f"__{n}") for n, c in totals.items()]).where("__own")
    g = r.groupBy(SENDER, "__b", TID).agg(
        F.max("__amt").alias("__own_s"),
        *[F.max(F.when(F.col("__tag") == tag, F.col(f"__{n}"))).alias(f"__{n}_{tag}")
          for n in totals for tag in ("", *windows_us)])
    cols = [F.col(TID)]
    for name in windows_us:
        cols.append((F.col("__c_") - (0 if include_self else 1) - F.col(f"__c_{name}")).cast("long")
                    .alias(f"count_{name}"))
        if amounts:
            own = F.lit(0) if include_self else F.col("__own_s")
            cols.append((F.col("__s_") - own - F.col(f"__s_{name}")).cast("decimal(18,2)").alias(f"sum_{name}"))
    return g.select(*cols)


def rolling_velocity(clean: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Payments of the sender in (t - 1h, t], this one and earlier ties only."""
    return _timeline(clean, bucket_us=bucket_us).select(TID, "velocity_1h")


def velocity_spike_ratio(clean: DataFrame, default_baseline: float = 2.5,
                         bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """velocity_1h / (baseline / 24 + 0.1), where the baseline is the
    sender's payments per active UTC day over the whole table."""
    tl = _timeline(clean, bucket_us=bucket_us)
    f = history_features(tl, default_baseline=default_baseline)
    return tl.select(TID, f["velocity_spike_ratio"].alias("velocity_spike_ratio"))


def sim_swap_proximity(clean: DataFrame, swaps: DataFrame, cap_minutes: float = 1440.0,
                       bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Minutes since the latest activation at or before the payment (capped,
    -1 without one) and that swap's power-cut overlap flag. An as-of join
    without tolerance: an old activation keeps counting."""
    tl = _timeline(clean, swaps=swaps, bucket_us=bucket_us)
    f = history_features(tl, cap_minutes=cap_minutes)
    return tl.select(TID, f["time_since_sim_swap_minutes"].alias("time_since_sim_swap_minutes"),
                     f["is_loadshedding_coincident"].alias("is_loadshedding_coincident"))


def account_features(clean: DataFrame, accounts: DataFrame,
                     default_balance: float = 10000.0) -> DataFrame:
    """Province mismatch against the sender's account (nulls compare as
    empty strings) and amount / (balance + 1), balance defaulting to 10,000."""
    acc = accounts.select(F.col("account_id").alias(SENDER),
                          F.col("province").alias("acc_province"),
                          F.col("balance_zar").alias("acc_balance"))
    j = clean.select(TID, SENDER, "sender_province", "amount_zar").join(acc, SENDER, "left")
    f = history_features(j, default_balance=default_balance)
    return j.select(TID, f["province_mismatch"].alias("province_mismatch"),
                    f["amount_to_balance_ratio"].alias("amount_to_balance_ratio"))


def amount_time_exprs() -> dict:
    """Amount, ln(1 + amount), UTC hour, weekend flag and the device-reported
    outage flag and stage (null as 0), by output name."""
    amount = F.col("amount_zar").cast("double")
    return {
        "amount_zar": amount,
        "log_amount": F.log1p(amount),
        "hour_of_day": F.hour("timestamp").cast("int"),
        "is_weekend": F.dayofweek("timestamp").isin(1, 7).cast("int"),
        "loadshedding_active": F.coalesce(F.col("loadshedding_active"), F.lit(False)).cast("int"),
        "loadshedding_stage": F.coalesce(F.col("loadshedding_stage"), F.lit(0)).cast("int"),
    }


def amount_time_columns() -> list:
    return [c.alias(n) for n, c in amount_time_exprs().items()]


def amount_time_features(clean: DataFrame) -> DataFrame:
    """Amount, ln(1 + amount), UTC hour, weekend flag and reported outage."""
    return clean.select(TID, *amount_time_columns())


def label_column():
    return (F.coalesce(F.col("is_fraud"), F.lit(False))
            & F.coalesce(F.upper("fraud_type") == "SIM_SWAP", F.lit(False))).cast("int")


def label_transactions(clean: DataFrame) -> DataFrame:
    """1 for SIM-swap fraud (type compared ignoring case); ring fraud is 0."""
    return clean.select(TID, label_column().alias("label"))


def one_hot_exprs() -> dict:
    """Rail and category indicators in the model's fixed vocabulary; a value
    outside it (or null) sets no indicator."""
    cols = {}
    for name in vocab.RAIL_FEATURES:
        value = name[len("payment_rail_"):]
        cols[name] = F.coalesce(F.col("payment_rail") == value, F.lit(False)).cast("int")
    for name in vocab.CATEGORY_FEATURES:
        value = name[len("merchant_category_"):]
        cols[name] = F.coalesce(F.col("merchant_category") == value, F.lit(False)).cast("int")
    return cols


def one_hot_columns() -> list:
    return [c.alias(n) for n, c in one_hot_exprs().items()]


def one_hot_categories(clean: DataFrame) -> DataFrame:
    """Rail and category indicators in the model's fixed vocabulary."""
    return clean.select(TID, *one_hot_columns())


def align_features(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """transaction_id plus the ordered model inputs as doubles; an absent
    column or a null is 0, booleans are 1 or 0, other columns are dropped."""
    features = features or vocab.MODEL_FEATURES
    present = set(rows.columns)
    cols = [F.col(TID)]
    for f in features:
        if f in present:
            cols.append(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return rows.select(*cols)


def build_features(clean: DataFrame, accounts: DataFrame, swaps: DataFrame,
                   bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """The training table: id, sender, timestamp, label and the 34 inputs,
    all computed from one sender timeline (one shuffle of the payments)."""
    tl = _timeline(clean, accounts, swaps, bucket_us)
    hist = history_features(tl)
    cols = {**amount_time_exprs(), **one_hot_exprs(), **hist}
    return tl.select(TID, SENDER, "timestamp", label_column().alias("label"),
                     *[cols[f].cast("double").alias(f) for f in vocab.MODEL_FEATURES])
