"""Keyed JSON event envelopes: encoding payments and decoding the log.

A message is (key, value, topic, partition, offset, timestamp) where value
is an envelope {event_id, event_type, schema_version, produced_at,
partition_key, payload}. Payments are `transaction.created` events keyed by
the sender; alerts are `fraud.alert.created` events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.functions import vocab
from payguard.functions.rules import broken_rules, in_list, to_cents

TX_EVENT = "transaction.created"
ALERT_EVENT = "fraud.alert.created"
SCHEMA_VERSION = "1.0"

# Payment fields carried in a transaction event, in payload order.
PAYLOAD_FIELDS = [
    "transaction_id", "timestamp", "sender_account_id", "receiver_account_id", "amount_zar",
    "payment_rail", "merchant_category", "merchant_id", "sender_device_id", "sender_province",
    "receiver_province", "is_fraud", "fraud_type", "sim_swap_detected", "sim_swap_timestamp",
    "loadshedding_active", "loadshedding_stage",
]

# Every payload value is read as text first; numbers and flags are then
# converted explicitly, so a quoted amount and a bare one read the same.
_TEXT_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS + [
    "alert_id", "account_id", "severity", "sim_swap_score", "gnn_score", "ensemble_score",
    "status", "predicted_fraud_type", "triggered_rules"]])

ENVELOPE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("produced_at", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("payload", _TEXT_PAYLOAD),
])

DECODED_COLUMNS = [
    "transaction_id", "timestamp", "sender_account_id", "receiver_account_id", "amount_zar",
    "payment_rail", "merchant_category", "merchant_id", "sender_device_id", "sender_province",
    "is_fraud", "sim_swap_detected", "loadshedding_active", "event_id", "partition", "offset",
]


def _ts(c: Column) -> Column:
    """ISO text to an instant: an offset is honoured, naive text is UTC."""
    return c.try_cast("timestamp")


def _bool(c: Column) -> Column:
    return F.lower(c).try_cast("boolean")


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Messages with the parsed envelope `env` and a `malformed` flag."""
    ok = F.try_parse_json(F.col("value")).isNotNull()
    return messages.withColumn("malformed", ~ok).withColumn(
        "env", F.when(ok, F.from_json(F.col("value"), ENVELOPE)))


def _payment_columns() -> dict[str, Column]:
    def p(f):
        return F.col("env.payload." + f)
    return {
        "transaction_id": p("transaction_id"),
        "timestamp": _ts(p("timestamp")),
        "sender_account_id": p("sender_account_id"),
        "receiver_account_id": p("receiver_account_id"),
        "amount_zar": p("amount_zar").try_cast("decimal(38,10)"),
        "payment_rail": p("payment_rail"),
        "merchant_category": p("merchant_category"),
        "merchant_id": p("merchant_id"),
        "sender_device_id": p("sender_device_id"),
        "sender_province": p("sender_province"),
        "receiver_province": p("receiver_province"),
        "is_fraud": _bool(p("is_fraud")),
        "fraud_type": p("fraud_type"),
        "sim_swap_detected": _bool(p("sim_swap_detected")),
        "loadshedding_active": _bool(p("loadshedding_active")),
        "event_id": F.col("env.event_id"),
    }


def _payload_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("missing_id", c("transaction_id").isNull()),
        ("missing_timestamp", c("timestamp").isNull()),
        ("missing_sender", c("sender_account_id").isNull()),
        ("bad_amount", c("amount_zar").isNull() | (c("amount_zar") <= 0)),
        ("bad_rail", ~in_list(c("payment_rail"), vocab.RAILS)),
        ("bad_category", c("merchant_category").isNotNull()
         & ~in_list(c("merchant_category"), vocab.CATEGORIES)),
        ("bad_province",
         (c("sender_province").isNotNull() & ~in_list(c("sender_province"), vocab.PROVINCES))
         | (c("receiver_province").isNotNull()
            & ~in_list(c("receiver_province"), vocab.PROVINCES))),
        ("bad_fraud_type", c("fraud_type").isNotNull()
         & (~in_list(c("fraud_type"), vocab.FRAUD_TYPES)
            | F.coalesce(c("is_fraud") == F.lit(False), F.lit(False)))),
    ]


def classify(messages: DataFrame) -> DataFrame:
    """Each message with its payment fields and `status`: payment, alert,
    or a quarantine reason (malformed, bad_version, invalid_payload)."""
    m = parse_envelopes(messages).withColumns(_payment_columns())
    m = m.withColumn("violations", broken_rules(_payload_rules()))
    etype = F.col("env.event_type")
    status = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(etype == ALERT_EVENT, F.lit("alert"))
              .when(F.coalesce(F.col("env.schema_version") != SCHEMA_VERSION, F.lit(True)),
                    F.lit("bad_version"))
              .when(F.coalesce(etype != TX_EVENT, F.lit(True)), F.lit("invalid_payload"))
              .when(F.size("violations") > 0, F.lit("invalid_payload"))
              .otherwise(F.lit("payment")))
    return m.withColumn("status", status)


def conform_decoded(rows: DataFrame) -> DataFrame:
    return rows.select(
        "transaction_id", "timestamp", "sender_account_id", "receiver_account_id",
        to_cents(F.col("amount_zar")).alias("amount_zar"), "payment_rail",
        F.coalesce("merchant_category", F.lit("unknown")).alias("merchant_category"),
        "merchant_id", "sender_device_id", "sender_province", "is_fraud",
        F.coalesce("sim_swap_detected", F.lit(False)).alias("sim_swap_detected"),
        F.coalesce("loadshedding_active", F.lit(False)).alias("loadshedding_active"),
        "event_id", "partition", "offset")


def first_by_offset(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest by (partition, offset).
    Retries share an id, so each group is small."""
    w = Window.partitionBy("transaction_id").orderBy("partition", "offset")
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def decode_payments(messages: DataFrame) -> DataFrame:
    """Valid payment events as conformed payments, once per transaction id."""
    c = classify(messages).where(F.col("status") == "payment")
    return first_by_offset(conform_decoded(c))


def payment_events(messages: DataFrame) -> DataFrame:
    """Valid payment events, once per transaction id, with what the device
    reported about SIM swaps and power cuts at the time."""
    reported = classify(messages).where(F.col("status") == "payment").withColumns({
        "sim_swap_timestamp": F.col("env.payload.sim_swap_timestamp").try_cast("timestamp"),
        "loadshedding_stage": F.col("env.payload.loadshedding_stage").try_cast("int")})
    return first_by_offset(reported.select(
        "transaction_id", "timestamp", "sender_account_id", to_cents(F.col("amount_zar")).alias("amount_zar"),
        "payment_rail", F.coalesce("merchant_category", F.lit("unknown")).alias("merchant_category"),
        F.coalesce("sim_swap_detected", F.lit(False)).alias("sim_swap_detected"),
        "sim_swap_timestamp", "loadshedding_active", "loadshedding_stage", "partition", "offset"))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not usable events, with a reason."""
    c = classify(messages).where(F.col("status").isin("malformed", "bad_version",
                                                       "invalid_payload"))
    return c.select("partition", "offset", "key", F.col("status").alias("reason"), "value")


# ------------------------------------------------------------------ alerts

def alert_events(messages: DataFrame) -> DataFrame:
    """Alert events of the log, parsed, with their rule check."""
    m = parse_envelopes(messages).where(
        ~F.col("malformed") & (F.col("env.event_type") == ALERT_EVENT))
    def p(f):
        return F.col("env.payload." + f)
    scores = {s: p(s) for s in ("sim_swap_score", "gnn_score", "ensemble_score")}
    bad_score = F.lit(False)
    for raw in scores.values():
        val = raw.try_cast("double")
        bad_score = bad_score | (raw.isNotNull() & (val.isNull() | (val < 0) | (val > 1)))
    missing = (p("alert_id").isNull() | p("transaction_id").isNull()
               | p("account_id").isNull() | p("timestamp").isNull())
    rules = [("bad_score", bad_score),
             ("bad_severity", ~in_list(p("severity"), vocab.SEVERITIES)),
             ("missing_field", missing)]
    reasons = broken_rules(rules)
    return m.select(
        "partition", "offset", p("alert_id").alias("alert_id"),
        p("transaction_id").alias("transaction_id"), p("account_id").alias("account_id"),
        _ts(p("timestamp")).alias("timestamp"), p("severity").alias("severity"),
        p("predicted_fraud_type").alias("fraud_type"),
        *[v.try_cast("double").alias(k) for k, v in scores.items()],
        (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def distinct_valid_alerts(messages: DataFrame) -> DataFrame:
    """Valid alerts, one per alert id (the earliest message)."""
    a = alert_events(messages).where(F.col("valid"))
    w = Window.partitionBy("alert_id").orderBy("partition", "offset")
    return a.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


# ------------------------------------------------------------------ encode

def encode_payments(clean: DataFrame) -> DataFrame:
    """Payments as keyed envelopes (key = sender); the event id is a hash of
    the transaction id, so a replay produces the same events."""
    fields = [f for f in PAYLOAD_FIELDS if f in clean.columns and f != "loadshedding_stage"]
    payload_cols = []
    for f in fields:
        col = F.col(f)
        if f in ("timestamp", "sim_swap_timestamp"):
            col = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        elif f == "amount_zar":
            col = col.cast("double")
        payload_cols.append(col.alias(f))
    env = F.struct(
        F.concat(F.lit("evt_"), F.sha2(F.col("transaction_id"), 256).substr(1, 32))
        .alias("event_id"),
        F.lit(TX_EVENT).alias("event_type"), F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("produced_at"),
        F.col("sender_account_id").alias("partition_key"),
        F.struct(*payload_cols).alias("payload"))
    return clean.select(
        F.col("sender_account_id").alias("key"),
        F.to_json(env, {"ignoreNullFields": "false"}).alias("value"),
        "transaction_id", "timestamp")
