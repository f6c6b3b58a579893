"""Contract checks for payments and accounts.

Rows are never dropped silently: every payment row either reaches the clean
table or is listed with the rules it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.functions import vocab
from payguard.functions.rules import broken_rules, full_match, in_list, to_cents

PAYMENT_COLUMNS = [
    "transaction_id", "timestamp", "sender_account_id", "receiver_account_id",
    "amount_zar", "payment_rail", "merchant_category", "merchant_id",
    "sender_device_id", "sender_province", "receiver_province", "is_fraud",
    "fraud_type", "sim_swap_detected", "sim_swap_timestamp", "loadshedding_active",
    "loadshedding_stage",
]


def payment_rules() -> list[tuple[str, Column]]:
    """The transaction contract as named conditions that mark a row bad."""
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


def _judged(payments: DataFrame) -> DataFrame:
    """Distinct input rows with their occurrence count, broken rules and
    the outcome of the earliest-timestamp rule among valid rows of one id."""
    rows = payments.select(*PAYMENT_COLUMNS).groupBy(*PAYMENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("count"))
    rows = rows.withColumn("reasons", broken_rules(payment_rules()))
    ok = F.size("reasons") == 0
    by_id = Window.partitionBy("transaction_id")
    rows = rows.withColumn(
        "__first", F.min(F.when(ok, F.col("timestamp"))).over(by_id))
    rows = rows.withColumn(
        "__tied", F.sum(F.when(ok & (F.col("timestamp") == F.col("__first")), 1)
                        .otherwise(0)).over(by_id))
    winner = ok & (F.col("timestamp") == F.col("__first"))
    return rows.withColumn(
        "outcome",
        F.when(~ok, F.lit("bad"))
        .when(winner & (F.col("__tied") == 1), F.lit("kept"))
        .when(winner, F.lit("ambiguous"))
        .otherwise(F.lit("superseded"))).drop("__first", "__tied")


def conform_payments(rows: DataFrame) -> DataFrame:
    """Cast kept rows to the transaction contract: cents, defaults, date."""
    return rows.select(
        "transaction_id", "timestamp", "sender_account_id", "receiver_account_id",
        to_cents(F.col("amount_zar")).alias("amount_zar"),
        "payment_rail",
        F.coalesce("merchant_category", F.lit("unknown")).alias("merchant_category"),
        "merchant_id", "sender_device_id", "sender_province", "receiver_province",
        "is_fraud", "fraud_type",
        F.coalesce("sim_swap_detected", F.lit(False)).alias("sim_swap_detected"),
        "sim_swap_timestamp",
        F.coalesce("loadshedding_active", F.lit(False)).alias("loadshedding_active"),
        "loadshedding_stage",
        F.to_date("timestamp").alias("date"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Valid payments, one per transaction id, conformed to the contract."""
    return conform_payments(_judged(payments).where(F.col("outcome") == "kept"))


def quarantine_payments(payments: DataFrame) -> DataFrame:
    """Every distinct rejected payment row with its broken rules and count."""
    j = _judged(payments).where(F.col("outcome").isin("bad", "ambiguous"))
    reasons = F.when(F.col("outcome") == "ambiguous", F.array(F.lit("ambiguous_id"))) \
        .otherwise(F.col("reasons"))
    return j.select("transaction_id", "timestamp", "sender_account_id", "amount_zar",
                    reasons.alias("reasons"), "count")


def split_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) of the input. Every row is in one of them: a valid
    row that an earlier one with its id replaces is quarantined as superseded."""
    j = _judged(payments)
    clean = conform_payments(j.where(F.col("outcome") == "kept"))
    reasons = F.when(F.col("outcome") == "ambiguous", F.array(F.lit("ambiguous_id"))) \
        .when(F.col("outcome") == "superseded", F.array(F.lit("superseded"))) \
        .otherwise(F.col("reasons"))
    bad = j.where(F.col("outcome") != "kept").select(
        *PAYMENT_COLUMNS, reasons.alias("reasons"), "count")
    return clean, bad


# ---------------------------------------------------------------- accounts

def account_rules() -> list[tuple[str, Column]]:
    c = F.col
    phone = c("registration_phone")
    return [
        ("bad_bank", ~in_list(c("bank"), vocab.BANKS)),
        ("bad_province", ~in_list(c("province"), vocab.PROVINCES)),
        ("bad_age", c("account_age_days") < 0),
        ("bad_phone", phone.isNull() | ~phone.startswith("+27") | (F.length(phone) != 12)),
    ]


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with a validity flag and the sorted names of broken rules."""
    reasons = broken_rules(account_rules())
    return accounts.withColumn("reasons", reasons).withColumn(
        "valid", F.size("reasons") == 0)


def normalize_phone(col: Column) -> Column:
    """A registration phone in +27 international form, or null.

    Spaces, tabs, hyphens and round brackets are removed first. Local 0x
    mobile numbers get the country code; an 11-character string starting
    27 gets a plus (whatever its other characters are).
    """
    s = F.regexp_replace(col, r"[ \t\-()]", "")
    return (F.when(full_match(s, r"\+27[6-8][0-9]{8}"), s)
            .when(full_match(s, r"0[6-8][0-9]{8}"), F.concat(F.lit("+27"), F.substring(s, 2, 9)))
            .when(s.startswith("27") & (F.length(s) == 11), F.concat(F.lit("+"), s)))


def normalize_phones(accounts: DataFrame) -> DataFrame:
    norm = normalize_phone(F.col("registration_phone"))
    return accounts.select(
        "account_id", "registration_phone", norm.alias("normalized"),
        full_match(norm, r"\+27[6-8][0-9]{8}").alias("strict_valid"))


def phone_accounts(accounts: DataFrame, swaps: DataFrame) -> DataFrame:
    """Per phone number in international form, the accounts registered on it,
    and how often and when last its SIM was swapped."""
    held = accounts.select(normalize_phone(F.col("registration_phone")).alias("phone"), "account_id").groupBy(
        "phone").agg(F.array_sort(F.collect_set("account_id")).alias("accounts"))
    swapped = swaps.select(normalize_phone(F.col("phone_number")).alias("phone"), "swap_timestamp").groupBy(
        "phone").agg(F.count("*").alias("swaps"), F.max("swap_timestamp").alias("last_swap"))
    return held.where("phone is not null").join(swapped, "phone", "left").select(
        "phone", "accounts", F.size("accounts").cast("long").alias("n_accounts"),
        F.coalesce("swaps", F.lit(0)).cast("long").alias("swaps"), "last_swap")


def luhn_ok(digits: Column) -> Column:
    """Luhn checksum of a digit string is zero (every second digit from the
    right doubled, minus 9 above 9)."""
    rev = F.reverse(digits)
    arr = F.transform(F.split(rev, ""), lambda d: d.cast("int"))
    total = F.aggregate(
        F.transform(arr, lambda d, i: F.when(i % 2 == 1,
                                             F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2))
                    .otherwise(d)),
        F.lit(0), lambda acc, x: acc + x)
    return total % 10 == 0


def luhn_check_digit(first12: Column) -> Column:
    """The digit that makes `first12` followed by it pass the Luhn check."""
    rev = F.reverse(first12)
    arr = F.transform(F.split(rev, ""), lambda d: d.cast("int"))
    total = F.aggregate(
        F.transform(arr, lambda d, i: F.when(i % 2 == 0,
                                             F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2))
                    .otherwise(d)),
        F.lit(0), lambda acc, x: acc + x)
    return ((F.lit(10) - total % 10) % 10).cast("int")


def audit_national_ids(accounts: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Check national id numbers and derive check digit, birth date, gender
    and citizenship. The century of the birth year is decided against
    `as_of`, not the wall clock, so results are reproducible."""
    idn = F.col("id_number")
    fmt_ok = full_match(idn, "[0-9]{13}")
    yy = F.substring(idn, 1, 2).cast("int")
    cur = F.year(F.lit(as_of).cast("date")) % 100
    year = F.when(yy <= cur, 2000 + yy).otherwise(1900 + yy)
    birth = F.try_to_date(
        F.concat(F.lpad(year.cast("string"), 4, "0"), F.substring(idn, 3, 4)), "yyyyMMdd")
    luhn = luhn_ok(idn)
    reason = (F.when(idn.isNull(), F.lit("missing"))
              .when(~fmt_ok, F.lit("format"))
              .when(birth.isNull(), F.lit("bad_date"))
              .when(~luhn, F.lit("bad_checksum")))
    return accounts.select(
        "account_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(fmt_ok, luhn_check_digit(F.substring(idn, 1, 12))).alias("expected_check_digit"),
        F.when(fmt_ok, birth).alias("birth_date"),
        F.when(fmt_ok, F.when(F.substring(idn, 7, 4).cast("int") >= 5000, F.lit("M"))
               .otherwise(F.lit("F"))).alias("gender"),
        F.when(fmt_ok, F.substring(idn, 11, 1) == "0").alias("citizen"),
    )


def audit_payment_ids(accounts: DataFrame) -> DataFrame:
    """Failure counts per bank for account numbers, instant-payment ids and
    branch codes. The bank lookup is a literal map, so no join is needed."""
    codes = F.create_map(*[x for k, v in vocab.BRANCH_CODES.items() for x in (F.lit(k), F.lit(v))])
    expected_id = F.concat(normalize_phone(F.col("registration_phone")), F.lit("@"), F.col("bank"))
    bank_ok = full_match(F.col("bank"), "[a-z_]+")
    acct_ok = full_match(F.col("account_number"), "[0-9]{9,11}")
    payshap_ok = F.col("payshap_id").isNull() | F.coalesce(
        (F.col("payshap_id") == expected_id) & bank_ok, F.lit(False))
    branch_ok = F.coalesce(F.col("branch_code") == F.element_at(codes, F.col("bank")), F.lit(False))
    return accounts.groupBy("bank").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(~acct_ok).alias("bad_account_number"),
        F.count_if(~payshap_ok).alias("bad_payshap_id"),
        F.count_if(~branch_ok).alias("bad_branch_code"),
    )


# ---------------------------------------------------------------- datasets

def check_dataset(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The five dataset gates on stored tables, as (check, value, passed)."""
    p = payments.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud"),
        F.min("amount_zar").alias("min_amount"),
    )
    repeated = (payments.groupBy("transaction_id").count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_ids")))
    a = accounts.agg(F.count(F.lit(1)).alias("accounts"))
    m = p.crossJoin(repeated).crossJoin(a)
    rate = F.try_divide(F.col("fraud").cast("double"), F.col("n").cast("double"))
    rows = [
        ("fraud_rate_in_range", rate,
         F.coalesce((rate >= 0.0001) & (rate <= 0.05), F.lit(False))),
        ("payments_nonempty", F.col("n").cast("double"), F.col("n") > 0),
        ("accounts_nonempty", F.col("accounts").cast("double"), F.col("accounts") > 0),
        ("min_amount_positive", F.col("min_amount"),
         F.coalesce(F.col("min_amount") > 0, F.lit(False))),
        ("unique_transaction_ids", F.col("repeated_ids").cast("double"),
         F.col("repeated_ids") == 0),
    ]
    return m.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), v.cast("double").alias("value"),
                 ok.alias("passed")) for n, v, ok in rows])).alias("r")).select("r.*")


def profile_dataset(clean: DataFrame) -> DataFrame:
    """Profile of clean payments as long (section, name, value) rows:
    counts, fraud rate, rail and category shares, amount
    statistics and fraud-type counts."""
    base = clean.withColumn("amount", F.col("amount_zar").cast("double"))
    total = base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce("is_fraud", F.lit(False))).alias("fraud"),
        F.mean("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"),
        F.min("amount").alias("min"),
        F.percentile("amount", 0.25).alias("p25"),
        F.percentile("amount", 0.5).alias("p50"),
        F.percentile("amount", 0.75).alias("p75"),
        F.max("amount").alias("max"),
        F.countDistinct("sender_account_id").alias("senders"),
    )
    stats = total.select(F.explode(F.array(*[
        F.struct(F.lit(sec).alias("section"), F.lit(n).alias("name"),
                 F.col(src).cast("double").alias("value"))
        for sec, n, src in [
            ("count", "rows", "rows"), ("count", "senders", "senders"),
            ("count", "fraud", "fraud"),
            ("amount", "count", "rows"), ("amount", "mean", "mean"), ("amount", "std", "std"),
            ("amount", "min", "min"), ("amount", "25%", "p25"), ("amount", "50%", "p50"),
            ("amount", "75%", "p75"), ("amount", "max", "max")]
    ] + [F.struct(F.lit("rate").alias("section"), F.lit("fraud_rate").alias("name"),
                  F.try_divide(F.col("fraud").cast("double"), F.col("rows").cast("double"))
                  .alias("value"))])).alias("r")).select("r.*")
    n = total.select("rows")
    rails = (base.groupBy("payment_rail").count().crossJoin(n)
             .select(F.lit("rail_share").alias("section"), F.col("payment_rail").alias("name"),
                     (F.col("count") / F.col("rows")).alias("value")))
    cats = (base.groupBy("merchant_category").count().crossJoin(n)
            .select(F.lit("category_share").alias("section"),
                    F.col("merchant_category").alias("name"),
                    (F.col("count") / F.col("rows")).alias("value")))
    types = (base.where(F.col("fraud_type").isNotNull()).groupBy("fraud_type").count()
             .select(F.lit("fraud_type").alias("section"), F.col("fraud_type").alias("name"),
                     F.col("count").cast("double").alias("value")))
    return stats.unionByName(rails).unionByName(cats).unionByName(types)
