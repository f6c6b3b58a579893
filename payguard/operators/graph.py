"""The account / device / merchant payment graph as vertex and edge tables.

Vertices are (type, id, features); edges are (relation, src, dst, weight)
with parallel payments folded into the weight. Edges are aggregated before
they are checked against the vertex table, so a busy sender contributes one
row per distinct neighbour to the join, not one row per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions import vocab
from payguard.operators.sequence import positions
from payguard.operators.components import connected_components
from payguard.session import materialize

SENDER = "sender_account_id"

# Relation name -> (source vertex type, destination vertex type).
RELATIONS = {
    "transacts_with": ("account", "merchant"),
    "uses_device": ("account", "device"),
    "shared_by": ("device", "account"),
    "payshap_transfer": ("account", "account"),
    "eft_transfer": ("account", "account"),
}

# Feature vector length per vertex type.
DIMENSIONS = {"account": 2, "device": 1, "merchant": 1}

# Percent of each stratum; the rest is the test set.
SPLITS = (("train", 70), ("validation", 15))


def graph_vertices(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account with [ln(1 + income), ln(1 + age)] (null or negative
    as 0), and every distinct device and merchant with [1.0]."""
    def nonneg(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    acc = accounts.select(F.lit("account").alias("type"), F.col("account_id").alias("id"),
                          F.array(nonneg("monthly_income_zar"), nonneg("account_age_days"))
                          .alias("features"))
    one = F.array(F.lit(1.0))
    dev = (clean.where(F.col("sender_device_id").isNotNull())
           .select(F.lit("device").alias("type"), F.col("sender_device_id").alias("id"))
           .distinct().withColumn("features", one))
    mer = (clean.where(F.col("merchant_id").isNotNull())
           .select(F.lit("merchant").alias("type"), F.col("merchant_id").alias("id"))
           .distinct().withColumn("features", one))
    return acc.unionByName(dev).unionByName(mer)


def raw_edges(clean: DataFrame) -> DataFrame:
    """(relation, src, dst, weight) from payments, before endpoint checks."""
    rail = F.col("payment_rail")
    def edge(relation, src, dst):
        return F.struct(relation.alias("relation"), F.col(src).alias("src"),
                        F.col(dst).alias("dst"))
    per_payment = clean.select(F.explode(F.array(
        edge(F.lit("transacts_with"), SENDER, "merchant_id"),
        edge(F.lit("uses_device"), SENDER, "sender_device_id"),
        edge(F.lit("shared_by"), "sender_device_id", SENDER),
        edge(F.when(rail == "PAYSHAP", F.lit("payshap_transfer"))
             .when(rail == "EFT", F.lit("eft_transfer")), SENDER, "receiver_account_id"),
    )).alias("e")).select("e.*")
    return (per_payment.where(F.col("relation").isNotNull() & F.col("src").isNotNull()
                              & F.col("dst").isNotNull())
            .groupBy("relation", "src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def _typed(edges: DataFrame) -> DataFrame:
    m = F.create_map(*[x for r, (s, d) in RELATIONS.items()
                       for x in (F.lit(r), F.struct(F.lit(s).alias("s"), F.lit(d).alias("d")))])
    return edges.withColumn("__types", F.element_at(m, F.col("relation")))


def graph_edges(clean: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose both endpoints are vertices of the right type."""
    e = _typed(raw_edges(clean))
    v = vertices.select("type", "id")
    src = v.select(F.col("type").alias("__st"), F.col("id").alias("src"))
    dst = v.select(F.col("type").alias("__dt"), F.col("id").alias("dst"))
    e = e.join(src, (e["src"] == src["src"]) & (e["__types.s"] == src["__st"]), "left_semi")
    e = e.join(dst, (e["dst"] == dst["dst"]) & (e["__types.d"] == dst["__dt"]), "left_semi")
    return e.select("relation", "src", "dst", "weight")


def write_graph(vertices: DataFrame, edges: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write vertex and edge tables under `path` and read them back."""
    spark = vertices.sparkSession
    vertices.write.mode("overwrite").parquet(path + "/vertices")
    edges.write.mode("overwrite").partitionBy("relation").parquet(path + "/edges")
    return (spark.read.parquet(path + "/vertices"),
            spark.read.parquet(path + "/edges").select("relation", "src", "dst", "weight"))


def ring_labels(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """1 for accounts that sent a FRAUD_RING payment (any case), else 0."""
    ring = (clean.where(F.upper("fraud_type") == "FRAUD_RING")
            .select(F.col(SENDER).alias("account_id")).distinct()
            .withColumn("__ring", F.lit(1)))
    return accounts.select("account_id").join(ring, "account_id", "left").select(
        "account_id", F.coalesce("__ring", F.lit(0)).cast("int").alias("label"))


def degree_stats(edges: DataFrame, labels: DataFrame, cap: int = 20) -> DataFrame:
    """Device degree per account (distinct devices and total uses), as a
    capped histogram per class with the class means on every row."""
    deg = (edges.where(F.col("relation") == "uses_device")
           .groupBy(F.col("src").alias("account_id"))
           .agg(F.count(F.lit(1)).alias("devices"), F.sum("weight").alias("uses")))
    per = labels.join(deg, "account_id", "left").select(
        "label", F.coalesce("devices", F.lit(0)).alias("devices"),
        F.coalesce("uses", F.lit(0)).alias("uses"))
    means = per.groupBy("label").agg(F.avg("devices").alias("mean_devices"),
                                     F.avg("uses").alias("mean_uses"))
    hist = per.groupBy("label", F.least("devices", F.lit(cap)).cast("int").alias("degree")).agg(
        F.count(F.lit(1)).alias("accounts"))
    return hist.join(means, "label").select("label", "degree", "accounts", "mean_devices",
                                            "mean_uses")


def neighbor_mean(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per relation and destination vertex: the weight-counted mean of the
    source feature vectors (a zero vector without incoming edges)."""
    e = _typed(edges)
    src = vertices.select(F.col("type").alias("__st"), F.col("id").alias("src"), "features")
    j = e.join(src, (e["src"] == src["src"]) & (e["__types.s"] == src["__st"]))
    parts = (j.select("relation", "dst", "weight", F.posexplode("features").alias("i", "x"))
             .groupBy("relation", "dst", "i")
             .agg(F.sum(F.col("weight") * F.col("x")).alias("sx"),
                  F.sum("weight").alias("w")))
    means = (parts.groupBy("relation", "dst")
             .agg(F.array_sort(F.collect_list(F.struct("i", (F.col("sx") / F.col("w"))
                                                       .alias("m")))).alias("__m"),
                  F.max("w").alias("in_weight"))
             .select("relation", "dst", F.transform("__m", lambda s: s["m"]).alias("mean"),
                     "in_weight"))
    rel = vertices.sparkSession.createDataFrame(
        [(r, s, d, DIMENSIONS[s]) for r, (s, d) in RELATIONS.items()],
        "relation string, __st string, __dt string, __dim int")
    targets = F.broadcast(rel).join(
        vertices.select(F.col("type").alias("__dt"), F.col("id").alias("dst")), "__dt")
    out = targets.join(means, ["relation", "dst"], "left")
    zero = F.array_repeat(F.lit(0.0), F.col("__dim"))
    return out.select("relation", "dst", F.coalesce("mean", zero).alias("mean"),
                      F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight"))


def stratified_split(labelled: DataFrame, key: str = "account_id", seed: int = 42,
                     strata: list[str] | None = None) -> DataFrame:
    """Per stratum (label, and optionally more columns) with n rows:
    floor(0.70 n) train, floor(0.15 n) validation, the rest test.

    Rows are ranked by a seeded hash of the key. The rank is exact but never
    held by one task: it is a running count per (stratum, hash bucket) plus
    the counts of earlier buckets, so a large class spreads over buckets.
    """
    strata = strata or ["label"]
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = labelled.withColumns({"__h": h, "__hb": F.floor(h / F.lit(2 ** 53))})
    ranked = positions(rows, strata, "__hb", [F.col("__h"), F.col(key)], "__rank")
    counts = labelled.groupBy(*strata).agg(F.count(F.lit(1)).alias("__n"))
    j = ranked.join(counts, strata)
    train = F.floor(F.col("__n") * SPLITS[0][1] / 100)
    val = F.floor(F.col("__n") * SPLITS[1][1] / 100)
    split = (F.when(F.col("__rank") <= train, F.lit("train"))
             .when(F.col("__rank") <= train + val, F.lit("validation"))
             .otherwise(F.lit("test")))
    return j.select(*[c for c in labelled.columns], split.alias("split"))


def shard_of_bank() -> F.Column:
    """The training shard of an account's bank: five shards, three small
    banks folded into larger ones; other bank names belong to none."""
    folds = {b: vocab.SHARD_FOLDS.get(b, b) for b in vocab.BANKS}
    m = F.create_map(*[x for k, v in folds.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, F.col("bank"))


def bank_shards(accounts: DataFrame, labels: DataFrame, seed: int = 42) -> DataFrame:
    """Accounts of each bank shard with their ring label and a stratified
    split computed within the shard."""
    a = accounts.select("account_id", shard_of_bank().alias("shard")).where(
        F.col("shard").isNotNull())
    rows = a.join(labels, "account_id")
    return stratified_split(rows, seed=seed, strata=["shard", "label"]).select(
        "account_id", "shard", "label", "split")


def graph_summary(vertices: DataFrame, edges: DataFrame, split: DataFrame) -> DataFrame:
    """Vertices per type, edge rows and weight per relation, and accounts
    and fraud share per split, as (kind, name, count, weight, fraud_share)."""
    v = vertices.groupBy(F.col("type").alias("name")).agg(F.count(F.lit(1)).alias("count"))
    e = edges.groupBy(F.col("relation").alias("name")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("weight").alias("weight"))
    s = split.groupBy(F.col("split").alias("name")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("label").alias("fraud_share"))
    return (v.select(F.lit("vertex").alias("kind"), "name", "count",
                     F.lit(None).cast("long").alias("weight"),
                     F.lit(None).cast("double").alias("fraud_share"))
            .unionByName(e.select(F.lit("edge").alias("kind"), "name", "count",
                                  F.col("weight").cast("long").alias("weight"),
                                  F.lit(None).cast("double").alias("fraud_share")))
            .unionByName(s.select(F.lit("split").alias("kind"), "name", "count",
                                  F.lit(None).cast("long").alias("weight"), "fraud_share")))


def device_components(clean: DataFrame, max_accounts_per_device: int = 50) -> DataFrame:
    """(account_id, device, comp) over the account-device graph; comp is the
    smallest account id of the component.

    Devices used by more than `max_accounts_per_device` accounts (shared
    terminals) are left out.
    """
    pairs = (clean.where(F.col("sender_device_id").isNotNull())
             .select(F.col(SENDER).alias("account_id"), F.col("sender_device_id").alias("device"))
             .distinct())
    busy = pairs.groupBy("device").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > max_accounts_per_device)
    pairs = materialize(pairs.join(busy, "device", "left_anti"))
    # The first letter keeps accounts apart from devices, and smaller than them.
    node = F.concat(F.lit("a"), "account_id")
    found = connected_components(pairs.select(node.alias("a"), F.concat(F.lit("d"), "device").alias("b")))
    return pairs.join(found, node == F.col("node")).select(
        "account_id", "device", F.expr("substring(component, 2)").alias("comp"))


def shared_device_rings(clean: DataFrame, max_accounts_per_device: int = 50) -> DataFrame:
    """Groups of at least two accounts linked through shared devices."""
    comp = device_components(clean, max_accounts_per_device)
    return (comp.groupBy(F.col("comp").alias("ring_id"))
            .agg(F.array_sort(F.collect_set("account_id")).alias("accounts"),
                 F.count_distinct("device").alias("n_devices"))
            .withColumn("n_accounts", F.size("accounts").cast("long"))
            .where(F.col("n_accounts") >= 2)
            .select("ring_id", "accounts", "n_accounts", "n_devices"))
