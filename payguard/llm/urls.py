"""Allow and block lists of hosts and paths, applied to many URLs.

A listed entry is a canonical URL: a host and the start of a path. Each page's
URL is written in the same form, once per parent domain and listed path
length. A blocked Bloom filter, one 64-bit word per entry's block, drops the
forms that are certainly not listed; an exact join checks what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bits set per entry, and the most 64-bit words (16 MB). A longer list only
# lets more forms through to the join.
PROBES = 4
MOST_WORDS = 1 << 21


def host_of(url: Column) -> Column:
    """The lower-case host; empty without `://`."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    bits = F.lit(0).cast("long")
    mixed = F.xxhash64(key, F.lit("bits"))
    for probe in range(PROBES):
        place = F.shiftrightunsigned(mixed, 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _filter(listed: DataFrame, words: int) -> DataFrame:
    """One row: the filter's words in order."""
    held = listed.groupBy(_word(F.col("key"), words).cast("long").alias("id")).agg(
        F.bit_or(_bits(F.col("key"))).alias("bits"))
    every = listed.sparkSession.range(words).join(held, "id", "left")
    pair = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(pair)).getField("bits"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host and path), such as ("block", "example.com/en/")."""
    rows = [(verdict, *rule.partition("/")[::2]) for verdict, rule in rules]
    return spark.createDataFrame([(v, h, f"/{p}") for v, h, p in rows], "verdict string, host string, path string")


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    `rules` has verdict, host and path. A rule fits its host and all
    subdomains where the page's path starts with the rule's; the longest
    fitting rule decides, and of equal entries the blocking one. A page with no
    listed form gets `otherwise`. Rules without a host are left out. A null URL
    has an empty host and path and fits no rule; repeated pages each keep
    their row.
    """
    listed = rules.filter("host != ''").groupBy(
        F.concat(F.translate("host", UPPER, UPPER.lower()), F.coalesce("path", F.lit(""))).alias("key"),
        F.length(F.coalesce("path", F.lit(""))).alias("path_length")).agg(F.max("verdict").alias("listed_verdict"))
    words = 1
    while words * 4 < listed.count() and words < MOST_WORDS:
        words *= 2
    held = _filter(listed, words).scalar()
    lengths = listed.agg(F.sort_array(F.collect_set("path_length"))).scalar()

    page = pages.select(
        F.monotonically_increasing_id().alias("row"), pages[id_column].alias("page_id"),
        host_of(pages[url_column]).alias("host"), path_of(pages[url_column]).alias("path"),
        held.alias("held"), lengths.alias("lengths"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    forms = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    possible = F.filter(forms, lambda k: F.get("held", _word(k, words)).bitwiseAND(_bits(k)) == _bits(k))

    joined = page.withColumn("key", F.explode_outer(possible)).join(listed, "key", "left")
    longest = F.max(F.when(F.col("listed_verdict").isNotNull(),
                           F.struct(F.length("key").alias("n"), "key", F.col("listed_verdict").alias("verdict"))))
    return joined.groupBy("row", "page_id", "host", "path").agg(longest.alias("best")).select(
        "page_id", "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
