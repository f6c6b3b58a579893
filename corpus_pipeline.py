"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns what it keeps;
the last returns the packed pieces. `run` writes every stage's result to the
shared folder that spark.checkpoint.dir names, so a lost executor costs the
current stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm import decontaminate, packing, quality, simhash, suffix_dedup
from payguard.llm.tokenize import tokenizer_path
from payguard.session import checkpoint_dir, materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and read like their language."""
    found = quality.quality(docs, quality.language_references(docs))
    return docs.filter(found["kept"])


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows that share an id are told apart by their texts: of equal ones one stays,
    and a text goes only for its own group's sake. Rows without an id stay.
    """
    found = materialize(simhash.near_duplicates(docs, width=4, radius=4))
    row = F.struct("doc_id", "text_mark")
    first = found.groupBy("group").agg(F.min(row).alias("first"))
    rows = found.groupBy("group", "doc_id", "text_mark").agg(F.count("*").alias("rows")).join(
        first, "group").select("doc_id", "text_mark", "rows", (row != F.col("first")).alias("copy"))
    mark = "_".join(["mark", *docs.columns])  # no column has this name yet
    named, key = docs.withColumn(mark, F.xxhash64("text")), ["doc_id", mark]
    rows = rows.withColumnRenamed("text_mark", mark)
    repeated = rows.filter("rows > 1 and not copy").select(key)
    single = named.join(rows.filter("rows > 1 or copy").select(key), key, "left_anti")
    return single.unionByName(named.join(repeated, key, "left_semi").dropDuplicates(key)).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of earlier documents; those with nothing left go.
    Letters that a cut splits go as a whole."""
    found = suffix_dedup.remove_repeats(docs)
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.translate(F.make_valid_utf8(text), "\ufffd", ""))
    columns = {"doc_id": F.col("doc_id"), "text": whole, "n_chars": F.length(whole).cast("long")}
    kept = found.select(*[columns.get(c, F.col("others")[c]).alias(c) for c in docs.columns])
    return kept.filter("text != ''")


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.occurrences(docs["text"], items)
    return docs.filter(F.size(found["items"]) == 0)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4,096 ids."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", clean_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
