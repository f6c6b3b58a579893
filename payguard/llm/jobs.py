"""The text operators applied to whole tables with production parameters.

Each job takes a session and a data folder and returns one row per document,
page or piece, with digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm import (collocations, context_tree, decontaminate, packing, pages, pieces, quality, search, shards,
                          simhash, suffix_dedup, token_files, urls)
from payguard.llm.tokenize import tokenizer_path
from payguard.session import checkpoint_dir

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which."""
    docs = _table(spark, folder, "documents")
    found = decontaminate.occurrences(docs["text"], _table(spark, folder, "benchmark"))
    hit = decontaminate.covered(F.col("found.spans"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict per document, against its language over all documents."""
    docs = _table(spark, folder, "documents")
    found = quality.quality(docs, quality.language_references(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of an earlier one."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return urls.judge(_table(spark, folder, "pages"), urls.rule_table(spark, URL_RULES))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under the byte model and the word shares."""
    found = context_tree.score(_table(spark, folder, "documents"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                        (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near-equal bytes, with equal texts together."""
    found = shards.assign(_table(spark, folder, "documents"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = _table(spark, folder, "pages")
    text = pages.main_text(F.col("html"))
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the token files, read back from them."""
    files = token_files.write(_table(spark, folder, "documents"), checkpoint_dir(spark),
                              tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_files.read(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations.phrases(_table(spark, folder, "documents"), least=10, most=2000)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=20)


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids and the text they decode to, as digests."""
    path = tokenizer_path("piece_bpe_32k.model")
    found = _table(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), path).alias("ids"))
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(pieces.decode(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))
