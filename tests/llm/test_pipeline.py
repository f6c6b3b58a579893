"""The corpus pipeline over a small data folder."""

import numpy as np

import corpus_pipeline
from payguard.llm import simhash
from tests.llm.rows import prose


def test_stages_drop_what_they_judge_and_pack_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    lengths = [len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed.limit(20).collect()]
    assert all(lengths)


def test_texts_with_repeated_ids_stay_apart(spark):
    texts = {name: prose(seed, 80) for name, seed in (("a", 1), ("b", 2), ("c", 3))}
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (1, "c"), (None, "a"), (4, None), (5, None)]
    docs = spark.createDataFrame([(i, texts.get(t), t) for i, t in rows], "doc_id long, text string, text_mark string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text_mark or "") for r in kept.collect()) == [
        (0, "a"), (1, "a"), (1, "c"), (2, "b"), (4, "")]


def test_near_duplicates_without_adaptive_execution(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = spark.createDataFrame([(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(2, 50))], "doc_id long, text string")
        found = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
        assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 3)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
