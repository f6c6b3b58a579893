"""Phrases, ranked search and SentencePiece ids against plain versions of their rules."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payguard.llm import collocations, pieces, search
from payguard.llm.tokenize import tokenizer_path
from tests.llm.rows import documents, held, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items() if len(p) == 2):
                continue
            score, k = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(collocations, "SHARD_BYTES", 4000)
    docs = documents(spark, ["new york city. New York, a\tb " * 20, "!?;\r\n", "lamp " * 50])
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, most in ((2, 10**6), (10, 40)):
        found = sorted(tuple(r) for r in collocations.phrases(docs, least, most).collect())
        assert found == plain_phrases(rows, least, most) and len(found) > 20
    assert collocations.phrases(docs.limit(0)).count() == 0


def test_words_that_share_a_code_are_an_error(spark, monkeypatch):
    row = {"lang": "en", "kind": 0, "shard": 0, "first": None, "second": None, "next": b"\1" * 16,
           "counts": b"\1" * 16, "words": b"one\xfftwo"}
    import pyarrow as pa
    with pytest.raises(ValueError):
        collocations._merged_words("en", pa.Table.from_pylist([row], collocations.STRIPES), 1)


def plain_search(docs, items, most):
    terms = {d: TERM.findall((t or "").translate(LOWER)) for d, t in docs}
    n, total = sum(bool(t) for t in terms.values()), sum(map(len, terms.values()))
    df = Counter(w for t in terms.values() for w in set(t))
    out = []
    for item, text in items:
        scores = []
        for doc, words in terms.items():
            tf, m = Counter(words), 75 + 25 * len(words) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10**9 * tf[w] // (1000 * tf[w] + 12 * m))
                        for w in TERM.findall((text or "").translate(LOWER)) if tf[w])
            scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:most], 1) if s < 0]
    return sorted(out)


def test_search_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(search, "QUERY_BYTES", 200)
    docs = documents(spark, [prose(s % 7, 5 + s) for s in range(60)] + [prose(50, 25)] * 15)
    texts = ["", None, "lamp lamp stone", prose(3, 20), prose(50, 12), "absent", "Né côté 12!"]
    items = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "item_id long, text string")
    for most in (1, 5, 20):
        found = sorted(tuple(r) for r in search.best_documents(docs, items, most).collect())
        assert found == plain_search(held(docs).items(), enumerate(texts), most)
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0


def test_largest_of_any_range():
    import numpy as np
    values = np.random.default_rng(3).integers(0, 9, 50)
    table = search.Maxima(values, 50)
    ranges = [(a, b) for a in range(50) for b in range(a + 1, 51)]
    found = table.of(*map(np.array, zip(*ranges)))
    assert found.tolist() == [a + int(values[a:b].argmax()) for a, b in ranges]


def test_piece_ids_are_those_of_the_library():
    encoder = pieces.PieceEncoder(tokenizer_path("piece_bpe_32k.model"), remembered=50)
    chosen, parts = random.Random(4), ["the", "in", "ion", "a", "b", " ", "  ", "\n", "\t", "▁", "é", "中", "\U0001f600",
                                       "\x00", "X", "1", ".", "-", "=", "ß", "st", "<s>", "<0x0A>"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 30))) for _ in range(3000)]
    for text in [*texts, "a" * 300, " " * 200 + "b", "=" * 90 + "-" * 37, prose(4, 3000)]:
        assert encoder.encode(text).tolist() == encoder.library.encode(text), text


def test_piece_columns_give_texts_back(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    found = documents(spark).withColumn("ids", pieces.encode(F.col("text"), path))
    for row in found.withColumn("back", pieces.decode(F.col("ids"), path)).collect():
        assert row.back == (row.text or "") and bool(row.ids) == bool(row.text)
