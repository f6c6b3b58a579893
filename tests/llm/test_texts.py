"""Text operators against brute-force versions on small made-up documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from payguard.llm import context_tree, decontaminate, quality, simhash, suffix_dedup
from tests.llm.rows import documents, held, prose


def test_levels_of_suffixes_know_every_earlier_stretch(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH", 7)
    rng = np.random.default_rng(5)
    data = rng.choice(np.frombuffer(b"ab\x00", np.uint8), 900)
    index, seen, at = suffix_dedup.SuffixIndex(data, 5), {}, 0
    for size in rng.integers(1, 60, 25):
        places = np.arange(at, min(at + size, len(data) - 4))
        docs = places // 11
        want = []
        for place, doc in zip(places.tolist(), docs.tolist()):
            want.append(seen.setdefault(data[place:place + 5].tobytes(), doc) < doc)
        assert index.add(places, docs).tolist() == want
        at += size
    held = [index._strings(places) for places, _ in index.levels]
    assert all((level[1:] > level[:-1]).all() for level in held)
    assert all(len(a) >= 2 * len(b) for a, b in zip(held, held[1:])) and sum(map(len, held)) >= len(seen)


def test_repeated_passages_match_a_byte_by_byte_search(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(suffix_dedup, "BATCH", 200)
    docs = documents(spark, [prose(4, 5000)[1000:1900], "é" * 40 + prose(6, 30), prose(6, 30)])
    seen, want = {}, {}
    for doc_id, text in sorted(held(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], doc_id) < doc_id:
                gone[at:at + 50] = b"\1" * 50
        want[doc_id] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    found = suffix_dedup.remove_repeats(docs).collect()
    got = {r.doc_id: (r.n_bytes, sum(r.spans[1::2]) - sum(r.spans[::2]), bytes(r.kept)) for r in found}
    assert got == want and sum(w[1] for w in want.values()) > 1500
    assert {r.doc_id: r.others.key for r in found} == {i: i for i in want}
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_passages(spark):
    text = prose(7, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    kept = sorted((r.doc_id or 9, len(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect())
    assert kept == [(1, len(text.encode())), (1, len(text.encode())), (2, 0), (9, 0)]


def test_benchmark_windows_match_a_plain_search(spark):
    long = prose(20, 40)
    items = spark.createDataFrame([(0, long), (1, "lamp; STONE"), (2, None), (3, "..."), (None, long)],
                                  "item_id long, text string")
    docs = documents(spark, ["zz " * 20 + long.upper() + " qq", "a lamp--stone b", "w" * (3 << 20) + " lamp stone"])
    patterns = defaultdict(set)
    for item, text in items.collect():
        words = decontaminate.words_of((text or "").encode())
        n = min(10, len(words))
        for at in range(len(words) - n + 1 if words else 0):
            patterns[tuple(words[at:at + n])].add("" if item is None else str(item))
    found = docs.select("doc_id", decontaminate.occurrences(docs.text, items).alias("f")).select(
        "doc_id", "f.*", decontaminate.covered(F.col("f.spans")).alias("n_hit"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for doc_id, text in held(docs).items():
        words, hit, names = decontaminate.words_of(text.encode()), set(), set()
        for n in {len(p) for p in patterns}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in patterns:
                    names |= patterns[tuple(words[at:at + n])]
                    hit |= {*range(at, at + n)}
        assert got[doc_id] == (len(words), len(hit), sorted(names))
    blocks = decontaminate.occurrences(docs.text, items, block_bytes=100)
    again = docs.select("doc_id", blocks["items"].alias("i")).collect()
    assert {r.doc_id: r.i for r in again} == {i: g[2] for i, g in got.items()}


def test_shift_table_lets_the_search_skip():
    windows = {" ".join(prose(s, 30).replace("\n", " ").split()[:10]).encode(): ["i"] for s in range(30)}
    table = decontaminate.Patterns.of(10, windows)
    assert len(table.buckets) > 15 and table.shifts.mean() > 7


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    base = prose(30, 200).split(" ")
    near = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 120, 3)]
    docs = documents(spark, near)
    found = simhash.near_duplicates(docs).collect()
    codes = {i: simhash.fingerprint(t.encode(), 4) for i, t in held(docs).items()}
    assert {r.doc_id: r.code & (1 << 64) - 1 for r in found} == codes
    least = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            least[a] = min(least[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found} == least
    assert len(set(least.values())) < len(near)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_bits_are_a_majority_of_shingle_hashes():
    words = "a b c d e a b c d".split()
    codes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(6)]
    assert simhash.fingerprint(b"A b  c\td e a b c d", 4) == sum(
        1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > 6)
    assert simhash.fingerprint(b"One", 4) == xxhash.xxh64_intdigest("one", 42)


def test_quality_counts_and_verdicts(spark):
    odd = "\n".join("### $$$ %%% &&& *** <<< >>> ||| @@@ ^^^".split()[i % 10] * (i % 7 + 3) for i in range(200))
    lines = "same line here\n" * 3 + "\n\n" + prose(40, 80)
    docs = documents(spark, [prose(s, 400) for s in range(50, 70)] + [odd, lines])
    docs = docs.withColumn("lang", F.lit("en"))
    found = docs.select("doc_id", "text", quality.quality(docs, quality.language_references(docs)).alias("q")).collect()
    for r in found:
        text = r.text or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        split = [x for x in text.split("\n") if x.encode().split()]
        assert (r.q.n_words, r.q.n_repeat_words, r.q.n_dup_lines) == (len(words), len(hit), len(split) - len(set(split)))
        assert r.q.word_chars == sum(len(w.decode()) for w in words)
        assert r.q.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.q.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words))
    verdicts = {r.doc_id: r.q.kept for r in found}
    assert all(verdicts[i] for i in range(12, 32)) and not verdicts[32] and not verdicts[0]


def test_copies_of_one_text_do_not_set_the_standard(spark):
    # Made up for the test: a long text of other words, in a third of the rows.
    bad = " ".join(f"{chr(97 + i * i % 23)}{chr(97 + i % 19)}q{i % 90}" for i in range(1500))
    clean = [(i, prose(200 + i, 300), "en") for i in range(80)]
    docs = spark.createDataFrame(clean + [(i, bad, "en") for i in range(80, 120)], "doc_id long, text string, lang string")
    docs = docs.repartition(6)
    references = quality.language_references(docs)
    once = quality.language_references(docs.dropDuplicates(["text"]))
    assert references["en"][1] == once["en"][1] and (references["en"][2] == once["en"][2]).all()
    kept = docs.filter(quality.quality(docs, references)["kept"]).select("doc_id").collect()
    assert {r.doc_id for r in kept} == {*range(80)}


def test_quality_without_rows_or_language(spark):
    docs = documents(spark)
    assert quality.language_references(docs.limit(0)) == {}
    kept = docs.select("doc_id", quality.quality(docs, {})["kept"].alias("kept")).collect()
    assert dict(map(tuple, kept))[8]


def test_context_tree_matches_the_definition(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 3000)
    docs = documents(spark, [prose(s, 30) for s in range(80, 100)]).filter("doc_id != 8")
    texts = {i: t.encode() for i, t in held(docs).items()}
    learned = {i for i in texts if zlib.crc32(str(i).encode()) % 10}
    counts = defaultdict(lambda: [0, 0])

    def decisions(text):
        data = b"\xff" * 4 + text + b"\xff"
        for at in range(4, len(data)):
            for k in range(8):
                yield data[at - 4:at][::-1], (1 << k) | data[at] >> (8 - k), data[at] >> (7 - k) & 1

    for doc_id in learned:
        for context, node, bit in decisions(texts[doc_id]):
            for depth in range(5):
                counts[context[:depth], node][bit] += 1

    def own(zeros, ones):
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    mixed = {}
    for depth in range(4, -1, -1):
        below = defaultdict(float)
        for (context, node), value in mixed.items():
            if len(context) == depth + 1:
                below[context[:depth], node] += value
        for (context, node), pair in [*counts.items()]:
            if len(context) == depth:
                longer = below[context, node]
                mixed[context, node] = own(*pair) if depth == 4 else math.log(.5) + np.logaddexp(own(*pair), longer)

    def chance(context, node, bit):
        value = None
        for depth in range(4, -1, -1):
            pair = counts.get((context[:depth], node), (0, 0))
            if sum(pair):
                here = (pair[bit] + .5) / (sum(pair) + 1)
                weight = 1 if depth == 4 else math.exp(math.log(.5) + own(*pair) - mixed[context[:depth], node])
                value = here if value is None else weight * here + (1 - weight) * value
        return .5 if value is None else value

    known = Counter(w for i in learned for w in context_tree.words_of(texts[i]))
    total, kinds = sum(known.values()), len(known)
    for r in context_tree.score(docs).collect():
        words = context_tree.words_of(texts[r.doc_id])
        assert r.held_out == (r.doc_id not in learned) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words))
        base = sum(math.log10((known[w] + .1) / (total + .1 * (kinds + 1))) for w in words)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(sum(math.log10(chance(*d)) for d in decisions(texts[r.doc_id])), rel=1e-5)
    assert context_tree.score(docs.limit(0)).count() == 0
