"""Phrases whose words stick together, counted with stripes.

A stripe holds, for one prefix of words, how often each next word follows it.
Blocks of text make stripes of two-word prefixes and one of the empty prefix;
stripes of equal prefixes are added up element by element. One stripe then tells
how often its prefix occurs (its sum, the ends of pieces included), how often each
longer phrase does (its elements), and whether a longer phrase makes the prefix
superfluous (its largest element).

Words travel as 64-bit codes. The stripes of the empty prefix carry the words
themselves, and two words with one code are an error, never a wrong count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.columns import LOWER_ASCII, picked, text_bytes, texts
from payguard.session import materialize

END = b"\xff"  # never part of a text in UTF-8
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes(END[0] if c in PIECE_ENDS else LOWER_ASCII[c] for c in range(256))
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 8 << 20
UNKNOWN_LANGUAGE = "und"

WORDS, PAIRS = 0, 1
STRIPES = pa.schema([("lang", pa.string()), ("kind", pa.int32()), ("shard", pa.int64()), ("first", pa.binary()),
                     ("second", pa.binary()), ("next", pa.binary()), ("counts", pa.binary()), ("words", pa.binary())])
STRIPES_DDL = ("lang string, kind int, shard long, first binary, second binary, next binary, counts binary, "
               "words binary")
COUNTED = pa.schema([("lang", pa.string()), ("first", pa.int64()), ("second", pa.int64()), ("third", pa.int64()),
                     ("count", pa.int64()), ("prefix", pa.int64()), ("longest", pa.int64()), ("word", pa.string())])
COUNTED_DDL = ("lang string, first long, second long, third long, count long, prefix long, longest long, word string")


class Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    changed = np.zeros(max(len(keys[0]) - 1, 0), bool)
    for key in keys:
        changed |= key[1:] != key[:-1]
    return np.flatnonzero(np.append(len(keys[0]) > 0, changed))[:len(keys[0])]


def _cut(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard that occurs in a sorted array, with its part."""
    starts = _runs(shards)
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(shards)]):
        yield int(shards[a]), slice(a, b)


def _shard(codes: np.ndarray, shards: int) -> np.ndarray:
    return (codes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def _stripes(lang: str, held: list[bytes], shards: int) -> Iterator[tuple]:
    """The stripes of one language in a block of texts, one row per shard."""
    numbers = Numbers({END: 0})
    spread = (text.translate(FOLDED).replace(END, b" \xff ").split() for text in held)
    places = np.concatenate([np.array([*map(numbers.__getitem__, words), 0], np.int64) for words in spread]
                            + [np.zeros(2, np.int64)])
    words = [*numbers]
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) or 1 for w in words), np.uint64, len(words))
    codes[0] = 0
    order = np.argsort(codes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes, counts = codes[order], np.bincount(places, minlength=len(words))[order]
    for shard, own in _cut(_shard(codes, shards)):
        own = slice(max(own.start, 1), own.stop)  # the end has code zero and stands first
        if own.start < own.stop:
            named = END.join([words[i] for i in order[own].tolist()])
            yield lang, WORDS, shard, None, None, codes[own].tobytes(), counts[own].astype("<i8").tobytes(), named

    ranked = rank[places]
    first, second, third = ranked[:-2], ranked[1:-1], ranked[2:]
    inside = (first > 0) & (second > 0)
    pairs, of = np.unique(first[inside] * len(words) + second[inside], return_inverse=True)
    keys, counts = np.unique(of * len(words) + third[inside], return_counts=True)
    of, third = np.divmod(keys, len(words))
    first, second = np.divmod(pairs[of], len(words))
    first, second, third = codes[first], codes[second], codes[third]
    shard = _shard(first * np.uint64(0x9E3779B97F4A7C15) ^ second, shards)
    order = np.argsort(shard, kind="stable")
    columns = [c[order] for c in (first, second, third, counts.astype("<i8"))]
    for number, own in _cut(shard[order]):
        yield lang, PAIRS, number, *[c[own].tobytes() for c in columns], None


def _merged_words(lang: str, rows: pa.Table, least: int) -> pa.Table:
    """The words of a shard that occur often enough, and in the first row, without
    a code, how many occurrences of words there are."""
    codes, counts = _joined(rows, "next", "<u8"), _joined(rows, "counts", "<i8")
    words = np.array([w for part in rows["words"] for w in part.as_py().split(END)], object)
    order = np.argsort(codes, kind="stable")
    codes, counts, words = codes[order], counts[order], words[order]
    starts = _runs(codes)
    same = np.ones(len(codes), bool)
    same[1:] = (codes[1:] != codes[:-1]) | (words[1:] == words[:-1])
    if not same.all():
        raise ValueError("two different words share a 64-bit code")
    sums = np.add.reduceat(counts, starts)
    kept = sums >= least
    names = [None] + [w.decode("utf-8", "replace") for w in words[starts[kept]]]
    return _counted(lang, np.append(np.uint64(0), codes[starts[kept]]), 0, 0, np.append(sums.sum(), sums[kept]), 0, 0,
                    names)


def _merged_pairs(lang: str, rows: pa.Table, least: int) -> pa.Table:
    """Phrases of two and three words that occur often enough, from one shard's stripes."""
    first, second, third = (_joined(rows, c, "<u8") for c in ("first", "second", "next"))
    counts = _joined(rows, "counts", "<i8")
    order = np.lexsort((third, second, first))
    first, second, third, counts = first[order], second[order], third[order], counts[order]
    starts = _runs(first, second, third)
    first, second, third, counts = first[starts], second[starts], third[starts], np.add.reduceat(counts, starts)
    starts = _runs(first, second)
    total = np.add.reduceat(counts, starts)
    extended = np.where(third > 0, counts, 0)
    longest = np.maximum.reduceat(extended, starts)
    longest[longest < least] = 0
    kept = total >= least
    at = starts[kept]
    pairs = _counted(lang, first[at], second[at], 0, total[kept], 0, longest[kept])
    prefix = np.repeat(total, np.diff(np.append(starts, len(counts))))
    at = np.flatnonzero(extended >= least)
    return pa.concat_tables([pairs, _counted(lang, first[at], second[at], third[at], counts[at], prefix[at], 0)])


def _joined(rows: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_py(), kind) for v in rows[column]])


def _counted(lang: str, first: np.ndarray, *columns: np.ndarray | int | list) -> pa.Table:
    numbers = [np.broadcast_to(np.asarray(c), len(first)) for c in (first, *columns[:5])]
    arrays = [pa.array(np.ascontiguousarray(c).astype(np.uint64).view(np.int64)) for c in numbers]
    words = columns[5] if len(columns) > 5 else [None] * len(first)
    return pa.table([pa.array([lang] * len(first), pa.string()), *arrays, pa.array(words, pa.string())],
                    schema=COUNTED)


def stripes(docs: DataFrame, shards: int) -> DataFrame:
    """The stripes of every block of documents; `docs` has the columns text and lang."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, own in held.items():
                for row in _stripes(lang, own, shards):
                    yield pa.RecordBatch.from_pylist([dict(zip(STRIPES.names, row))], STRIPES)
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"])):
                held[lang].append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from flushed()
                    size = 0
        yield from flushed()

    return docs.mapInArrow(counted, STRIPES_DDL)


def phrases(docs: DataFrame, least: int = 10, most: int = 2000, lang_column: str = "lang",
            text_column: str = "text") -> DataFrame:
    """Each language's `most` best phrases of two and three words: lang, rank,
    phrase, a, l, r, n, score.

    Phrases lie within pieces, which end at punctuation and line ends; only A-Z
    are lower-cased. `a` counts a phrase, `l` and `r` its two parts where it is cut
    so that a * a / (l * r), the score in millionths, is lowest; `n` counts all
    words. Phrases that occur fewer than `least` times, and pairs of which at least
    half lies in one longer phrase, are left out. Equal scores rank by count, then
    by the bytes of the phrase.

    A null language is `und`; null and empty texts have no words. Repeated rows
    count each time. A table without words gives no rows.
    """
    rows = picked(docs, text=text_column, lang=lang_column).select(
        "text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    shards = max(1, -(-text_bytes(rows, "text") // SHARD_BYTES))

    def merged(group: pa.Table) -> pa.Table:
        lang, kind = group["lang"][0].as_py(), group["kind"][0].as_py()
        return (_merged_words if kind == WORDS else _merged_pairs)(lang, group, least)

    counted = materialize(stripes(rows, shards).groupBy("lang", "kind", "shard").applyInArrow(merged, COUNTED_DDL))
    return _ranked(counted, most)


def _ranked(counted: DataFrame, most: int) -> DataFrame:
    """Scores, subsumption and ranks over the frequent words and phrases alone."""
    words = counted.filter("second = 0 and first != 0").select("lang", F.col("first").alias("code"), "count", "word")
    totals = counted.filter("first = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    pairs = counted.filter("second != 0 and third = 0")
    triples = counted.filter("third != 0")

    before = triples.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(
        F.max("count").alias("before"))
    longer = F.greatest("longest", F.coalesce("before", F.lit(0)))
    free = pairs.join(before, ["lang", "first", "second"], "left").filter(100 * longer < 50 * F.col("count"))
    rest = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"),
                        F.col("count").alias("rest"))
    candidates = free.select("lang", "first", "second", "third", "count", "prefix", F.lit(0).alias("rest")).unionByName(
        triples.join(rest, ["lang", "second", "third"]).select(
            "lang", "first", "second", "third", "count", "prefix", "rest"))

    for column in ("first", "second", "third"):
        held = words.select("lang", F.col("code").alias(column), F.col("count").alias(f"n_{column}"),
                            F.col("word").alias(f"w_{column}"))
        candidates = candidates.join(held, ["lang", column], "left")

    def cut(number: int, left: str, right: str):
        exact = [F.col(c).cast("decimal(19,0)") for c in ("count", "count", left, right)]
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact[0] * exact[1], exact[2] * exact[3])
        return F.struct(score.alias("score"), F.lit(number).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))

    lowest = F.when(F.col("third") == 0, cut(1, "n_first", "n_second")).otherwise(
        F.least(cut(1, "n_first", "rest"), cut(2, "prefix", "n_third")))
    scored = candidates.select("lang", F.concat_ws(" ", "w_first", "w_second", "w_third").alias("phrase"),
                               F.col("count").alias("a"), lowest.alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = scored.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) rank")
    return ranked.filter(F.col("rank") <= most).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
