"""Ranked search of all documents for a set of queries, best first.

Documents are indexed in blocks. A block keeps, for each term of the queries, the
documents that hold it with what the term adds to their scores, and a sparse table
of the largest such number over any range of documents. The sum of these maxima
bounds every score in a range. The search opens the range with the highest bound,
scores the document in it that one term speaks for most, and goes on with the
ranges to its left and right, until no bound reaches the documents found.

Blocks are searched where the documents are read, so texts are never exchanged:
each block sends the few best documents per query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.columns import picked, text_bytes, texts
from payguard.llm.decontaminate import words_of

BLOCK_BYTES = 32 << 20
QUERY_BYTES = 8 << 20
# So many ranges are opened at once, the most promising first.
OPENED = 32


class Maxima:
    """Sparse table: the place of the largest value of any range, the first of equals."""

    def __init__(self, values: np.ndarray, longest: int):
        self.values = values
        self.levels = np.tile(np.arange(len(values), dtype=np.int32), (int(longest).bit_length(), 1))
        for level in range(1, len(self.levels)):
            step = 1 << level - 1
            left, right = self.levels[level - 1][:-step], self.levels[level - 1][step:]
            self.levels[level][:-step] = np.where(values[right] > values[left], right, left)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places for ranges that are not empty."""
        level = np.frexp((ends - starts).astype(float))[1] - 1
        left, right = self.levels[level, starts], self.levels[level, ends - (1 << level)]
        return np.where(self.values[right] > self.values[left], right, left)


@dataclass
class Queries:
    """Terms with their weights, and each query's terms with how often it has them."""

    terms: dict[bytes, int]
    weights: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]
    documents: int
    words: int


class Index:
    """The postings of a block of documents for the terms of the queries."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, queries: Queries):
        # Long documents score alike, so neighbours by length make tight bounds.
        order = np.lexsort((ids, -lengths))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids, self.size = ids[order], len(order)
        self.keys, found = np.unique(terms * self.size + place[docs], return_counts=True)
        terms, docs = np.divmod(self.keys, self.size)
        length = 100 - 25 + 25 * lengths[order] * queries.documents // max(queries.words, 1)
        share = 1_000_000_000 * found // (1000 * found + 12 * length[docs])
        self.impacts = queries.weights[terms] * share
        longest = np.bincount(terms).max(initial=1)
        self.maxima = Maxima(self.impacts, longest)
        self.first_ids = Maxima(-self.ids, self.size)

    def bounds(self, terms: np.ndarray, times: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """For each range of documents, the highest score it may hold and the
        document that a single term adds most to."""
        edges = np.searchsorted(self.keys, terms * self.size + np.concatenate([starts, ends])[:, None])
        low, high = edges[:len(starts)], edges[len(starts):]
        held = low < high
        places = self.maxima.of(np.where(held, low, 0), np.where(held, high, 1))
        added = np.where(held, self.impacts[places] * times, 0)
        peak = places[np.arange(len(places)), added.argmax(axis=1)]
        return added.sum(axis=1), self.keys[peak] % self.size

    def scores(self, terms: np.ndarray, times: np.ndarray, docs: np.ndarray) -> np.ndarray:
        wanted = terms * self.size + docs[:, None]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.impacts[at] * times, 0).sum(axis=1)

    def best(self, terms: np.ndarray, times: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The `most` best documents as (score, id), equal scores by smallest id."""
        found: list[tuple[int, int]] = []  # a heap with the worst on top, ids negated
        ranges: list[tuple[int, int, int, int, int]] = []  # a heap with the highest bound on top
        starts, ends = np.array([0]), np.array([self.size])
        while True:
            if len(starts):
                bounds, peaks = self.bounds(terms, times, starts, ends)
                least = self.ids[self.first_ids.of(starts, ends)]
                for bound, *place in zip(*(c.tolist() for c in (bounds, least, starts, ends, peaks))):
                    if bound > 0 and (len(found) < most or (bound, -place[0]) > found[0]):
                        heappush(ranges, (-bound, *place))
            opened = []
            while ranges and len(opened) < OPENED:
                bound, least_id, *place = heappop(ranges)
                if len(found) < most or (-bound, -least_id) > found[0]:
                    opened.append(place)
                elif -bound < found[0][0]:
                    ranges.clear()
            if not opened:
                return [(score, -doc) for score, doc in found]
            starts, ends, peaks = np.array(opened).T
            for scored in zip(self.scores(terms, times, peaks).tolist(), (-self.ids[peaks]).tolist()):
                if len(found) < most:
                    heappush(found, scored)
                elif scored > found[0]:
                    heapreplace(found, scored)
            starts, ends = np.concatenate([starts, peaks + 1]), np.concatenate([peaks, ends])
            starts, ends = starts[starts < ends], ends[starts < ends]


def _blocks(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of documents: ids, lengths in terms, and per occurrence of a query's
    term the document and the term."""
    ids, lengths, found, size = [], [], [], 0

    def block() -> tuple[np.ndarray, ...]:
        docs = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return np.array(ids, np.int64), np.array(lengths, np.int64), docs, np.concatenate([*found, np.empty(0, np.int64)])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
            words = words_of(text)
            ids.append(doc_id)
            lengths.append(len(words))
            found.append(np.array([t for t in map(terms.get, words) if t is not None], np.int64))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                ids, lengths, found, size = [], [], [], 0
    if ids:
        yield block()


def _statistics(docs: DataFrame, terms: dict[bytes, int]) -> dict[int, int]:
    """How many documents hold each term; under -1 and -2 how many documents have
    terms at all, and how many terms they have together."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for ids, lengths, held, found in _blocks(batches, terms):
            present = np.unique(found * len(ids) + held) // len(ids)
            total.update(dict(enumerate(np.bincount(present, minlength=len(terms)).tolist())))
            total.update({-1: int((lengths > 0).sum()), -2: int(lengths.sum())})
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())],
                                         ["term", "n"])

    return dict(docs.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


def _search(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    """Candidates (item_id, doc_id, score): the best documents of every block."""
    terms = {word: at for at, word in enumerate(dict.fromkeys(w for _, words in items for w in words))}
    known = _statistics(docs, terms)
    n = known.get(-1, 0)
    weights = np.array([floor(1000 * log((2 * n + 2) / (2 * known.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    wanted = [Counter(terms[w] for w in words) for _, words in items]
    queries = Queries(terms, weights, [(np.array([*c], np.int64), np.array([*c.values()], np.int64)) for c in wanted],
                      n, known.get(-2, 0))
    names = [item for item, _ in items]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, queries.terms):
            if not len(block[3]):
                continue
            index = Index(*block, queries)
            rows = [(name, doc, score) for name, (own, times) in zip(names, queries.wanted) if len(own)
                    for score, doc in index.best(own, times, most)]
            columns = [*zip(*rows)] or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(searched, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 20, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The `most` best documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are
    lower-cased. A rare term counts more than a common one, a repeated one less
    each time, and a long document's terms less than a short one's. Equal scores
    rank by doc_id; documents without a term of the item are left out.

    Null and empty texts have no terms. Documents without an id are left out. Equal
    item rows count once, and different texts of one item make one query. Items are
    searched in groups of at most QUERY_BYTES of text, so neither the driver nor a
    task holds more of them at once.
    """
    rows = picked(docs, doc_id=id_column, text=text_column).filter("doc_id is not null")
    asked = picked(items, item_id=item_column, text=text_column).distinct()
    groups = max(1, -(-text_bytes(asked, "text") // QUERY_BYTES))
    candidates = None
    for group in range(groups):
        own = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        held: dict[int | None, list[bytes]] = {}
        for item, text in own.orderBy("item_id", "text").collect():
            held.setdefault(item, []).extend(words_of((text or "").encode()))
        found = _search(rows, [*held.items()], most)
        candidates = found if candidates is None else candidates.unionByName(found)
    ranked = candidates.selectExpr(
        "*", "row_number() over (partition by item_id order by score desc, doc_id) rank")
    return ranked.filter((F.col("rank") <= most) & (F.col("score") > 0)).select("item_id", "rank", "doc_id", "score")
