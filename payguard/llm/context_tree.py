"""How likely texts are under a context-tree weighting model of their bytes.

A byte is eight yes-or-no decisions. For each decision, and for each number of
preceding bytes up to the depth, a Krichevsky-Trofimov estimate tells from the
training texts how likely yes is. Context-tree weighting mixes the estimates of
all depths by how well each predicted those texts: a context's evidence is half
its own estimate's and half its longer contexts' together. Contexts that
training never saw leave the decision to the shorter ones.

Blocks of documents ask for the byte sequences and words they hold, so counts
cover the whole corpus and no task holds the whole model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.blocks import arrays, by_shard, table
from payguard.llm.columns import LOWER_ASCII, block_of, picked, text_bytes, texts
from payguard.session import materialize

DEPTH = 4
END = b"\xff"  # no byte of UTF-8: ends a text and fills the context before it
BLOCK_BYTES = 8 << 20
CHUNK = 1 << 20
SPREAD, GATHER = 0x9E37, pow(0x9E37, -1, 1 << 16)
BYTES, WORDS = 0, 1
HALF = np.log(0.5)

ASKS = pa.schema([("kind", pa.int32()), ("shard", pa.int32()), ("block", pa.int32()),
                  ("keys", pa.binary()), ("counts", pa.binary())])
SHORT = pa.schema([("context", pa.int32()), ("node", pa.int32()), ("zeros", pa.int64()), ("ones", pa.int64()),
                   ("evidence", pa.float64())])
REPLIES = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("shard", pa.int32()), ("values", pa.binary())])
SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                    ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.float64(): "double", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key per byte and per text's end, and where each text's keys begin. The
    last two context bytes come first, spread evenly over the keys; then the
    older context bytes, then the byte itself."""
    data = np.frombuffer(END * DEPTH + b"".join(t + END * DEPTH for t in texts), np.uint8)
    n = len(data) - DEPTH
    back = [data[DEPTH - i:DEPTH - i + n].astype(np.uint64) for i in range(DEPTH + 1)]
    recent = ((back[1] << np.uint64(8) | back[2]) * np.uint64(SPREAD)) & np.uint64(0xFFFF)
    keys = recent << np.uint64(48) | back[3] << np.uint64(40) | back[4] << np.uint64(32) | back[0] << np.uint64(24)
    starts = np.cumsum([0, *(len(t) + DEPTH for t in texts)])
    scored = np.ones(n, bool)
    for later in range(1, DEPTH):
        scored[starts[1:] - later] = False
    return keys[scored], np.cumsum([0, *(len(t) + 1 for t in texts)])


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words and the text's end, the empty word."""
    return [*text.translate(LOWER_ASCII).split(), b""]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """For x of at least 0.5, by Stirling's series at x + 8."""
    y = x + 8
    shift = np.log(np.prod([x + i for i in range(8)], axis=0))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of the decisions under the Krichevsky-Trofimov estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """Nodes of one depth for one of a byte's eight decisions."""

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray, decision: int):
        self.prefix = (1 << decision) | (symbols >> (8 - decision))
        bit = (symbols >> (7 - decision)) & 1
        _, self.first, self.of = np.unique(contexts * np.uint64(256) + self.prefix.astype(np.uint64),
                                           return_index=True, return_inverse=True)
        self.ones = np.bincount(self.of, counts * bit)
        self.zeros = np.bincount(self.of, counts * (1 - bit))
        self.own = evidence(self.zeros, self.ones)
        self.mixed = self.own

    def gather(self, longer: "Level") -> None:
        """Take in the evidence of the contexts one byte longer."""
        below = np.bincount(self.of[longer.first], longer.mixed, minlength=len(self.own))
        self.mixed = HALF + np.logaddexp(self.own, below)


def decoded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts, latest byte first in the top bits of 32, and the bytes."""
    recent = (keys >> np.uint64(48)) * np.uint64(GATHER) & np.uint64(0xFFFF)
    older = (keys >> np.uint64(32)) & np.uint64(0xFFFF)
    return recent << np.uint64(16) | older, ((keys >> np.uint64(24)) & np.uint64(0xFF)).astype(np.int64)


def levels(keys: np.ndarray, counts: np.ndarray, decision: int) -> dict[int, Level]:
    """Nodes of depth 2 and more; keys with the same last two bytes are all here."""
    contexts, symbols = decoded(keys)
    found = {d: Level(contexts >> np.uint64(8 * (DEPTH - d)), symbols, counts, decision) for d in range(DEPTH, 1, -1)}
    for depth in range(DEPTH - 1, 1, -1):
        found[depth].gather(found[depth + 1])
    return found


class ShortContexts:
    """Counts and weights of the contexts of one byte and of none: at most
    256 x 255 decisions, whatever the corpus."""

    def __init__(self, rows: list[tuple]):
        self.zeros, self.ones, below = (np.zeros((257, 256)) for _ in range(3))
        for context, node, zeros, ones, found in rows:
            self.zeros[context, node], self.ones[context, node], below[context, node] = zeros, ones, found
        for held in (self.zeros, self.ones):
            held[256] = held[:256].sum(axis=0)
        own = evidence(self.zeros, self.ones)
        mixed = HALF + np.logaddexp(own, below)
        below[256] = mixed[:256].sum(axis=0)
        mixed[256] = HALF + np.logaddexp(own[256], below[256])
        self.weight = np.exp(HALF + own - mixed)


def log_probabilities(keys: np.ndarray, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """Log10 probability of each key's byte after its context."""
    contexts, symbols = decoded(keys)
    last = (contexts >> np.uint64(24)).astype(np.int64)
    total = np.zeros(len(keys))
    for decision in range(8):
        found = levels(keys, counts, decision)
        bit = (symbols >> (7 - decision)) & 1
        chance = np.full(len(keys), np.nan)
        for depth in range(DEPTH, -1, -1):
            if depth > 1:
                level = found[depth]
                zeros, ones = level.zeros[level.of], level.ones[level.of]
                weight = np.exp(HALF + level.own - level.mixed)[level.of] if depth < DEPTH else 1.0
            else:
                at = (last if depth else 256, found[DEPTH].prefix)
                zeros, ones, weight = short.zeros[at], short.ones[at], short.weight[at]
            own = (np.where(bit == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
            mixed = np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance)
            chance = np.where(zeros + ones > 0, mixed, np.nan)
        total += np.log10(np.where(np.isnan(chance), 0.5, chance))
    return total


def _combined(asked: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """What each block asks, all distinct keys, and their counts over all blocks."""
    held = arrays(asked, "keys", "<u8")
    keys, of = np.unique(np.concatenate(held), return_inverse=True)
    return held, keys, np.bincount(of, np.concatenate(arrays(asked, "counts", "<u4")), minlength=len(keys))


def _word_counts(held: list[bytes], learned: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of all distinct words here, and their counts in training texts."""
    counts: Counter = Counter()
    for text, learns in zip(held, learned):
        words = words_of(text)
        counts.update(words if learns else dict.fromkeys(words, 0))
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts))
    order = np.argsort(keys)
    return keys[order], np.fromiter(counts.values(), np.int64, len(counts))[order]


def _byte_counts(held: list[bytes], learned: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct byte keys here, and their counts in training texts."""
    parts = []
    for learns in (True, False):
        own = [t for t, known in zip(held, learned) if known == learns]
        keys, counts = np.unique(byte_keys(own)[0], return_counts=True)
        parts.append((keys, counts * learns))
    keys, of = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(of, np.concatenate([n for _, n in parts]), minlength=len(keys))


def score(docs: DataFrame, fold: int = 0, folds: int = 10,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_bytes, n_tokens, n_known,
    base_score, score and train_tokens.

    Documents whose id, written out, has a CRC-32 with remainder `fold` by
    `folds` are held out; the others teach both models. `score` is the log10
    probability of the whole text and its end under the context tree;
    `base_score` that of its words and end under their smoothed shares. Null
    counts as an empty text, and a missing id as an empty one. Without training
    documents every decision is even.
    """
    rows = picked(docs, doc_id=id_column, text=text_column)
    shards = max(1, -(-text_bytes(rows, "text") // BLOCK_BYTES))
    check = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    dealt = rows.withColumn("held_out", check % folds == fold).withColumn("block", block_of(F.col("doc_id"), shards))

    def ask(rows: pa.Table) -> pa.Table:
        held, learned = [*texts(rows["text"])], [not h for h in rows["held_out"].to_pylist()]
        number, out = rows["block"][0].as_py(), []
        for kind, (keys, counts) in ((BYTES, _byte_counts(held, learned)), (WORDS, _word_counts(held, learned))):
            out += [(kind, shard, number, keys[own].tobytes(), counts[own].astype("<u4").tobytes())
                    for shard, own in by_shard(keys, shards)]
        return table(ASKS, out)

    def shorten(asked: pa.Table) -> pa.Table:
        """What the short contexts need from a shard; for words, their number and kinds."""
        _, keys, counts = _combined(asked)
        if asked["kind"][0].as_py() == WORDS:
            return table(SHORT, [(-1, 0, int(counts.sum()), int((counts > 0).sum()), 0.0)])
        out = []
        for decision in range(8):
            level = levels(keys, counts, decision)[2]
            last = (decoded(keys)[0] >> np.uint64(24)).astype(np.int64)[level.first]
            columns = (last, level.prefix[level.first], level.zeros.astype(int), level.ones.astype(int), level.mixed)
            out += zip(*(c.tolist() for c in columns))
        frame = pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), SHORT)], schema=SHORT)
        summed = frame.group_by(["context", "node"]).aggregate([(c, "sum") for c in ("zeros", "ones", "evidence")])
        return summed.select(["context", "node", "zeros_sum", "ones_sum", "evidence_sum"]).rename_columns(SHORT.names)

    asked = materialize(dealt.groupBy("block").applyInArrow(ask, _ddl(ASKS)))
    shared = asked.groupBy("kind", "shard").applyInArrow(shorten, _ddl(SHORT)).groupBy("context", "node").agg(
        F.sum("zeros"), F.sum("ones"), F.sum("evidence")).collect()
    tokens, kinds = next(((r[2], r[3]) for r in shared if r[0] < 0), (0, 0))
    short = ShortContexts([r for r in shared if r[0] >= 0])
    whole = tokens + 0.1 * (kinds + 1)

    def answer(asked: pa.Table) -> pa.Table:
        held, keys, counts = _combined(asked)
        kind, shard = asked["kind"][0].as_py(), asked["shard"][0].as_py()
        values = log_probabilities(keys, counts, short).astype("<f4") if kind == BYTES else counts.astype("<u4")
        return table(REPLIES, [(block, kind, shard, values[np.searchsorted(keys, own)].tobytes())
                               for block, own in zip(asked["block"].to_pylist(), held)])

    def judge(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return table(SCORES, [])
        held = [*texts(rows["text"])]
        ordered = replies.sort_by("shard")
        chances, counts = (np.concatenate(arrays(ordered.filter(pa.compute.equal(ordered["kind"], kind)), "values", t))
                           for kind, t in ((BYTES, "<f4"), (WORDS, "<u4")))
        keys = np.unique(byte_keys(held)[0])
        scores: list[float] = []
        for part in _portions(held):
            own, starts = byte_keys(part)
            scores += np.add.reduceat(chances[np.searchsorted(keys, own)].astype(float), starts[:-1]).tolist()
        split = [words_of(t) for t in held]
        words = [*{w for own in split for w in own}]
        word_keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        found = np.empty(len(words), np.int64)
        found[np.argsort(word_keys)] = counts
        seen = dict(zip(words, (found > 0).tolist()))
        log = dict(zip(words, np.log10((found + 0.1) / whole).tolist()))
        return table(SCORES, [
            (doc_id, out, len(text), len(own), sum(map(seen.__getitem__, own)), sum(map(log.__getitem__, own)), value)
            for doc_id, out, text, own, value in zip(
                rows["doc_id"].to_pylist(), rows["held_out"].to_pylist(), held, split, scores)])

    replies = asked.groupBy("kind", "shard").applyInArrow(answer, _ddl(REPLIES))
    scored = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(judge, _ddl(SCORES))
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def _portions(held: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about CHUNK bytes."""
    part, size = [], 0
    for text in held:
        part.append(text)
        size += len(text)
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part
