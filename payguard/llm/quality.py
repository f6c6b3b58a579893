"""Document quality by counts and by how far a text's make-up is from its language.

Over the distinct texts of the corpus, each language gets two reference histograms:
the shares of character classes, and the shares of its common words. A document is
rejected when the Jensen-Shannon distance between one of its own histograms
and the reference is above a threshold. Short texts have ragged histograms, so
each comparison has a least length below which it does not speak.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.columns import LOWER_ASCII, picked, texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
# Lower case, upper case, digits, marks inside and around sentences, symbols, letters beyond ASCII.
CLASS_OF = np.full(256, 4, np.uint8)
CLASS_OF[[*range(97, 123)]] = 0
CLASS_OF[[*range(65, 91)]] = 1
CLASS_OF[[*range(48, 58)]] = 2
CLASS_OF[[*b".,;:!?'\"()-"]] = 3
CLASS_OF[[*range(128, 256)]] = 5
CLASS_OF[[*SPACES]] = 6
CLASS_OF[[*CONTINUATION]] = 7
CLASSES = 6  # white space and the later bytes of a character are not counted

STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "class_distance double, word_distance double")


@dataclass(frozen=True)
class Rules:
    """Thresholds of the base rules and of the two comparisons."""

    least_words: int = 50
    repeat_percent: int = 50
    common_share: float = 0.004
    class_least_chars: int = 200
    class_limit: float = 0.3
    word_least_words: int = 50
    word_limit: float = 0.34


def language_of(lang: Column) -> Column:
    """Two- or three-letter codes in lower case; anything else is one group, so
    the number of references is bounded whatever the column holds."""
    code = F.lower(F.trim(lang))
    return F.when(code.rlike("^[a-z]{2,3}$"), code).otherwise("")


def char_classes(text: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=8)[:CLASSES]


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance, from 0 to 1, of counts and a reference's shares."""
    p = counts / max(counts.sum(), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, reference)]
    return float(np.sqrt(max(0.0, sum(gap) / 2)))


def _unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes, int]]]:
    """Per batch, language, text and hash of the texts that come up for the first time in their language."""
    seen: set[bytes] = set()
    for batch in batches:
        fresh = []
        for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"])):
            mark = xxhash.xxh3_128_digest(lang.encode() + b" " + text)
            if mark not in seen:
                seen.add(mark)
                fresh.append((lang, text, int.from_bytes(mark[:8], "little", signed=True)))
        yield fresh


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's texts, each once: of a group of many copies one a task is left."""
    for fresh in _unseen(batches):
        columns = [*zip(*fresh)] or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64()))],
                                         ["lang", "text", "mark"])


def _tallies(share: float):
    """Per language, (word, count) of a task's texts, each counted once. Words
    whose share is at least `share` in this task are marked as likely; a word
    with that share in the corpus has it in some task, so none is missed. The
    empty word has the count of all words and the classes of characters have
    numbers."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES, np.int64))
        for fresh in _unseen(batches):
            for lang, text, _ in fresh:
                words[lang].update(text.translate(LOWER_ASCII).split())
                classes[lang] += char_classes(text)

        def rows() -> Iterator[tuple[str, bytes, int, int, bool]]:
            for lang, counts in words.items():
                total = counts.total()
                yield lang, b"", 0, total, True
                yield from ((lang, b"", 1 + i, int(n), True) for i, n in enumerate(classes[lang]))
                yield from ((lang, word, 0, n, n >= share * total) for word, n in counts.items())

        found = rows()
        while part := [*islice(found, 10_000)]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part), (pa.string(), pa.binary(), pa.int32(), pa.int64(), pa.bool_()))],
                ["lang", "word", "kind", "n", "likely"])

    return tally


Reference = tuple[np.ndarray, dict[bytes, int], np.ndarray]


def language_references(docs: DataFrame, rules: Rules = Rules(),
                        text_column: str = "text", lang_column: str = "lang") -> dict[str, Reference]:
    """Per language, over all documents: shares of character classes, the
    common words' places, and their shares with that of all other words last.
    Each distinct text counts once, so a text with many copies does not become
    what its language is measured by.

    A language has at most 1 / `common_share` common words, so the references
    stay small at any size of the corpus.
    """
    rows = picked(docs, lang=lang_column, text=text_column).withColumn("lang", language_of(F.col("lang")))
    distinct = rows.mapInArrow(_without_copies, "lang string, text binary, mark long").repartition("mark")
    counted = distinct.mapInArrow(_tallies(rules.common_share),
                                  "lang string, word binary, kind int, n long, likely boolean")
    # Few words are likely, so few counts are exchanged; both branches read one exchange of the texts.
    likely = F.broadcast(counted.filter("likely").select("lang", "word").distinct())
    sums = counted.join(likely, ["lang", "word"], "left_semi").groupBy("lang", "word", "kind").agg(F.sum("n").alias("n"))
    found: dict[str, dict] = defaultdict(dict)
    for lang, word, kind, n in sums.collect():
        found[lang][bytes(word), kind] = n
    references = {}
    for lang, counts in found.items():
        least = rules.common_share * counts[b"", 0]
        words = sorted(w for (w, _), n in counts.items() if w and n >= least)
        classes = np.array([counts.get((b"", 1 + i), 0) for i in range(CLASSES)], float)
        shares = np.array([counts[w, 0] for w in words] + [0], float)
        shares[-1] = counts[b"", 0] - shares.sum()
        references[lang] = (classes / max(classes.sum(), 1), {w: i for i, w in enumerate(words)},
                            shares / max(shares.sum(), 1))
    return references


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of `width` words that the text holds twice or more."""
    windows = [*zip(*(words[i:] for i in range(width)))]
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, covered = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + width - max(at, covered)
            covered = at + width
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def document_stats(text: bytes, lang: str, references: dict[str, Reference]) -> tuple:
    words = text.split()
    ranked = char_classes(text)
    reference = references.get(lang)
    class_gap = word_gap = None
    if reference and words:
        classes, places, shares = reference
        class_gap = distance(ranked, classes)
        counts = np.zeros(len(shares))
        for word, n in Counter(text.translate(LOWER_ASCII).split()).items():
            counts[places.get(word, -1)] += n
        word_gap = distance(counts, shares)
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text), repeated_words(words), class_gap, word_gap)


def quality(docs: DataFrame, references: dict[str, Reference], rules: Rules = Rules(),
            text_column: str = "text", lang_column: str = "lang") -> Column:
    """A struct column with each document's counts, distances, `base_failed`
    and `kept`.

    A null text has no words and fails the base rules, as an empty one does. A
    document whose language has no reference is judged by the base rules alone.
    Equal texts of one language get equal verdicts.
    """

    @F.arrow_udf(f"struct<{STATS.replace(' long', ':bigint').replace(' double', ':double')}>")
    def stats(text: pa.Array, lang: pa.Array) -> pa.Array:
        found = [document_stats(t, code, references) for t, code in zip(texts(text), lang.to_pylist())]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2
        names = [part.split()[0] for part in STATS.split(", ")]
        columns = [*zip(*found)] or [()] * 7
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    found = stats(docs[text_column], language_of(docs[lang_column]))
    return F.transform(F.array(found), lambda s: _judged(s, rules))[0]


def _judged(s: Column, rules: Rules) -> Column:
    failed = (s.n_words < rules.least_words) | (100 * s.n_repeat_words > rules.repeat_percent * s.n_words)
    strange = F.coalesce((s.word_chars >= rules.class_least_chars) & (s.class_distance > rules.class_limit), F.lit(False)) \
        | F.coalesce((s.n_words >= rules.word_least_words) & (s.word_distance > rules.word_limit), F.lit(False))
    return s.withField("base_failed", failed).withField("kept", ~failed & ~strange)
