"""Small made-up documents with the odd cases every text operator must take."""

import random

WORDS = "river stone lamp the of and a bread winter harbour né côté Über 12 x".split()
COLUMNS = "doc_id long, text string, lang string, key int, code string, shard string"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


def documents(spark, more=()):
    """Nulls, empty and long texts, exact copies, and columns named like the operators' own."""
    shared = prose(99, 40)
    texts = [None, "", "   \n ", "one", prose(1, 60), prose(1, 60), prose(2, 30) + shared, shared + prose(3, 50),
             prose(4, 5000), prose(5, 12).upper(), "x" * 300, "x" * 300, *more]
    rows = [(i, t, [None, "en", "EN ", "weird code"][i % 4], i, "c", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def held(df) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}
