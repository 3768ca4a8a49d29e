"""Small made-up documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None, "", " ", "\n\t \r\n", "a", "one two", "été naïve  你好世界 \U0001f600\U0001f468‍\U0001f469", "don't I'LL we've  \n\n  x",
    "tab\tand\x0bvertical\x0cfeed \x1c\x1d\x85 next line　wide", "<|endoftext|> <|startoftext|> <unk> \0 \x01",
    "x" * 3000, "word " * 4000, "1234567890 " * 30, "Aİß ǅ ﬁ İ", "   lead and trail   ", "=" * 500 + "\n" * 50,
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeorst", k=rng.randint(1, 7))) for _ in range(n))


def documents(spark, texts, schema: str = SCHEMA, start: int = 0, more: tuple = ("en", "web", None)):
    """A table of documents with the given texts, numbered from ``start``."""
    return spark.createDataFrame([(i, t, *more) for i, t in enumerate(texts, start)], schema).repartition(3)


def result(df, *keys) -> list[tuple]:
    """All rows in a stable order."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr)
