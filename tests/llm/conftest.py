"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

# Names that the operators use inside; extra columns must not clash with them.
CLASHING = ["id", "key", "digest", "size", "doc", "marks", "found", "grams", "trusted", "part", "target", "fingerprint"]


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, source) rows,
    with extra columns whose names the operators use themselves."""
    def make(rows):
        filled = [(r[0], r[1], r[2] if len(r) > 2 else "s", *[f"x{n}" for n in range(len(CLASHING))]) for r in rows]
        names = ["doc_id long", "text string", "source string", *[f"{c} string" for c in CLASHING]]
        return spark.createDataFrame(filled, ", ".join(names))
    return make


@pytest.fixture
def odd_rows():
    """Nulls, empty and very long texts, ties, repeated ids and whole repeated rows."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ab " * 40_000), (6, "x" * 120_000), (7, "same text here"),
            (8, "same text here"), (8, "same text here"), (9, "same text here "), (None, "no id"), (10, "É ß ▁ \U0001F600"),
            (8, "other text under a used id"), (11, "a b c d e f g\na b c d e f g\n\na b c d e f g")]


@pytest.fixture
def sentences():
    """Sentences of made-up words from a seeded generator."""
    def make(words: str, count: int, length: int = 60, seed: int = 0):
        rng, vocabulary = random.Random(seed), words.split()
        return [" ".join(rng.choices(vocabulary, k=length)) for _ in range(count)]
    return make
