"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import phrases, queries
from shoplens.llm.textbatch import text_blocks


def plain(rows, limit, min_count=10):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(a for p, a in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        swallowed = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        best = []
        for p, a in frequent.items():
            if p not in swallowed:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which some words like each other's company."""
    rng, out = random.Random(5), []
    words = [f"w{i}" for i in range(40)] + ["New", "york", "É", "x" * 300]
    for n in range(400):
        text = []
        for _ in range(rng.randrange(0, 80)):
            text.append(rng.choice(["new York", "new york city", "a b  c", "b c", "Hot\tdog", *rng.choices(words, k=8)]))
            text.append(rng.choice([" ", " ", "  ", ", ", "\n", " \t", "."]))
        out.append(("".join(text), rng.choice(["en", "en", "de", None])))
    return out + [(None, "en"), ("", None), ("only once here", "fr"), ("ab " * 20_000, "xx")] + [out[0]] * 12


@pytest.mark.parametrize("limit", [3, 40, 2000])
def test_equals_a_count_of_every_phrase(spark, rows, limit):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, a int, phrase string")
    found = phrases.collocations(docs, limit)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, limit)


def test_query_on_odd_rows(spark, odd_rows, tmp_path):
    texts = [(i, t, "en" if n % 2 else None) for n, (i, t) in enumerate(odd_rows * 12)]
    spark.createDataFrame(texts, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.collocations(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == plain([r[1:] for r in texts], 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**13 - 1
    row = spark.createDataFrame([(big, big, big - 3)], "a long, l long, r long").select(phrases._score("a", "l", "r").alias("s")).first()
    assert row.s == 1_000_000 * big * big // (big * (big - 3))


def test_a_full_table_changes_nothing():
    words = phrases.WordRuns(next(text_blocks(pa.array(["a b c. d e"]))), np.zeros(1, np.uint64))
    full = np.full(phrases.SLOTS, 255, np.uint8)
    assert words.written(phrases._worth_counting(words, 3, full), 3).to_pylist() == ["a b c"]
    assert words.written(phrases._worth_counting(words, 2, full), 2).to_pylist() == ["a b", "b c", "d e"]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
