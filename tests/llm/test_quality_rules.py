"""Word statistics against plain Python, and the ratio on separable texts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm.quality_rules import STATISTICS, drop_rejected, fit_ratio, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


def test_statistics_equal_plain_python(spark, documents, odd_rows):
    docs = documents(odd_rows)
    rows = judge(docs, fit_ratio(docs, docs.limit(0))).collect()
    got = Counter((r.doc_id, tuple(r[c] for c in STATISTICS)) for r in rows)
    assert got == Counter((doc_id, plain_statistics(text)) for doc_id, text in odd_rows)
    assert all(r.ratio == 0 for r in rows)
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_ratio_rejects_what_trusted_texts_never_hold(documents, sentences):
    good = sentences("the of and to in that was for with his they from have this not are but had", 60)
    junk = sentences("$$$ ### *** &&& %%% ||| <<< >>>", 20, seed=1)
    docs = documents(list(enumerate(good + junk)))
    model = fit_ratio(docs, docs.where("doc_id < 40"))
    assert {r.doc_id for r in judge(docs, model).where("kept").collect()} == set(range(60))
    kept = drop_rejected(docs, model)
    assert kept.columns == docs.columns and kept.count() == 60


def test_every_trusted_text_counts(spark):
    # Ten kinds of text, each in a single trusted document among very many.
    kind = F.translate(F.repeat(F.col("id").cast("string"), 40), "0123456789", "abcdefghij")
    text = F.when(F.col("id") < 10, kind).otherwise("to that was for with his they from")
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    model = fit_ratio(docs, docs)
    assert all(abs(r.ratio) < 0.1 for r in judge(docs.where("doc_id < 10"), model).collect())


def test_empty_table(documents):
    docs = documents([])
    model = fit_ratio(docs, docs)
    assert judge(docs, model).count() == 0 and drop_rejected(docs, model).count() == 0
