"""Learned operators by their accuracy on rows they did not learn from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language, quality_classifier
from shoplens.llm.sampling import bounded_sample, held_out

GOOD = "the of and to in that was for with his they from have this not are but had"
BAD = "$$$ win### ***now &&& %%%free ||| buy!!! <<< click>>>"


def test_attention_finds_the_bad_passage(documents, sentences, odd_rows):
    good, bad = sentences(GOOD, 240, length=500), sentences(BAD, 120, length=100, seed=2)
    texts = [(i, t if i % 2 else t[:900] + " " + bad[i // 2] + " " + t[900:]) for i, t in enumerate(good)]
    docs = documents(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    weights = quality_classifier.fit_quality(docs, labels.where("doc_id < 160"), epochs=30)
    rows = quality_classifier.score_quality(docs, weights).where("doc_id >= 160").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in rows]) >= 0.95
    bad_rows = [r for r in rows if r.doc_id % 2 == 0]
    assert np.mean([1 <= r.top_passage <= 3 for r in bad_rows]) >= 0.8
    odd = quality_classifier.score_quality(documents(odd_rows), weights).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    shapes = {"W": (6, 3), "b": (3,), "V": (3, 2), "U": (3, 2), "w": (2,), "c": (3,), "d": ()}
    w = {k: np.asarray(rng.normal(size=s)) for k, s in shapes.items()}
    x, y, row, first = rng.normal(size=(5, 6)), np.array([1.0, 0.0]), np.array([0, 0, 1, 1, 1]), np.array([0, 2])

    def loss():
        p = quality_classifier._forward(w, x, first, row)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = quality_classifier._gradients(w, x, y, first, row)
    for k in shapes:
        for at in np.ndindex(shapes[k]):
            old = w[k][at].copy()
            w[k][at] = old + 1e-6
            up = loss()
            w[k][at] = old - 1e-6
            down = loss()
            w[k][at] = old
            assert np.asarray(slopes[k])[at] == pytest.approx((up - down) / 2e-6, abs=1e-6)


def test_scores_without_labels(documents, odd_rows):
    docs = documents(odd_rows)
    weights = quality_classifier.fit_quality(docs, docs.select("doc_id", F.lit(1).alias("label")).limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, weights).collect()} == {1.0}


def test_languages_held_out(documents, sentences, odd_rows):
    # Made-up words in the manner of three languages.
    words = {"en": GOOD, "de": "der die und das nicht von sie ist des sich mit dem dass er es ein", "es":
             "el la de que y a en un ser se no haber por con su para como estar"}
    rows = [(3 * i + n, t, lang) for n, (lang, w) in enumerate(words.items()) for i, t in enumerate(sentences(w, 80, 30, n))]
    docs = documents(rows).withColumnRenamed("source", "lang")
    model = language.fit_languages(docs.where("doc_id < 150"))
    found = {r.doc_id: r.best for r in language.identify(docs, model).where("doc_id >= 150").collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i >= 150]) >= 0.97
    odd = language.identify(documents([*odd_rows, (50, "123 !?"), (51, "日本")]), model).collect()
    assert len(odd) == len(odd_rows) + 2
    assert {r.doc_id for r in odd if r.best == "und"} == {1, 2, 3, 50}
    assert {r.score for r in odd if r.best == "und"} == {0.0}
    nothing = language.fit_languages(docs.limit(0))
    assert {r.best for r in language.identify(docs, nothing).collect()} == {"und"}


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000)
    first = {r.id for r in bounded_sample(rows, F.col("id"), 1000).collect()}
    assert 800 < len(first) < 1200
    assert first == {r.id for r in bounded_sample(rows.repartition(5), F.col("id"), 1000).collect()}
    assert bounded_sample(rows, F.col("id"), 20_000).count() == 20_000


def test_held_out_share(spark):
    import zlib
    rows = spark.range(300).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)
