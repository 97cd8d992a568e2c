"""Targets against resharing step by step, and budgets met with whole documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from shoplens.llm.mixing import cut_points, mix, source_targets, with_taken


def reshared(sizes: dict) -> dict:
    """Share by weight, fix sources above three times their size, share the rest."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_stepwise_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 1000, 100_000]) for s in ["b", "B", "é", "", "z", "a1", None]}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(reshared(sizes))


def test_every_budget_is_met(documents, odd_rows, sentences):
    texts = sentences("aa bb cc dd", 200, length=17)
    rows = [(1000 + i, t, ["big", "small", "tiny", None][min(i % 7, 3)]) for i, t in enumerate(texts)]
    rows += [(i, t, "odd") for i, t in odd_rows if i not in (None, 8)]
    docs = documents(rows)
    taken = with_taken(docs, cut_points(docs)).select("doc.source", "size", "target", "taken").collect()
    assert len(taken) == len(rows)
    sums, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in taken:
        assert r.taken in {n * r["size"] for n in range(4)}
        largest[r.source] = max(largest[r.source], r["size"])
        sums[r.source] += r.taken
        targets[r.source] = r.target
    # The document on which a budget ends is taken if that brings the sum nearer.
    assert all(abs(sums[s] - targets[s]) <= largest[s] / 2 + 0.5 for s in targets)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    words, whole = defaultdict(int), {(r[0], r[1]) for r in rows}
    for r in mixed.collect():
        assert (r.doc_id, r.text) in whole
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {s: n for s, n in sums.items() if n}


def test_small_documents_fill_what_a_large_one_leaves_open(documents):
    """Each source has one document of half its words; its budget is never far off."""
    rows = [(100 * n + i, "w " * (1000 if i == 0 else 20), source) for n, source in enumerate("abcdef") for i in range(51)]
    taken = with_taken(documents(rows), cut_points(documents(rows))).collect()
    sums, targets = defaultdict(int), {}
    for r in taken:
        sums[r.doc.source] += r.taken
        targets[r.doc.source] = r.target
    assert len(targets) == 6 and all(abs(sums[s] - targets[s]) <= 10.5 for s in targets)


def test_empty_and_wordless_tables(documents):
    assert mix(documents([])).count() == 0
    docs = documents([(1, None), (2, " ")])
    assert mix(docs).count() == 0
    assert [r.taken for r in with_taken(docs, cut_points(docs)).collect()] == [0, 0]
