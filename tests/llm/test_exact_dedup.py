"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from shoplens.llm.exact_dedup import drop_copies, exact_copies


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_groups_equal_plain_python(documents, odd_rows, keep, best):
    rows = [r for r in odd_rows if r[0] is not None] + [(100 + i, "a hot text") for i in range(300)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = Counter((i, hashlib.sha256((t or "").encode()).hexdigest(), best(groups[t or ""]), len(groups[t or ""]),
                        i == best(groups[t or ""])) for i, t in rows)
    got = exact_copies(documents(rows).repartition(7), keep).collect()
    assert Counter((r.doc_id, r.digest.hex(), r.keep_id, r.group_size, r.kept) for r in got) == expected


def test_one_row_per_text_stays(documents, odd_rows):
    docs = documents(odd_rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({t or "" for _, t in odd_rows})
    assert left.where("text = 'same text here'").first().doc_id == 8


def test_copies_without_an_id(documents):
    docs = documents([(None, "alone"), (None, "alone"), (None, "with an id"), (3, "with an id"), (None, "other")])
    left = Counter((r.doc_id, r.text) for r in drop_copies(docs).collect())
    assert left == Counter([(None, "alone"), (3, "with an id"), (None, "other")])


def test_empty_table(documents):
    assert exact_copies(documents([])).count() == 0 and drop_copies(documents([])).count() == 0
