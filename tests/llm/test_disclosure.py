"""Entities against the plain patterns, and planted telling words.

All addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import random
import re

from shoplens.llm.disclosure import entity_spans, find_disclosures, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    valid = {"email": lambda m: True, "ip": lambda m: max(map(int, m.split("."))) <= 255,
             "card": lambda m: 13 <= len(re.findall("[0-9]", m)) <= 19 and luhn(re.findall("[0-9]", m)),
             "phone": lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15}
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid[kind](m[0])]


def test_spans_equal_plain_patterns():
    rng = random.Random(2)
    for letters in ("a@.b-_1+5 (2é", "0123456789. -+", "a@b.c,"):
        for _ in range(4000):
            text = "".join(rng.choices(letters, k=40))
            assert entity_spans(text) == plain_spans(text), text


def test_long_runs_stay_linear():
    assert entity_spans("a" * 200_000 + " x@y") == []
    assert entity_spans("1" * 200_000 + ".2 @" + "+" * 200_000) == []


def planted(documents, sentences):
    filler = [t.split() for t in sentences("lorem ipsum dolor sit amet consectetur adipiscing elit sed do", 300, length=30)]
    rows = [(i, " ".join([*t[:9], "Zorbald", *t[9:12], "zo@mail.test", *t[12:]] if i % 30 == 0 else t))
            for i, t in enumerate(filler)]
    rows += [(1000 + i, " ".join([*filler[0], "Quimble qu@mail.test", *filler[1]])) for i in range(20)]
    return documents(rows)


def test_planted_word_is_telling(documents, sentences):
    docs = planted(documents, sentences)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in find_disclosures(docs).collect():
        found = [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
        if r.doc_id >= 1000:
            assert found == [("email", "qu@mail.test"), ("term", "Quimble")]
        elif r.doc_id % 30 == 0:
            assert found == [("email", "zo@mail.test"), ("term", "Zorbald")]
        else:
            assert found == []


def test_one_mention_is_enough(documents, sentences):
    filler = sentences("lorem ipsum dolor sit amet", 200, length=30)
    # One address is in half of the texts; "partner" is in those and in others too.
    rows = [(i, f"{t} partner hot@mail.test" if i % 2 else f"{t} partner") for i, t in enumerate(filler)]
    rows += [(500, f"Vexley {filler[0]} one@mail.test"), (None, f"Brumdale {filler[1]} two@mail.test"),
             (501, f"Ostrick {filler[2]}"), (501, f"{filler[3]} three@mail.test {filler[4]} Yandle")]
    docs = documents(rows)
    marked = {r.doc_id: [s.start for s in r.spans if s.kind == "term"] for r in find_disclosures(docs).collect()
              if r.doc_id != 501}
    assert {i: starts for i, starts in marked.items() if starts} == {500: [0], None: [0]}
    clean = {r.text for r in sanitise(docs).where("doc_id >= 500 OR doc_id IS NULL").collect()}
    assert clean == {f" {filler[0]} [email]", f" {filler[1]} [email]", f"Ostrick {filler[2]}",
                     f"{filler[3]} [email] {filler[4]} "}


def test_sanitised_texts(documents, sentences):
    docs = planted(documents, sentences)
    clean = sanitise(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = clean.where("doc_id = 30").first().text
    assert "[email]" in text and "Zorbald" not in text and "zo@" not in text
    assert clean.where("doc_id = 1").first() == docs.where("doc_id = 1").first()


def test_repeated_rows_are_marked_like_equal_documents(documents, sentences):
    filler = sentences("lorem ipsum dolor sit amet", 120, length=30)
    texts = [f"Vexley {filler[0]} one@mail.test", f"{filler[1]} two@mail.test Brumdale amet"]
    marked = []
    for repeated in (True, False):
        rows = [(1000 * n + (0 if repeated else i), t) for n, t in enumerate(texts, 1) for i in range(5)]
        spans = find_disclosures(documents(rows + list(enumerate(filler)))).where("doc_id >= 1000").collect()
        marked.append(sorted((r.doc_id // 1000, [tuple(s) for s in r.spans]) for r in spans))
    assert marked[0] == marked[1] and len(marked[0]) == 10
    assert all(len(spans) == 2 for _, spans in marked[0])


def test_odd_and_empty_tables(documents, odd_rows):
    assert all(r.spans == [] for r in find_disclosures(documents(odd_rows)).collect())
    assert sanitise(documents(odd_rows)).count() == len(odd_rows)
    assert find_disclosures(documents([])).count() == 0
