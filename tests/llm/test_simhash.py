"""Fingerprints and groups of near copies against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from shoplens.llm import simhash
from shoplens.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_any_four_positions_hold_a_triple():
    triples = simhash.position_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_components_of_random_graphs_and_a_chain(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])


def test_near_copies_equal_brute_force(documents, odd_rows, sentences):
    rng = random.Random(5)
    texts = []
    for text in sentences("alpha beta gamma delta epsilon zeta eta theta iota kappa", 20, length=150):
        words = text.split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rows = [r for r in odd_rows if r[0] not in (None, 8)] + [(100 + i, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    got = simhash.near_copies(documents(rows)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    groups = smallest_reachable(prints, near)
    assert {r.doc_id: r.component_id for r in got} == groups
    docs = documents(rows)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(groups.values()))


def test_near_copies_without_an_id(documents, sentences):
    one, two, three = sentences("lorem ipsum dolor sit amet consectetur adipiscing", 3, length=40)
    docs = documents([(None, one), (None, one), (None, one.upper()), (None, two), (5, two), (None, three)])
    left = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(None, one), (5, two), (None, three)], key=str)


def test_long_posting_lists_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_SIZE", 50)
    rng = np.random.default_rng(1)
    flips = np.array([sum(1 << int(b) for b in rng.choice(24, 5, replace=False)) for _ in range(400)], np.int64)
    prints = np.unique(np.int64(0x1234567800000000) ^ flips).tolist()
    near = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = [(r.a, r.b) for r in links.collect()]
    assert smallest_reachable(prints, found) == smallest_reachable(prints, near)


def test_empty_table(documents):
    assert simhash.near_copies(documents([])).count() == 0
    assert simhash.drop_near_copies(documents([])).count() == 0
