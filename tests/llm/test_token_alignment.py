"""Token alignment against a plain walk over both tokenizers' tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from shoplens.llm import queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def walk(rows):
    """The expected rows, token by token."""
    bpe = tokenizers.Tokenizer.from_file(BYTE_BPE)
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def bytes_b(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for doc_id, text in rows:
        a = bpe.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        if not text or b"".join(map(bytes_b, b)) != (" " + text).encode():
            found.append((doc_id, 0, 0, [], ""))
            continue
        ids, ends_a, ends_b, at = a.ids, {}, {}, 0
        for n, token in enumerate(a.tokens):
            at += len(token)  # one character for every byte
            ends_a[at] = n
        at = 0
        for n, i in enumerate(b):
            at += len(bytes_b(i))
            ends_b[at] = n
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a[end], ends_b[end]
            links.append((ids[x], b[y]))
            groups.append(",".join(map(str, ids[i:x + 1])) + "|" + ",".join(map(str, b[j:y + 1])))
            i, j = x + 1, y + 1
        found.append((doc_id, len(ids), len(b), links, ";".join(groups)))
    counts = Counter(link for row in found for link in row[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return Counter(
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc_id, n_a, n_b, links, groups in found)


def test_query_equals_plain_walk(spark, documents, odd_rows, sentences, tmp_path):
    rows = [*odd_rows, (20, "日本語 ﬁ \0\0 naïve"), (21, "▁▁ x ▁"), (22, "  two  spaces \r\n\n end "), (23, "<|endoftext|> <s>a</s> <0x41>"),
            *[(100 + i, t) for i, t in enumerate(sentences("the cat's internationalisation of 12345 tokens, isn't ¿qué? über", 30))],
            *[(200 + i, "copied many times") for i in range(40)]]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.token_links(spark, str(tmp_path)).collect()
    assert Counter(tuple(r) for r in got) == walk(rows)


def test_groups_cover_the_text(spark):
    pair = token_alignment.TokenizerPair(BYTE_BPE, PIECES)
    texts = ["unbelievable things", "", "a ▁", "x"]
    first, *rest = pair.align(texts).groups()
    assert rest[:2] == ["", ""] and rest[2].count("|") == 1
    for group in first.split(";"):
        a, b = ([int(i) for i in side.split(",")] for side in group.split("|"))
        assert b"".join(pair.a.spelled[i] for i in a) == b"".join(pair.b.spelled[i] for i in b)


def test_empty_table(documents):
    assert token_alignment.align_documents(documents([]), BYTE_BPE, PIECES).count() == 0
