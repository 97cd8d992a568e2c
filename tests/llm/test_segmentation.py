"""Segmentations against all paths, and exact round trips."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from shoplens.llm import queries, segmentation
from shoplens.llm.textbatch import text_blocks

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return segmentation.Pieces.load(MODEL)


def all_paths(text, pieces):
    """Every segmentation of a text of known characters, best first."""
    text = "▁" + text.replace(" ", "▁")

    def go(at):
        if at == len(text):
            yield 0.0, ()
        for end in range(at + 1, len(text) + 1):
            found = pieces.fits.get(text[at:end])
            if found:
                yield from ((found[1] + s, (found[0], *ids)) for s, ids in go(end))

    return sorted(go(0), key=lambda x: -x[0])


@pytest.mark.parametrize("text", ["the cat", "a bc de", "no", "this is", "is  it"])
def test_n_best_equal_all_paths(pieces, text):
    expected = all_paths(text, pieces)[:6]
    ids, _, scores, others = segmentation.Encoder(pieces, 6).encode(next(text_blocks(pa.array([text]))))
    got = [(scores[0], tuple(ids.tolist())), *[(s, tuple(i.tolist())) for s, i in others[0]]]
    assert [s for s, _ in got] == pytest.approx([s for s, _ in expected])
    paths = dict((ids, s) for s, ids in all_paths(text, pieces))
    assert all(paths[ids] == pytest.approx(s) for s, ids in got) and len({ids for _, ids in got}) == len(got)


def test_round_trip(documents, odd_rows):
    rows = [*odd_rows, (20, "日本語 ﬁ \0\0"), (21, "▁▁ x ▁"), (22, "  two  spaces \r\n\n end ")]
    docs = documents(rows)
    encoded = segmentation.encode(docs, MODEL, n_best=2)
    texts = Counter((i, t or "") for i, t in rows)
    assert Counter((r.doc_id, r.text) for r in segmentation.decode(encoded, MODEL).collect()) == texts
    reader = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    known = {(r.doc_id, reader.decode(r.ids)) for r in encoded.where("doc_id in (4, 7, 22)").collect()}
    assert known <= set(texts)
    for r in encoded.where("size(others) > 0").collect():
        assert r.others[0].score <= r.score and r.others[0].ids != r.ids


def test_query_decodes_every_text(spark, documents, odd_rows, tmp_path):
    documents(odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_pieces(spark, str(tmp_path)).collect()
    assert len(found) == len(odd_rows) and all(r.round_trip for r in found)


def test_empty_table(documents):
    assert segmentation.encode(documents([]), MODEL).count() == 0
