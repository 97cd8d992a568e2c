"""The corpus pipeline from documents to piece ids on a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, documents, sentences, odd_rows, tmp_path):
    good = sentences("the of and to in that was for with his they from have this not are but had", 60)
    junk = sentences("$$$ ### *** &&& %%% ||| <<< >>>", 10, seed=1)
    rows = [(100 + i, t, "ab"[i % 2]) for i, t in enumerate(good + junk)] + [(500 + i, good[0], "a") for i in range(9)]
    docs = documents(rows + [(i, t, None) for i, t in odd_rows])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(100 + i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        ids.append({r.doc_id for r in kept.collect()})
    assert not ids[0] & {160 + i for i in range(10)} and set(range(100, 160)) <= ids[0]
    assert ids[1] & {100, *range(500, 509)} == {508}
    assert {i for i in ids[2] if i > 100} == {*range(101, 160), 508}

    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert final and {r.doc_id for r in final} <= ids[2] and all(r.n_pieces == len(r.ids) > 0 for r in final)
    assert any(r.others for r in final)


def test_empty_tables_give_an_empty_corpus(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
