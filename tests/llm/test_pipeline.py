"""The corpus pipeline on the odd tables: stages keep whole documents, and each does its part."""

import os

import pytest


def test_stages_keep_columns_and_shrink_the_table(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(function(spark, docs, folder), "test")
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        assert 0.2 * docs.count() < kept.count() < docs.count(), name
        docs = kept
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("n_pieces = 0").count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    import corpus_pipeline
    # Made-up texts; each has words of its own, so none is a near duplicate of another.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("oak", "elm", "fir", "ash", "yew", "bay")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5]),
            (None, texts[0]), (7, texts[3]), (9, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(rows[:6], key=str)
