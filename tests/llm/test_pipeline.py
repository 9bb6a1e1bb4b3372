"""The corpus pipeline over the stored tables."""

import os

import corpus_pipeline
from lakeloom.llm.graph import saved


def test_every_stage_keeps_the_columns_and_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] == counts[4] > 0
    assert docs.filter("text rlike '[a-z0-9]@[a-z]+[0-9]*[.]example'").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == counts[4]


def test_different_texts_that_share_an_id_stay(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    data = [(1, text("a")), (1, text("b")), (1, text("b") + " end"), (1, text("c")), (2, text("c")), (2, text("c")), (None, text("d")), (None, text("d")), (None, text("a")), (3, text("e"))]
    docs = saved(spark.createDataFrame(data, "doc_id long, text string"))
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "d"), (1, "a"), (1, "b"), (1, "c"), (3, "e")]
