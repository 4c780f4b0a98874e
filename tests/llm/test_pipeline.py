"""Stages of the corpus pipeline on documents whose ids are missing or repeat."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import _text

SCHEMA = "doc_id long, text string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def _rows(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_toxic_rows_go_by_their_own_text(spark, monkeypatch):
    scores = lambda docs, labels, learn_from: docs.select("doc_id", F.col("text").startswith("bad").cast("double").alias("score"))
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", scores)
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    docs = _docs(spark, [(None, "bad one"), (None, "good one"), (1, "bad two"), (1, "good two"), (2, "good three"), (3, "bad three")])
    assert _rows(corpus_pipeline.drop_toxic(spark, docs, "")) == [(1, "good two"), (2, "good three"), (None, "good one")]


def test_repeated_lines_go_from_their_own_text(spark):
    docs = _docs(spark, [(1, _text(1)), (2, _text(1) + "\nx"), (2, _text(2) + "\ny")])
    assert _rows(corpus_pipeline.drop_repeated_lines(spark, docs, "")) in (
        [(1, _text(1)), (2, "x"), (2, _text(2) + "\ny")],
        [(1, _text(1)), (2, _text(2) + "\ny"), (2, "x")],
    )


def test_near_duplicates_go_by_their_own_text(spark):
    docs = _docs(spark, [(1, _text(1)), (2, _text(1)), (2, _text(2)), (3, _text(3)), (3, _text(3)), (None, _text(3)), (None, _text(4))])
    expected = [(1, _text(1)), (2, _text(2)), (3, _text(3)), (None, _text(4))]
    assert _rows(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted(expected, key=str)
