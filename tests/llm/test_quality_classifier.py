"""The quality classifier by its accuracy on documents it didn't learn from; all texts are made up."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import quality_classifier as Q


def text_of(i: int) -> str:
    rng = np.random.default_rng(i)
    words = [f"{a}{b}" for a in "abcde" for b in "fghij"]
    text = " ".join(rng.choice(words, rng.integers(20, 80)))
    return text if i % 3 else text.replace(" ", "$$ ")


SCHEMA = "doc_id long, text string, quality string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text_of(i), "x", "y") for i in range(600)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "x", "y"), (700, None, "x", "y"), (701, "", "x", "y"), (702, "ab " * 50_000, "x", "y")], SCHEMA)


def test_scores_tell_held_out_documents_apart(spark, docs):
    labels = spark.createDataFrame([*[(i, int(i % 3 > 0)) for i in range(600)], (3, 1), (None, 1), (4, None)], "doc_id long, quality int")
    got = Q.quality_scores(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= g.score <= 1 and g.predicted == (g.score >= 0.7) for g in got)
    assert all(g.held_out == (g.doc_id is not None and zlib.crc32(str(g.doc_id).encode()) % 4 == 2) for g in got)
    held = [g for g in got if g.held_out and g.doc_id < 600]
    assert sum(g.predicted == (g.doc_id % 3 > 0) for g in held) >= 0.98 * len(held) > 0
    # Labels of held-out documents change nothing.
    held_ids = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    turned = labels.withColumn("quality", F.when(held_ids, 1 - F.col("quality")).otherwise(F.col("quality")))
    again = {(g.doc_id, round(g.score, 9)) for g in Q.quality_scores(docs, turned).collect()}
    assert again == {(g.doc_id, round(g.score, 9)) for g in got}


def test_word_vectors_count_every_neighbour_once(docs, monkeypatch):
    monkeypatch.setattr(Q, "SLICE", 7)
    places, signs = Q.index_vectors()
    want = np.zeros((Q.ROWS, Q.WIDTH))
    for r in docs.filter("doc_id < 30 or doc_id is null or text = ''").collect():
        rows = [zlib.crc32(w.encode()) % Q.ROWS for w in Q.WORD.findall(r.text or "")]
        for i, a in enumerate(rows):
            for b in rows[max(0, i - 2) : i] + rows[i + 1 : i + 3]:
                np.add.at(want[a], places[b], signs[b])
    got = Q.word_vectors(docs.filter("doc_id < 30 or doc_id is null or text = ''").repartition(3))
    length = np.sqrt((want**2).sum(axis=1, keepdims=True))
    assert np.allclose(got * length, want, atol=1e-3)


def test_without_labels_or_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {g.score for g in Q.quality_scores(docs, none).collect()} == {0.5}
    assert Q.quality_scores(docs.filter(F.lit(False)), none).count() == 0
