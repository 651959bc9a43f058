import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm.quality_score import document_scores, logistic_curve, score_quality

SCHEMA = "doc_id long, text string, score string, id int, label string"


def made(rng, n):
    """Made-up texts of two kinds: prose, and the same words between price tags."""
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        picked = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        rows.append((i, " ".join(picked) + "." if good else " ## SALE!! ".join(picked), "x", 1, "y", int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made(random.Random(1), 600)
    docs = spark.createDataFrame([r[:5] for r in rows], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows[:300]], "doc_id long, label int")
    out = score_quality(docs, labels)
    assert out.columns == ["doc_id", "score"]
    scores = {r.doc_id: r.score for r in out.collect()}
    assert len(scores) == 600 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[r[0]] >= 0.5) == r[5] for r in rows[300:]) > 290


def test_labelled_documents_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    both = document_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in both}
    assert kept[1] > 0.98 and kept[0] < 0.1


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]])
def test_odd_rows(spark, labels):
    texts = [None, "", " ", "word", "a long text " * 20_000, "word"]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)] + [(3, "word", "", 0, ""), (None, "x", "", 0, "")], SCHEMA)
    out = score_quality(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()
    assert len(out) == 8 and all(0 <= r.score <= 1 for r in out)
    if not labels:
        assert {r.score for r in out} == {0.5}
    assert len({r.score for r in out if r.doc_id in (3, 5)}) == 1


def test_no_documents(spark):
    assert score_quality(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, label int")).count() == 0


def test_curve_finds_known_slopes():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20_000, 2)) * [2, 0.1]
    y = rng.random(20_000) < 1 / (1 + np.exp(-(0.5 + x @ [1.0, -8.0])))
    assert np.allclose(logistic_curve(x, y), [0.5, 1.0, -8.0], atol=0.5)
