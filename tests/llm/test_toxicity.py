"""Accuracy on held-out rows, pairs of terms and odd rows."""

from __future__ import annotations

import numpy as np

from regiograph.llm.toxicity import drop_toxic, fit_machine, score, toxicity_scores, train


def test_held_out_accuracy(spark, data_root):
    rows = toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.97 * sum(r.predicted for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_pairs_count_beyond_single_terms():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 50, np.uint8)
    y = (x[:, 0] ^ x[:, 1]).astype(np.float32)  # no single weight tells these apart
    machine = fit_machine(np.arange(2), x, y, steps=1500)
    assert ((machine.margin(x.astype(np.float32)) > 0) == y).all()


def test_clean_and_odd_rows_stay(spark):
    # Invented sentences; "zorp" stands for an insult.
    docs = [(i, f"you are a zorp {i}" if i % 3 == 0 else f"a fine day {i}", 0.5) for i in range(300)]
    docs += [(300, None, None), (301, "", 0.1), (302, "zorp " * 50_000, 0.2), (302, "zorp " * 50_000, 0.2)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(301, None), (999, 1)], "doc_id long, toxic int")
    kept = drop_toxic(df, labels)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(302) if i % 3 or i == 300}


def test_without_labels_or_documents(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score(df, train(df, none)).first().score < 0.5
    assert drop_toxic(df.limit(0), none).count() == 0
