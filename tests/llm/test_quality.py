import random
import zlib

import numpy as np

from civitas.llm.quality import CUT_SCORE, FEATURES, QualityModel, document_quality, fit_quality, score_quality, text_features


def _rows(n=300):
    """Made-up sentences; every fifth text is spoilt by shouting, signs or repeated words."""
    rng = random.Random(3)
    words = ["table", "river", "walks", "over", "green", "under", "stone", "light", "window", "paper", "garden"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(6, 80))).capitalize() + "."
        if i % 5 == 0:
            text = [text.upper(), text.replace(" ", " @@## "), " ".join(w + " " + w for w in text.split())][i // 5 % 3]
        rows.append((i, text, int(i % 5 != 0)))
    return rows


def test_weights_are_those_of_least_pairwise_loss():
    texts, labels = [r[1].encode() for r in _rows()], [r[2] for r in _rows()]
    model = QualityModel.fit(texts, labels, ridge=1e-2)
    features = np.stack([text_features(t) for t in texts])
    rng = np.random.default_rng(0)
    good, bad = np.flatnonzero(np.array(labels) == 1), np.flatnonzero(np.array(labels) == 0)
    differences = (features[good][:, None] - features[bad]).reshape(-1, len(FEATURES))  # of all pairs

    def loss(weights):
        return np.logaddexp(0, -differences @ weights).mean() + 0.5e-2 * weights @ weights

    for _ in range(200):
        assert loss(model.weights) <= loss(model.weights + rng.normal(0, 0.05, len(FEATURES)))
    below = (features @ model.weights < model.cut).sum()
    assert below == len(bad)


def test_odd_texts_and_columns(spark):
    train = spark.createDataFrame(_rows(), "doc_id long, text string, quality int")
    model = fit_quality(train.drop("quality"), train.drop("text"))
    texts = ["The river walks under the green window.", "THE RIVER WALKS UNDER THE GREEN WINDOW", None, "", " \n ",
             "Green stone river light. " * 40_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = score_quality(spark, docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[:5]] == [1, 0, 0, 0, 0]
    assert [r.score for r in rows[2:5]] == [0, 0, 0] and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(spark, docs.limit(0), model).count() == 0
    unlearned = fit_quality(train.limit(0), train)
    assert np.isclose(score_quality(spark, docs.limit(1), unlearned).first().score, CUT_SCORE)


def test_held_out_documents(spark, sf):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf}/labels.parquet").collect()}
    rows = document_quality(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    for label in (0, 1):  # bad texts are found and good ones kept
        assert np.mean([p == y for p, y in held if y == label]) > 0.9


def test_every_labelled_text_teaches(spark):
    """However many there are and however long; a rare label reaches every group."""
    rows = [(i, text, label) for i, (_, text, label) in enumerate(_rows(300))]
    train = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    few, expected = fit_quality(train, train), QualityModel.fit([r[1].encode() for r in rows], [r[2] for r in rows])
    assert np.allclose(few.weights, expected.weights, atol=1e-4) and np.isclose(few.cut, expected.cut, atol=1e-4)

    # Made-up texts: the only bad ones are longer than any other, and few.
    many = [(i, f"The river {i} walks over a green stone.", 1) for i in range(7000)]
    many += [(7000 + i, "THE RIVER WALKS " * 4000, 0) for i in range(5)]
    train = spark.createDataFrame(many, "doc_id long, text string, quality int")
    model = fit_quality(train, train)
    predicted = score_quality(spark, train, model).groupBy("quality", "predicted").count().collect()
    assert {(r.quality, r.predicted): r["count"] for r in predicted} == {(1, 1): 7000, (0, 0): 5}
