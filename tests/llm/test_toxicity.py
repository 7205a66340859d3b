import random
import zlib

import numpy as np

from civitas.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity, subwords


def _rows(n=400):
    """Made-up sentences; one in four holds an invented insult in one of its spellings."""
    rng = random.Random(5)
    calm = ["table", "river", "walks", "over", "green", "under", "stone", "light", "window", "paper", "garden"]
    rows = []
    for i in range(n):
        words = rng.choices(calm, k=rng.randint(8, 30))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumbok", "grumboks", "grumbokish", "GRUMBOK"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_unseen_spelling_is_caught(spark):
    train = spark.createDataFrame(_rows(), "doc_id long, text string, toxic int")
    model = fit_toxicity(train.drop("toxic"), train.drop("text"))
    texts = ["a grumbokk walks over the stone", "the river walks over the stone", None, "", "grumbok " + "stone river " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = score_toxicity(spark, docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1, 0, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(spark, docs.limit(0), model).count() == 0
    flat = fit_toxicity(train.limit(0), train)
    assert {r.score for r in score_toxicity(spark, docs, flat).collect()} == {0.5}


def test_grams_stay_inside_words():
    def count(word):
        return sum(max(len(word) + 2 - n + 1, 0) for n in (3, 4, 5, 6))

    rows, owner = subwords([b"Word other WORD", None, "né".encode()])
    assert np.bincount(owner, minlength=3).tolist() == [count("word") + count("other"), 0, count("né".encode())]


def test_held_out_accuracy(spark, sf):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf}/labels.parquet").collect()}
    rows = document_toxicity(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(held) > 50 and np.mean([a == b for a, b in held]) > 0.85
