import zlib

import numpy as np

from civitas.llm.language import LanguageModel, document_languages, fit_languages, identify_languages, letters_of

SAMPLES = {"x": "abab cab dab abba", "y": "ééa bdd éda aab"}


def _phrases(text, sample):
    """Greedy parse by substring search."""
    count = at = 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        count, at = count + 1, at + n
    return count


def test_phrases_equal_substring_search():
    model = LanguageModel.fit(SAMPLES)
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abcdéz "), n)) for n in [0, 1, 2, 5, 40, 700, 1024]]
    got = model.phrases(texts)
    assert got.tolist() == [[_phrases(t, s) for s in SAMPLES.values()] for t in texts]
    long = texts[5] * 4
    assert abs(model.phrases([long])[0] - [_phrases(long, s) for s in SAMPLES.values()]).max() <= len(long) // 1024


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", "de"),
            (5, "123 !?", "en"), (6, "the dog", None), (6, "the dog", None), (7, "Der Hund " * 30_000, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'mine' AS score")
    model = fit_languages(docs)
    out = identify_languages(spark, docs, model)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score", "phrase_letters"]
    got = sorted((r.doc_id, r.lang_pred) for r in out.collect())
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (7, "de")]
    assert all(0 <= r.score <= 1 for r in out.collect())
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(spark, docs, nothing).collect()} == {"und"}
    assert identify_languages(spark, docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang", "text").collect()}
    rows = document_languages(spark, sf).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [truth[r.doc_id].lang == r.lang_pred for r in rows if r.held_out and letters_of((truth[r.doc_id].text or "").encode())]
    assert len(held) > 100 and np.mean(held) > 0.97


def test_signs_that_count_as_numbers_are_no_letters(spark):
    train = spark.createDataFrame([(1, "the river walks over the stone", "en")], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([("½ ² Ⅷ ٣",), ("x²",)], "text string")
    rows = identify_languages(spark, docs, fit_languages(train)).collect()
    assert [r.lang_pred for r in rows] == ["und", "en"]
