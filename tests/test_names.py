import pytest
from pyspark.sql import functions as F

from civitas.functions.text import fold_name, trigram_similarity
from civitas.operators.fuzzy import trigram_join
from civitas.plans import names
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (names.normalize_name, names.NORMALIZE_NAME_SQL),
    (names.trigram_similarity_query, names.TRIGRAM_SIMILARITY_SQL),
    (names.fuzzy_name_search, names.FUZZY_NAME_SEARCH_SQL),
    (names.fuzzy_name_join, names.FUZZY_NAME_JOIN_SQL),
    (names.municipality_code, names.MUNICIPALITY_CODE_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) >= 0


def test_fold_laws(spark):
    decomposed = "São João d'Aliança"
    df = spark.createDataFrame([("São João d'Aliança",), (decomposed,), ("SÃO JOÃO D'ALIANÇA",),
                                ("ß ø æ đ Ñ",)], "s string")
    out = [r.f for r in df.select(fold_name(F.col("s")).alias("f")).collect()]
    assert out[:3] == ["sao joao d'alianca"] * 3
    assert out[3] == "ß ø æ đ n"
    twice = df.select(fold_name(fold_name(F.col("s"))).alias("f")).collect()
    assert [r.f for r in twice] == out


def test_similarity_examples(spark):
    df = spark.createDataFrame([("word", "two words"), ("abc", "abc"), ("", "!!"), ("x y", "y x")],
                               "a string, b string")
    out = [r.s for r in df.select(trigram_similarity(F.col("a"), F.col("b")).alias("s")).collect()]
    assert out[0] == pytest.approx(4 / 11) and out[1] == 1.0 and out[2] == 0.0 and out[3] == 1.0


def test_trigram_join_equals_brute_force(spark):
    # Invented names with typos, shared words, empty and symbol-only values.
    lefts = ["sao jose", "sao jose do norte", "santa rita", "sta rita", "", "--", "rio claro",
             "rio clar", "joao pessoa", "agua branca", "aguas belas", "x"]
    rights = ["São José", "São José do Norte", "Santa Rita", "Rio Claro", "Água Branca",
              "Águas Belas", "João Pessoa", "Xique-Xique", "y", "Rio Branco"]
    left = spark.createDataFrame([(i, s, "A" if i % 3 else "B") for i, s in enumerate(lefts)],
                                 "lid int, txt string, uf string")
    right = spark.createDataFrame([(j, fold_s, "A" if j % 2 else "B") for j, fold_s in enumerate(rights)],
                                  "rid int, txt2 string, uf string").withColumn(
        "txt2", fold_name(F.col("txt2")))
    for t in (0.3, 0.5, 0.8):
        got = {(r.lid, r.rid) for r in trigram_join(left, right, "lid", "rid", "txt", "txt2", ["uf"], t)
               .collect()}
        brute = left.join(right, "uf").where(
            trigram_similarity(F.col("txt"), F.col("txt2")) >= t).select("lid", "rid")
        assert got == {(r.lid, r.rid) for r in brute.collect()}
