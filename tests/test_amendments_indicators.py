import pytest

from civitas.plans import amendments, indicators
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (amendments.fact_slice, amendments.FACT_SLICE_SQL),
    (amendments.amendment_ranking, amendments.AMENDMENT_RANKING_SQL),
    (amendments.cumulative_total, amendments.CUMULATIVE_TOTAL_SQL),
    (amendments.territory_rollup, amendments.TERRITORY_ROLLUP_SQL),
    (amendments.top_beneficiaries, amendments.TOP_BENEFICIARIES_SQL),
    (amendments.union_sources, amendments.UNION_SOURCES_SQL),
    (amendments.upsert, amendments.UPSERT_SQL),
    (amendments.amendments_per_capita, amendments.AMENDMENTS_PER_CAPITA_SQL),
    (indicators.annualize_employment, indicators.ANNUALIZE_EMPLOYMENT_SQL),
    (indicators.employment_indicators, indicators.EMPLOYMENT_INDICATORS_SQL),
    (indicators.demographic_indicators, indicators.DEMOGRAPHIC_INDICATORS_SQL),
    (indicators.fiscal_indicators, indicators.FISCAL_INDICATORS_SQL),
    (indicators.works_execution, indicators.WORKS_EXECUTION_SQL),
    (indicators.stalled_works, indicators.STALLED_WORKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) >= 0


def test_upsert_law_merged_equals_latest(spark, sf):
    from pyspark.sql import functions as F
    from civitas.plans.current import current_amendment_lines
    from civitas.sources.raw import Tables
    merged = amendments.upsert(spark, sf).drop("acao")
    latest = current_amendment_lines(Tables(spark, sf).emendas).select(*merged.columns)
    assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0
    acts = {r.acao for r in amendments.upsert(spark, sf).select("acao").distinct().collect()}
    assert acts <= {"insert", "update", "keep"}


def test_rollup_levels_add_up(spark, sf):
    from pyspark.sql import functions as F
    r = amendments.territory_rollup(spark, sf)
    sums = {x.nivel: x.s for x in r.groupBy("nivel").agg(F.sum("linhas").alias("s")).collect()}
    assert len(set(sums.values())) == 1 and set(sums) == {"municipio", "uf", "regiao", "brasil"}


def test_annualize_example(spark):
    rows = [("A", 2023, 10, "CAGED", 10), ("A", 2023, 11, "CAGED", 20), ("A", 2023, None, "CAGED", 35),
            ("B", 2023, 10, "CAGED", 10), ("B", 2023, 11, "CAGED", 20)]
    df = spark.createDataFrame(rows, "codigo_ibge string, ano smallint, mes smallint, "
                                     "fonte_dado string, admissoes int")
    out = {r.codigo_ibge: (r.meses, r.admissoes) for r in indicators.annualize(
        df, ["codigo_ibge", "ano", "fonte_dado"], "mes", ["admissoes"], [],
        {"admissoes": "bigint"}).collect()}
    assert out == {"A": (0, 35), "B": (2, 30)}


def test_incidence_rates(spark):
    from decimal import Decimal
    ev = spark.createDataFrame([("A", 2023, 5, 3, 200, Decimal("10.000")),
                                ("B", 2023, 1, 1, 0, None)],
                               "codigo_ibge string, ano smallint, homicidios int, obitos_infantis int, "
                               "nascidos_vivos int, area_protegida_km2 decimal(10,3)")
    pop = spark.createDataFrame([("A", 2023, 50000), ("B", 2023, 0)],
                                "codigo_ibge string, ano smallint, populacao_total int")
    area = spark.createDataFrame([("A", Decimal("40.000"))], "codigo_ibge string, area_km2 decimal(12,3)")
    out = {r.codigo_ibge: r for r in indicators.incidence_rates(ev, pop, area).collect()}
    assert out["A"].taxa_homicidios_100k == Decimal("10.00")
    assert out["A"].mortalidade_infantil == Decimal("15.00")
    assert out["A"].pct_area_protegida == Decimal("25.00")
    assert out["B"].taxa_homicidios_100k is None and out["B"].mortalidade_infantil is None


def test_group_rank_equals_window_rank(spark):
    from pyspark.sql import functions as F
    import random
    from pyspark.sql import Window
    from civitas.operators.ranking import dense_group_rank
    rnd = random.Random(3)
    rows = [(g, (rnd.choice([None, 0, 5]) if rnd.random() < 0.3 else rnd.randint(-50, 500)))
            for g in ("a", "b", "c") for _ in range(400)] + [("d", None), ("e", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = dense_group_rank(df, "g", "v", "r", buckets=8)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
