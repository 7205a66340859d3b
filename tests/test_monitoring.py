import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civitas.plans.layouts import load_account_files
from civitas.plans.loads import load_finances
from civitas.plans.monitoring import (ACCOUNT_RESTATEMENTS_SQL, EXTRACT_GAPS_SQL, account_restatements, changed_figures,
                                      daily_series, extract_gaps)
from civitas.plans.politicians import POLITICIAN_PROFILE_SQL, run_politician_profile
from civitas.sources.raw import Tables
from civitas.warehouse.audit import read_audit
from civitas.warehouse.pipeline import LandingZone
from civitas.warehouse.snapshots import read_published
from tests.helpers import assert_same_rows, duckdb_connection


@pytest.mark.parametrize("query, sql", [(extract_gaps, EXTRACT_GAPS_SQL), (account_restatements, ACCOUNT_RESTATEMENTS_SQL)])
def test_matches_sql(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), duckdb_connection(odd), sql) > 100


def test_gap_lengths(spark):
    day = lambda d: dt.datetime(2024, 1, d, 12)
    rows = spark.createDataFrame([(35, day(1), "a"), (35, day(1), "b"), (35, day(1), "b"), (35, day(4), "a"), (99, day(5), "a")],
                                 "codigo_uf smallint, data timestamp_ntz, v string")
    ends = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 5))], "inicio date, fim date")
    found = daily_series(rows, "data", ends).orderBy("codigo_uf", "dia").collect()
    assert len(found) == 27 * 5
    assert [(r.registros, r.dias_sem_carga, r.dia_semana) for r in found if r.codigo_uf == 35] == [
        (2, 0, 1), (0, 1, 2), (0, 2, 3), (1, 0, 4), (0, 1, 5)]
    assert [r.dias_sem_carga for r in found if r.codigo_uf == 11] == [1, 2, 3, 4, 5]


def test_figures_that_changed_and_stayed_changed(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(10, 5, None, 1), (12, 6, 7, 2), (11, 6, None, 3), (11, 5, None, 4), (11, 5, None, 4)]
    accounts = spark.createDataFrame([("1", 2020, *map(lambda x: None if x is None else Decimal(x), r[:3]), day(r[3])) for r in rows],
                                     "codigo_ibge string, ano smallint, receita_total decimal(15,2), despesa_total decimal(15,2), "
                                     "despesa_saude decimal(15,2), data_carga timestamp_ntz")
    assert [tuple(r) for r in changed_figures(accounts).collect()] == [
        ("1", 2020, "receita_total", Decimal(10), Decimal(11), Decimal(1), day(3))]


def test_published_profiles(spark, odd, scratch):
    run_politician_profile(spark, odd, scratch)
    assert assert_same_rows(read_published(spark, scratch, "politician_profile"), duckdb_connection(odd), POLITICIAN_PROFILE_SQL) > 100


def test_files_with_other_layouts(spark, odd, scratch):
    t, zone = Tables(spark, odd), LandingZone(scratch, "F01")
    years = [r.ano for r in t.financas.select("ano").distinct().orderBy("ano").limit(3).collect()]
    wrong = F.col("receita_total").cast("double")
    for year, change in zip(years, (lambda r: r.withColumn("nova", F.lit(1)), lambda r: r.drop("ano").withColumn("ano", F.lit(year).cast("smallint")),
                                    lambda r: r.withColumn("receita_total", wrong).drop("capag"))):
        change(t.financas.where(F.col("ano") == year)).coalesce(1).write.parquet(f"{zone.raw_dir}/{year}")
    for _ in range(2):  # the second load changes nothing
        report = {r.ano: r for r in load_account_files(spark, zone, t.municipios, f"{scratch}/wh").collect()}
        fact = read_published(spark, f"{scratch}/wh", "fato_financas")
        want = load_finances(spark, odd).where(F.col("ano").isin(years[:2]))
        assert fact.count() == want.count() and fact.select(*want.columns).exceptAll(want).count() == 0
    assert [report[y].aceito for y in years] == [True, True, False]
    assert (report[years[0]].colunas_novas, report[years[2]].colunas_ausentes, report[years[2]].colunas_retipadas) == (
        ["nova"], ["capag"], ["receita_total"])
    assert sum(r.registros_inseridos for r in report.values()) == fact.count()
    log = read_audit(spark, f"{scratch}/wh").collect()
    assert sorted(r.status for r in log) == ["Falha"] * 2 + ["Sucesso"] * 4
    assert {r.erro_mensagem for r in log if r.status == "Falha"} == {"missing columns: capag; other types: receita_total"}
