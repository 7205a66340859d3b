import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from civitas.plans import history
from civitas.plans.marts import amendments_by_municipality
from civitas.sources.raw import RAW_SCHEMAS
from tests.helpers import assert_same_rows, duckdb_connection


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", [(history.party_vote_swing, history.PARTY_VOTE_SWING_SQL),
                                       (history.amendment_votes, history.AMENDMENT_VOTES_SQL)])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) > 0


def test_shares_of_a_race_add_up(spark, sf):
    sums = history.party_vote_swing(spark, sf).groupBy("codigo_ibge", "codigo_cargo", "ano_eleicao").agg(
        F.sum("participacao").alias("s"))
    assert sums.where("abs(s - 1) > 1e-9").count() == 0


def test_terms_of_office(spark, sf, scratch):
    rows = history.load_mandates(spark, sf).collect()
    assert rows and len({r.sq_candidato for r in rows}) == len(rows)
    for r in rows:
        month = 1 if r.codigo_cargo in (3, 11, 13) else 2
        assert r.inicio_mandato == dt.date(r.ano_eleicao + 1, month, 1)
        assert r.fim_mandato == dt.date(r.ano_eleicao + (9 if r.codigo_cargo == 5 else 5), month, 1)
    first = history.run_load_mandates(spark, sf, f"{scratch}/wh")
    second = history.run_load_mandates(spark, sf, f"{scratch}/wh")
    assert (first.inserted, second.inserted, second.updated) == (len(rows), 0, len(rows))


def test_rates_by_hand(spark, scratch):
    def write(name, rows):
        fields = [f.split()[0] for f in RAW_SCHEMAS[name].split(", ")]
        spark.createDataFrame([], RAW_SCHEMAS[name]).unionByName(spark.createDataFrame(
            rows, ", ".join(f for f in RAW_SCHEMAS[name].split(", ") if f.split()[0] in rows[0])
        ), True).select(*fields).write.parquet(f"{scratch}/{name}.parquet")

    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    write("municipios", [{"codigo_ibge": "1", "area_km2": Decimal(200)}])
    write("demografia", [{"codigo_ibge": "1", "ano_referencia": 2020, "populacao_total": 50_000, "data_carga": old}])
    write("seguranca", [
        {"codigo_ibge": "1", "ano": 2021, "mes": 1, "homicidios": 9, "data_carga": old},
        {"codigo_ibge": "1", "ano": 2021, "mes": 1, "homicidios": 2, "data_carga": new},
        {"codigo_ibge": "1", "ano": 2021, "mes": 2, "homicidios": 3, "data_carga": old},
        {"codigo_ibge": "1", "ano": 2022, "mes": 1, "homicidios": 7, "data_carga": old},
        {"codigo_ibge": "1", "ano": 2022, "mes": None, "homicidios": 10, "data_carga": old},
        {"codigo_ibge": "2", "ano": 2022, "mes": None, "homicidios": 10, "data_carga": old}])
    write("saude", [{"codigo_ibge": "1", "ano": 2021, "nascidos_vivos": 400, "obitos_infantis": 6, "data_carga": old},
                    {"codigo_ibge": "1", "ano": 2019, "nascidos_vivos": 0, "obitos_infantis": 1, "data_carga": old}])
    write("ambiente", [{"codigo_ibge": "1", "ano": 2021, "area_protegida_km2": Decimal(50), "data_carga": old}])
    rows = {r.ano: tuple(None if x is None else float(x) for x in r[2:]) for r in history.incidence_rates(spark, scratch).collect()}
    assert rows == {2021: (10.0, 15.0, 25.0), 2022: (20.0, None, None), 2019: (None, None, None)}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_timeline_keeps_every_amendment_payment(spark, request, folder):
    tables = request.getfixturevalue(folder)
    out = history.municipality_timeline(spark, tables).cache()
    assert out.count() == out.select("codigo_ibge", "ano").distinct().count() > 0
    paid = lambda df: df.agg(F.sum("total_pago")).first()[0]
    assert paid(out) == paid(amendments_by_municipality(spark, tables))
    works = duckdb.sql(f"""SELECT codigo_ibge, year(data_inicio) AS ano, sum(valor_total) AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY id_obra_externo ORDER BY data_carga DESC) AS k FROM '{tables}/obras.parquet')
        WHERE k = 1 AND data_inicio IS NOT NULL AND codigo_ibge IN (SELECT codigo_ibge FROM '{tables}/municipios.parquet')
        GROUP BY ALL""").fetchall()
    got = {(r.codigo_ibge, r.ano): r.valor_obras for r in out.collect()}
    assert all(got[i, y] == v for i, y, v in works)
