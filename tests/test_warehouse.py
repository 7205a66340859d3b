import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civitas.warehouse.conform import apply_defaults, conform_types, enforce_constraints
from civitas.warehouse.dimensions import calendar_dim, insert_absent, seed_dimensions
from civitas.warehouse.pipeline import LandingZone, run_etl
from civitas.warehouse.schema import TABLES, create_warehouse, spark_schema
from civitas.warehouse.snapshots import published_paths, read_published


def test_schema_registry_counts_and_types(spark, scratch):
    assert len(TABLES) == 27 and sum(len(t.columns) for t in TABLES.values()) == 389
    s = spark_schema("dim_municipio")
    assert s["codigo_ibge"].metadata["max_length"] == 7 and not s["codigo_ibge"].nullable
    assert str(s["geom"].dataType).startswith("ArrayType")
    paths = create_warehouse(spark, f"{scratch}/wh")
    assert set(published_paths(spark, f"{scratch}/wh")) == set(TABLES) == set(paths)


def test_calendar(spark):
    cal = calendar_dim(spark)
    assert cal.count() == 13149
    rows = {r.data: r for r in cal.where("data in (date'2024-06-30', date'2024-07-01')").collect()}
    a, b = rows[dt.date(2024, 6, 30)], rows[dt.date(2024, 7, 1)]
    assert (a.ano, a.mes, a.trimestre, a.semestre, a.dia_semana, a.nome_mes, a.ano_mes) == \
        (2024, 6, 2, 1, 0, "Junho", "2024-06")
    assert (b.mes, b.trimestre, b.semestre, b.dia_semana, b.nome_mes) == (7, 3, 2, 1, "Julho")


def test_conform_types_golden(spark):
    df = spark.createDataFrame([("1000", "AB"), ("1.005", "ABC"), (None, None)],
                               "pct_pessoal_rcl string, capag string")
    out = conform_types(df, "fato_financas").collect()
    assert out[0].motivos == ["tipo_invalido:pct_pessoal_rcl", "comprimento_excedido:capag"]
    assert out[0].pct_pessoal_rcl is None
    assert out[1].pct_pessoal_rcl == Decimal("1.01")
    assert out[1].motivos == ["comprimento_excedido:capag"]
    assert out[2].motivos == []


def test_defaults_only_for_omitted_columns(spark):
    df = spark.createDataFrame([(2024, None)], "ano_loa smallint, valor_empenhado decimal(15,2)")
    out = apply_defaults(df, "fato_emenda", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).first()
    assert out.valor_pago == Decimal("0.00") and out.valor_empenhado is None
    assert out.created_at == dt.datetime(2025, 1, 1)
    assert set(apply_defaults(df, "fato_emenda").columns) == set(TABLES["fato_emenda"].column_names)


def test_enforce_constraints(spark):
    batch = spark.createDataFrame([(1, "A", 11), (1, "B", 11), (2, "C", 99), (3, None, 11)],
                                  "codigo_uf smallint, sigla string, codigo_regiao smallint")
    regions = spark.createDataFrame([(11,)], "codigo_regiao smallint")
    out = {(r.codigo_uf, r.sigla): r.motivos for r in enforce_constraints(
        batch, "dim_uf", {"dim_regiao": regions}).collect()}
    assert out[(1, "A")] == ["chave_repetida:codigo_uf"]
    assert out[(2, "C")] == ["referencia_inexistente:codigo_regiao"]
    assert out[(3, None)] == ["nulo:sigla"]


def test_insert_absent_golden(spark):
    target = spark.createDataFrame([(31, "MG")], "codigo_uf int, sigla string")
    batch = spark.createDataFrame([(31, "XX"), (99, "MG"), (35, "SP"), (35, "ZZ")],
                                  "codigo_uf int, sigla string")
    out = insert_absent(target, batch, [("codigo_uf",), ("sigla",)],
                        [F.col("sigla").asc()]).collect()
    assert [(r.codigo_uf, r.sigla) for r in out] == [(35, "SP")]


def test_seeding_twice_adds_nothing(spark, scratch):
    first = seed_dimensions(spark, f"{scratch}/wh")
    assert first == {"dim_regiao": 5, "dim_uf": 27, "dim_fonte": 10, "dim_cargo": 11}
    assert set(seed_dimensions(spark, f"{scratch}/wh").values()) == {0}
    offices = read_published(spark, f"{scratch}/wh", "dim_cargo").orderBy("id_cargo").first()
    assert (offices.id_cargo, offices.codigo_tse) == (1, 11)


def test_etl_run_counts_and_landing(spark, sf, scratch):
    from civitas.plans.loads import conform_votes
    from civitas.sources.raw import Tables
    from civitas.warehouse.loader import run_load

    def load(df):
        accepted, rejected = conform_votes(df)
        return run_load(spark, root=f"{scratch}/wh", table="fato_votacao", source="E01", raw=df,
                        accepted=accepted, rejected=rejected,
                        keys=["sq_candidato", "turno", "codigo_ibge", "zona_eleitoral"])

    run = run_etl(lambda: Tables(spark, sf).votacao, lambda df: df, load, "votes")
    assert run.extraidos == Tables(spark, sf).votacao.count() and run.inseridos > 0
    assert run.duracao_segundos >= 0
    zone = LandingZone(f"{scratch}/land", "P04")
    Tables(spark, sf).emendas.limit(10).write.parquet(zone.raw_dir + "/2024-01-01")
    raw = zone.read_raw(spark, "parquet", "numero_emenda string, ano_loa smallint")
    assert raw.count() == 10 and raw.first().arquivo_origem.endswith(".parquet")
