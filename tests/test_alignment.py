import datetime as dt
from decimal import Decimal

from civitas.plans.alignment import build_alignment
from civitas.sources.raw import RAW_SCHEMAS


def _df(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    cols = spark.createDataFrame([], schema).columns
    full = []
    for r in rows:
        full.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(full, schema)


def test_alignment_by_membership_and_candidacy(spark):
    # Invented people, parties and amendments for the test.
    ts = dt.datetime(2024, 1, 1)
    emendas = _df(spark, "emendas", [
        dict(numero_emenda="1", localidade_gasto="A", ano_loa=2023, nome_autor="Ana  Silva",
             codigo_ibge="3500001", valor_pago=Decimal("100.00"), data_carga=ts),
        dict(numero_emenda="2", localidade_gasto="B", ano_loa=2023, nome_autor="ANA SILVA",
             codigo_ibge="3500002", valor_pago=Decimal("300.00"), data_carga=ts),
        dict(numero_emenda="3", localidade_gasto="C", ano_loa=2023, nome_autor="Bruno Souza",
             codigo_ibge="3500001", valor_pago=Decimal("50.00"), data_carga=ts),
        dict(numero_emenda="4", localidade_gasto="D", ano_loa=2023, nome_autor="Ninguém",
             codigo_ibge="3500001", valor_pago=Decimal("70.00"), data_carga=ts),
    ])
    cands = _df(spark, "candidaturas", [
        dict(sq_candidato=1, ano_eleicao=2022, titulo_eleitor="T1", nome_completo="Ana Silva",
             sigla_partido="xyz", fonte="E01", data_carga=ts),
        dict(sq_candidato=2, ano_eleicao=2022, titulo_eleitor="T2", nome_completo="Bruno Souza",
             sigla_partido=" abc ", fonte="E01", data_carga=ts),
        dict(sq_candidato=3, ano_eleicao=2026, titulo_eleitor="T2", nome_completo="Bruno Souza",
             sigla_partido="XYZ", fonte="E01", data_carga=ts),
        dict(sq_candidato=4, ano_eleicao=2026, titulo_eleitor="T1", nome_completo="Ana Silva",
             sigla_partido="XYZ", fonte="E01", data_carga=ts),
    ])
    fil = _df(spark, "filiacoes", [
        dict(titulo_eleitor="T1", sigla_partido="ABC", data_filiacao=dt.date(2010, 1, 1),
             situacao_registro="REGULAR", data_extracao=dt.date(2022, 4, 1), codigo_ibge="3500001",
             nome_filiado="Ana Silva"),
    ])
    gestao = _df(spark, "gestao", [
        dict(codigo_ibge="3500001", ano=2023, partido_prefeito=" abc", data_carga=ts),
        dict(codigo_ibge="3500002", ano=2023, partido_prefeito="XYZ", data_carga=ts),
    ])
    out = {r.partido: r for r in build_alignment(emendas, cands, fil, gestao).collect()}
    # Ana's spell says ABC (her candidacy said XYZ); Bruno has no spell, so his candidacy's ABC.
    abc = out["ABC"]
    assert set(out) == {"ABC"}
    assert abc.linhas == 3 and abc.linhas_alinhadas == 2
    assert abc.total_pago == Decimal("450.00") and abc.pago_alinhado == Decimal("150.00")
    assert abs(abc.participacao_alinhada - 150 / 450) < 1e-12
