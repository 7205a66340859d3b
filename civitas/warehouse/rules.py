"""The declarative quality rules of the warehouse tables (131 rules).

Each table lists its unique and not-null columns, references, accepted
values and ranges; :func:`warehouse_rules` turns them into
:class:`civitas.operators.quality.Rule` objects and :func:`run_warehouse_suite`
evaluates them over the published tables with the same single-pass engine
as the raw-table suite.  Nulls pass every rule except not-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas.operators.quality import Rule, run_rules, with_status

AMENDMENT_TYPES = ("Individual", "Bancada", "Comissão", "Relator", "Pix", "Transferência Especial")
WORK_STATUS = ("Em licitação", "Em execução", "Concluída", "Paralisada", "Não iniciada",
               "Cancelada")
MANDATE_STATUS = ("Exercício", "Licenciado", "Cassado", "Renunciou", "Falecido", "Suplente")

# table: (unique, not_null, references {column: parent table},
#         accepted values [(column, values, severity)], ranges [(column, min, max, severity)])
SPEC: dict[str, tuple] = {
    "dim_regiao": (["codigo_regiao"], ["codigo_regiao", "nome"], {}, [], []),
    "dim_uf": (["codigo_uf", "sigla"], ["codigo_uf", "sigla", "nome", "codigo_regiao"],
               {"codigo_regiao": "dim_regiao"}, [], []),
    "dim_municipio": (["codigo_ibge"], ["codigo_ibge", "nome", "nome_normalizado", "codigo_uf"],
                      {"codigo_uf": "dim_uf"}, [],
                      [("codigo_ibge", "1100015", "5300108", "error"),
                       ("area_km2", 0, 200000, "error")]),
    "dim_partido": (["id_partido"], ["id_partido", "sigla", "nome", "numero"], {},
                    [("situacao", ("Ativo", "Extinto", "Incorporado"), "error")], []),
    "dim_parlamentar": (["id_parlamentar"], ["id_parlamentar", "nome_completo"], {},
                        [("genero", ("Masculino", "Feminino", "Não Informado"), "warn")], []),
    "dim_cargo": (["id_cargo"], ["id_cargo", "nome"], {},
                  [("esfera", ("Municipal", "Estadual", "Federal"), "error"),
                   ("abrangencia", ("Município", "Estado", "Nacional"), "error")], []),
    "dim_eleicao": (["id_eleicao"], ["id_eleicao", "ano", "tipo"], {}, [],
                    [("ano", 1998, 2030, "error")]),
    "dim_funcao_orcamentaria": (["codigo_funcao"], ["codigo_funcao", "nome_funcao"], {}, [], []),
    "dim_fonte": (["id_fonte", "codigo"], ["id_fonte", "codigo"], {}, [], []),
    "fato_candidatura": (["id"], ["id", "id_eleicao", "id_parlamentar", "id_cargo"],
                         {"id_eleicao": "dim_eleicao", "id_parlamentar": "dim_parlamentar",
                          "id_cargo": "dim_cargo", "codigo_ibge": "dim_municipio"}, [], []),
    "fato_votacao": (["id"], ["id", "codigo_ibge", "votos"], {"codigo_ibge": "dim_municipio"}, [],
                     [("votos", 0, None, "error"), ("percentual_votos", 0, 1, "error")]),
    "fato_emenda": (["id"], ["id", "ano_loa", "tipo_emenda"], {},
                    [("tipo_emenda", AMENDMENT_TYPES, "warn")],
                    [("valor_empenhado", 0, None, "error"), ("valor_pago", 0, None, "error")]),
    "fato_obra_pac": (["id"], ["id", "codigo_ibge"], {"codigo_ibge": "dim_municipio"},
                      [("status", WORK_STATUS, "warn")],
                      [("pct_execucao_fisica", 0, 100, "error")]),
    "fato_financas": (["id"], ["id", "codigo_ibge", "ano"], {"codigo_ibge": "dim_municipio"},
                      [("capag", ("A", "B", "C", "D"), "warn")],
                      [("pct_pessoal_rcl", 0, 100, "warn")]),
    "fato_demografia": (["id"], ["id", "codigo_ibge", "ano_referencia"],
                        {"codigo_ibge": "dim_municipio"}, [],
                        [("idhm", 0, 1, "error"), ("gini", 0, 1, "error")]),
    "fato_transferencia": (["id"], ["id", "codigo_ibge", "tipo_transferencia", "valor"], {}, [],
                           [("valor", 0, None, "error")]),
    "fato_saude": (["id"], ["id", "codigo_ibge"], {"codigo_ibge": "dim_municipio"}, [], []),
    "fato_educacao": (["id"], ["id", "codigo_ibge"], {"codigo_ibge": "dim_municipio"}, [],
                      [("ideb_anos_iniciais", 0, 10, "error")]),
    "fato_emprego": (["id"], ["id", "codigo_ibge"], {"codigo_ibge": "dim_municipio"}, [], []),
    "fato_infraestrutura": (["id"], ["id", "codigo_ibge"], {"codigo_ibge": "dim_municipio"}, [],
                            []),
    "fato_seguranca": (["id"], ["id", "codigo_ibge"], {}, [], []),
    "fato_meio_ambiente": (["id"], ["id", "codigo_ibge"], {}, [], []),
    "fato_gestao_municipal": (["id"], ["id", "codigo_ibge"], {"codigo_ibge": "dim_municipio"}, [],
                              []),
    "hist_mandato": (["id"], ["id", "id_parlamentar", "id_cargo"],
                     {"id_parlamentar": "dim_parlamentar"},
                     [("situacao", MANDATE_STATUS, "error")], []),
    "controle_carga": (["id"], ["id", "id_fonte"], {},
                       [("status", ("Sucesso", "Falha", "Parcial"), "error")], []),
}


def warehouse_rules() -> list[Rule]:
    """All rules of the warehouse tables, severity error unless marked warn."""
    from civitas.warehouse.schema import TABLES

    rules: list[Rule] = []
    for table, (unique, not_null, refs, values, ranges) in SPEC.items():
        rules += [Rule(table, c, "unique") for c in unique]
        rules += [Rule(table, c, "not_null") for c in not_null]
        rules += [Rule(table, c, "relationships",
                       parent=f"{p}.{TABLES[p].primary_key[0]}") for c, p in refs.items()]
        rules += [Rule(table, c, "accepted_values", severity=s, values=v) for c, v, s in values]
        rules += [Rule(table, c, "accepted_range", severity=s, min_value=lo, max_value=hi)
                  for c, lo, hi, s in ranges]
    return rules


def run_warehouse_suite(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate the rules whose tables (and parents) are given; one row per
    rule with failures and status."""
    rules = [r for r in warehouse_rules() if r.table in tables
             and (r.parent is None or r.parent.split(".")[0] in tables)]
    return with_status(run_rules(spark, tables, rules)).select(
        "tabela", "coluna", "teste", "severidade", "falhas", "status")
