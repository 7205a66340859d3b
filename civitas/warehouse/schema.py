"""Declared schema of the warehouse: 27 tables, their keys and rules.

Each table is written in a compact notation, one field per comma:
``name type[(n)] [!] [=default] [->parent]`` where ``string(n)`` is a string
of at most ``n`` characters, ``!`` is NOT NULL, ``=x`` a default applied when
the column is omitted (``now`` is the run time) and ``->t`` a reference to
the primary key of table ``t``.  ``multipolygon`` and ``point`` are the
boundary and location types.  From it come Spark schemas (with the rules in
field metadata), empty tables, type conformance and constraint checks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

MULTIPOLYGON = "array<array<array<array<double>>>>"
POINT = "struct<lon:double,lat:double>"
_AUDIT = "id_fonte int ->dim_fonte, data_carga timestamp_ntz =now, created_at timestamp_ntz =now"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None
    not_null: bool = False
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


_FIELD = re.compile(r"^(\w+) ([a-z_]+(?:\([\d,]+\))?)(.*)$")


def _parse_columns(spec: str) -> tuple[Column, ...]:
    out = []
    for part in re.split(r",\s*(?=\w+ [a-z])", " ".join(spec.split())):
        m = _FIELD.match(part.strip())
        if not m:
            raise ValueError(f"bad column spec: {part!r}")
        name, typ, rest = m.groups()
        max_length = None
        if typ.startswith("string("):
            max_length, typ = int(typ[7:-1]), "string"
        typ = {"multipolygon": MULTIPOLYGON, "point": POINT}.get(typ, typ)
        default = re.search(r"=(\S+)", rest)
        parent = re.search(r"->(\w+)", rest)
        out.append(Column(name, typ, max_length, "!" in rest,
                          default.group(1).strip("'") if default else None,
                          parent.group(1) if parent else None))
    return tuple(out)


def _table(name: str, spec: str, pk: tuple[str, ...], unique=()) -> Table:
    return Table(name, _parse_columns(spec), pk, tuple(unique))


TABLES: dict[str, Table] = {t.name: t for t in [
    _table("dim_regiao", "codigo_regiao smallint !, nome string(20) !", ("codigo_regiao",)),
    _table("dim_uf", f"codigo_uf smallint !, sigla string(2) !, nome string(50) !, "
                     f"codigo_regiao smallint ! ->dim_regiao, geom multipolygon",
           ("codigo_uf",), [("sigla",)]),
    _table("dim_municipio",
           "codigo_ibge string(7) !, nome string(120) !, nome_normalizado string(120) !, "
           "codigo_uf smallint ! ->dim_uf, codigo_mesorregiao int, nome_mesorregiao string(120), "
           "codigo_microrregiao int, nome_microrregiao string(120), codigo_regiao_imediata int, "
           "nome_regiao_imediata string(150), codigo_regiao_intermediaria int, "
           "nome_regiao_intermediaria string(150), capital boolean =false, area_km2 decimal(12,3), "
           "geom multipolygon, centroide point, created_at timestamp_ntz =now, "
           "updated_at timestamp_ntz =now", ("codigo_ibge",)),
    _table("dim_partido",
           "id_partido int !, sigla string(25) !, nome string(200) !, numero smallint !, "
           "data_criacao date, situacao string(30) =Ativo, vigencia_inicio date ! =1900-01-01, "
           "vigencia_fim date", ("id_partido",), [("sigla", "vigencia_inicio")]),
    _table("dim_parlamentar",
           "id_parlamentar int !, cpf_hash string(64), titulo_eleitor string(20), "
           "nome_completo string(200) !, nome_urna string(100), nome_social string(200), "
           "data_nascimento date, genero string(20), raca_cor string(30), grau_instrucao string(50), "
           "naturalidade_ibge string(7) ->dim_municipio, email string(200), "
           "partido_atual_id int ->dim_partido, foto_url string, created_at timestamp_ntz =now, "
           "updated_at timestamp_ntz =now", ("id_parlamentar",)),
    _table("dim_cargo", "id_cargo int !, codigo_tse smallint, nome string(50) !, "
                        "esfera string(20) !, abrangencia string(20) !",
           ("id_cargo",), [("codigo_tse",)]),
    _table("dim_eleicao", "id_eleicao int !, ano smallint !, tipo string(30) !, "
                          "descricao string(100), data_1turno date, data_2turno date",
           ("id_eleicao",), [("ano", "tipo")]),
    _table("dim_funcao_orcamentaria", "codigo_funcao string(5) !, nome_funcao string(100) !, "
                                      "codigo_subfuncao string(5), nome_subfuncao string(100)",
           ("codigo_funcao",)),
    _table("dim_tempo", "data date !, ano smallint !, mes smallint !, trimestre smallint !, "
                        "semestre smallint !, dia_semana smallint !, nome_mes string(15) !, "
                        "ano_mes string(7) !", ("data",)),
    _table("dim_fonte", "id_fonte int !, codigo string(10) !, nome string(100) !, "
                        "orgao string(100), url string, formato string(50), frequencia string(30)",
           ("id_fonte",), [("codigo",)]),
    _table("fato_candidatura",
           "id bigint !, id_eleicao int ! ->dim_eleicao, id_parlamentar int ! ->dim_parlamentar, "
           "id_cargo int ! ->dim_cargo, id_partido int ! ->dim_partido, numero_candidato int, "
           "codigo_ibge string(7) ->dim_municipio, codigo_uf smallint ->dim_uf, "
           "coligacao string(300), situacao_candidatura string(30), situacao_turno string(30), "
           "nome_urna string(100), despesa_campanha decimal(15,2), bens_declarados decimal(15,2), "
           "id_fonte int ->dim_fonte, created_at timestamp_ntz =now", ("id",)),
    _table("fato_votacao",
           "id bigint !, id_eleicao int ! ->dim_eleicao, turno smallint ! =1, "
           "id_cargo int ! ->dim_cargo, id_parlamentar int ! ->dim_parlamentar, "
           "id_partido int ! ->dim_partido, codigo_ibge string(7) ! ->dim_municipio, "
           "zona_eleitoral smallint, votos int ! =0, percentual_votos decimal(6,4), "
           "situacao string(30), id_fonte int ->dim_fonte, created_at timestamp_ntz =now", ("id",)),
    _table("fato_emenda",
           "id bigint !, ano_loa smallint !, numero_emenda string(30), tipo_emenda string(40) !, "
           "id_parlamentar int ->dim_parlamentar, nome_autor string(200), "
           "codigo_ibge string(7) ->dim_municipio, codigo_uf smallint ->dim_uf, "
           "codigo_funcao string(5) ->dim_funcao_orcamentaria, programa string(200), "
           "acao string(200), valor_empenhado decimal(15,2) =0, valor_liquidado decimal(15,2) =0, "
           "valor_pago decimal(15,2) =0, valor_resto_pagar decimal(15,2) =0, situacao string(50), "
           "beneficiario_cnpj string(20), beneficiario_nome string(200), " + _AUDIT, ("id",)),
    _table("fato_obra_pac",
           "id bigint !, id_obra_externo string(50), codigo_ibge string(7) ! ->dim_municipio, "
           "nome_obra string(500), descricao string, eixo string(80), subeixo string(120), "
           "programa string(200), executor string(200), valor_total decimal(15,2), "
           "valor_executado decimal(15,2), pct_execucao_fisica decimal(5,2), "
           "pct_execucao_financeira decimal(5,2), status string(40), data_inicio date, "
           "data_previsao_fim date, data_conclusao date, latitude decimal(10,7), "
           "longitude decimal(10,7), " + _AUDIT, ("id",)),
    _table("fato_financas",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, populacao_ref int, "
           + ", ".join(f"receita_{c} decimal(15,2)" for c in (
               "total", "corrente", "tributaria", "iss", "iptu", "itbi", "transferencias", "fpm",
               "icms", "fundeb", "capital")) + ", "
           + ", ".join(f"despesa_{c} decimal(15,2)" for c in (
               "total", "corrente", "pessoal", "custeio", "capital", "investimento", "saude",
               "educacao", "assistencia", "urbanismo", "seguranca", "saneamento"))
           + ", pct_pessoal_rcl decimal(5,2), pct_saude decimal(5,2), pct_educacao decimal(5,2), "
             "superavit_primario decimal(15,2), divida_consolidada decimal(15,2), "
             "capag string(1), " + _AUDIT, ("id",), [("codigo_ibge", "ano")]),
    _table("fato_demografia",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano_referencia smallint !, "
           "fonte_dado string(30), populacao_total int, populacao_urbana int, populacao_rural int, "
           "populacao_masculina int, populacao_feminina int, densidade_demografica decimal(10,2), "
           "taxa_urbanizacao decimal(5,2), pib_total decimal(15,2), pib_per_capita decimal(12,2), "
           "pib_agropecuaria decimal(15,2), pib_industria decimal(15,2), pib_servicos decimal(15,2), "
           "pib_administracao decimal(15,2), idhm decimal(5,4), idhm_educacao decimal(5,4), "
           "idhm_renda decimal(5,4), idhm_longevidade decimal(5,4), gini decimal(5,4), "
           "salario_medio_mensal decimal(10,2), renda_per_capita decimal(10,2), "
           "pct_pobreza decimal(5,2), pct_extrema_pobreza decimal(5,2), taxa_ocupacao decimal(5,2), "
           "empregos_formais int, taxa_mortalidade_infantil decimal(6,2), "
           "esperanca_vida decimal(4,1), taxa_analfabetismo decimal(5,2), " + _AUDIT,
           ("id",), [("codigo_ibge", "ano_referencia", "fonte_dado")]),
    _table("fato_transferencia",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, mes smallint, "
           "tipo_transferencia string(60) !, programa string(200), valor decimal(15,2) !, "
           + _AUDIT, ("id",)),
    _table("fato_saude",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, "
           "cobertura_esf decimal(5,2), cobertura_acs decimal(5,2), equipes_esf int, "
           "total_estabelecimentos int, leitos_sus int, leitos_uti int, internacoes_sus int, "
           "obitos_geral int, nascidos_vivos int, mortalidade_infantil decimal(6,2), "
           "cobertura_vacinal decimal(5,2), repasse_fns_total decimal(15,2), "
           "repasse_pab decimal(15,2), repasse_mac decimal(15,2), " + _AUDIT,
           ("id",), [("codigo_ibge", "ano")]),
    _table("fato_educacao",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, total_escolas int, "
           "escolas_municipais int, escolas_estaduais int, escolas_federais int, "
           "escolas_privadas int, matriculas_total int, matriculas_creche int, "
           "matriculas_pre_escola int, matriculas_fundamental int, matriculas_medio int, "
           "matriculas_eja int, total_docentes int, docentes_superior int, "
           "ideb_anos_iniciais decimal(3,1), ideb_anos_finais decimal(3,1), "
           "taxa_aprovacao decimal(5,2), taxa_abandono decimal(5,2), "
           "taxa_distorcao_idade decimal(5,2), repasse_fnde_total decimal(15,2), "
           "repasse_pnae decimal(15,2), repasse_pdde decimal(15,2), " + _AUDIT,
           ("id",), [("codigo_ibge", "ano")]),
    _table("fato_emprego",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, mes smallint, "
           "fonte_dado string(20), admissoes int, desligamentos int, saldo_emprego int, "
           "estoque_empregos int, massa_salarial decimal(15,2), salario_medio decimal(10,2), "
           "total_estabelecimentos int, familias_cadastro_unico int, "
           "beneficiarios_bolsa_familia int, valor_bolsa_familia decimal(15,2), "
           "beneficiarios_bpc int, valor_bpc decimal(15,2), " + _AUDIT, ("id",)),
    _table("fato_infraestrutura",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, "
           "cobertura_agua decimal(5,2), cobertura_esgoto decimal(5,2), "
           "tratamento_esgoto decimal(5,2), perdas_agua decimal(5,2), "
           "cobertura_coleta_lixo decimal(5,2), consumidores_energia int, "
           "consumo_energia_mwh decimal(12,2), geracao_distribuida_kw decimal(12,2), "
           "acessos_banda_larga int, acessos_movel int, cobertura_4g boolean, "
           "cobertura_5g boolean, " + _AUDIT, ("id",), [("codigo_ibge", "ano")]),
    _table("fato_seguranca",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, mes smallint, "
           "homicidios int, latrocinios int, roubos int, furtos int, trafico_drogas int, "
           "taxa_homicidios_100k decimal(6,2), " + _AUDIT, ("id",)),
    _table("fato_meio_ambiente",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, "
           "desmatamento_km2 decimal(10,3), desmatamento_acumulado decimal(12,3), "
           "area_protegida_km2 decimal(10,3), pct_area_protegida decimal(5,2), "
           "focos_incendio int, bioma_predominante string(30), " + _AUDIT, ("id",)),
    _table("fato_gestao_municipal",
           "id bigint !, codigo_ibge string(7) ! ->dim_municipio, ano smallint !, "
           "nome_prefeito string(200), partido_prefeito string(25), vice_prefeito string(200), "
           "tem_plano_diretor boolean, tem_conselho_saude boolean, tem_conselho_educacao boolean, "
           "tem_conselho_meio_ambiente boolean, tem_guarda_municipal boolean, "
           "total_servidores int, servidores_estatutarios int, servidores_comissionados int, "
           "total_vereadores smallint, " + _AUDIT, ("id",), [("codigo_ibge", "ano")]),
    _table("hist_filiacao_partidaria",
           "id bigint !, id_parlamentar int ! ->dim_parlamentar, id_partido int ! ->dim_partido, "
           "data_filiacao date, data_desfiliacao date, motivo string(100)", ("id",)),
    _table("hist_mandato",
           "id bigint !, id_parlamentar int ! ->dim_parlamentar, id_cargo int ! ->dim_cargo, "
           "id_eleicao int ! ->dim_eleicao, codigo_ibge string(7) ->dim_municipio, "
           "codigo_uf smallint ->dim_uf, id_partido int ->dim_partido, inicio_mandato date, "
           "fim_mandato date, situacao string(30) =Exercício", ("id",)),
    _table("controle_carga",
           "id bigint !, id_fonte int ! ->dim_fonte, tabela_destino string(60) !, "
           "data_referencia date, registros_brutos int, registros_inseridos int, "
           "registros_atualizados int, registros_erros int, arquivo_origem string, "
           "hash_arquivo string(64), duracao_segundos int, status string(20) =Sucesso, "
           "erro_mensagem string, executado_em timestamp_ntz =now", ("id",)),
]}


def spark_schema(table: str) -> StructType:
    """Spark schema of a warehouse table; rules are kept in field metadata."""
    t = TABLES[table]
    fields = []
    for c in t.columns:
        meta = {k: v for k, v in (("max_length", c.max_length), ("default", c.default),
                                  ("references", c.parent)) if v is not None}
        if c.name in t.primary_key:
            meta["primary_key"] = True
        fields.append(StructField(c.name, _parse_datatype_string(c.type), not c.not_null, meta))
    return StructType(fields)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], spark_schema(table))


def create_warehouse(spark: SparkSession, root: str) -> dict[str, str]:
    """Create every warehouse table empty, as published snapshots."""
    from civitas.warehouse.snapshots import new_run_id, publish, write_snapshot

    run_id = new_run_id()
    paths = {name: write_snapshot(empty_table(spark, name), root, name, run_id) for name in TABLES}
    publish(spark, root, paths, run_id)
    return paths
