"""Declared schemas of the raw extracts and a reader bound to a folder.

Raw tables are read with their declared schema, never inferred, so a changed
upstream layout fails loudly instead of silently re-typing columns.  Each
table is one Parquet dataset ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MONEY = "decimal(15,2)"

RAW_SCHEMAS: dict[str, str] = {
    "municipios": (
        "codigo_ibge string, nome string, codigo_uf smallint, sigla_uf string, "
        "codigo_mesorregiao int, nome_mesorregiao string, codigo_microrregiao int, "
        "nome_microrregiao string, codigo_regiao_imediata int, nome_regiao_imediata string, "
        "codigo_regiao_intermediaria int, nome_regiao_intermediaria string, capital boolean, "
        "area_km2 decimal(12,3), geom array<array<array<array<double>>>>, "
        "centroide struct<lon:double,lat:double>, atualizado_em timestamp_ntz"),
    "partidos": (
        "id_partido bigint, sigla string, nome string, numero smallint, data_criacao date, "
        "situacao string, vigencia_inicio date, vigencia_fim date"),
    "candidaturas": (
        "sq_candidato bigint, ano_eleicao smallint, tipo_eleicao string, codigo_cargo smallint, "
        "cpf string, titulo_eleitor string, nome_completo string, nome_urna string, "
        "data_nascimento date, genero string, raca_cor string, grau_instrucao string, "
        "sigla_partido string, numero_candidato int, codigo_ibge string, codigo_uf smallint, "
        f"coligacao string, situacao_candidatura string, situacao_turno string, "
        f"despesa_campanha {_MONEY}, bens_declarados {_MONEY}, email string, fonte string, "
        "data_carga timestamp_ntz"),
    "votacao": (
        "sq_candidato bigint, ano_eleicao smallint, turno smallint, codigo_cargo smallint, "
        "codigo_ibge string, zona_eleitoral smallint, votos int, situacao string, "
        "data_carga timestamp_ntz"),
    "emendas": (
        "numero_emenda string, ano_loa smallint, tipo_emenda string, codigo_autor string, "
        "nome_autor string, codigo_ibge string, localidade_gasto string, codigo_uf smallint, "
        "codigo_funcao string, nome_funcao string, codigo_subfuncao string, programa string, "
        f"acao string, valor_empenhado {_MONEY}, valor_liquidado {_MONEY}, valor_pago {_MONEY}, "
        f"valor_resto_pagar {_MONEY}, situacao string, beneficiario_cnpj string, "
        "beneficiario_nome string, data_carga timestamp_ntz"),
    "obras": (
        "id_obra_externo string, codigo_ibge string, nome_obra string, descricao string, "
        f"eixo string, programa string, executor string, valor_total {_MONEY}, "
        f"valor_executado {_MONEY}, pct_execucao_fisica decimal(5,2), status string, "
        "data_inicio date, data_previsao_fim date, data_conclusao date, "
        "latitude decimal(10,7), longitude decimal(10,7), data_carga timestamp_ntz"),
    "demografia": (
        "codigo_ibge string, ano_referencia smallint, fonte_dado string, populacao_total int, "
        "populacao_urbana int, populacao_rural int, populacao_masculina int, "
        f"populacao_feminina int, pib_total {_MONEY}, pib_per_capita decimal(12,2), "
        f"pib_agropecuaria {_MONEY}, pib_industria {_MONEY}, pib_servicos {_MONEY}, "
        f"pib_administracao {_MONEY}, idhm decimal(5,4), idhm_educacao decimal(5,4), "
        "idhm_renda decimal(5,4), idhm_longevidade decimal(5,4), gini decimal(5,4), "
        "salario_medio_mensal decimal(10,2), renda_per_capita decimal(10,2), "
        "pct_pobreza decimal(5,2), pct_extrema_pobreza decimal(5,2), taxa_ocupacao decimal(5,2), "
        "empregos_formais int, taxa_mortalidade_infantil decimal(6,2), "
        "esperanca_vida decimal(4,1), taxa_analfabetismo decimal(5,2), data_carga timestamp_ntz"),
    "financas": (
        "codigo_ibge string, ano smallint, populacao_ref int, "
        + ", ".join(f"receita_{c} {_MONEY}" for c in (
            "total", "corrente", "tributaria", "iss", "iptu", "itbi", "transferencias", "fpm",
            "icms", "fundeb", "capital"))
        + ", "
        + ", ".join(f"despesa_{c} {_MONEY}" for c in (
            "total", "corrente", "pessoal", "custeio", "capital", "investimento", "saude",
            "educacao", "assistencia", "urbanismo", "seguranca", "saneamento"))
        + f", pct_pessoal_rcl decimal(5,2), superavit_primario {_MONEY}, "
          f"divida_consolidada {_MONEY}, capag string, data_carga timestamp_ntz"),
    "gestao": (
        "codigo_ibge string, ano smallint, nome_prefeito string, partido_prefeito string, "
        "vice_prefeito string, tem_plano_diretor boolean, tem_conselho_saude boolean, "
        "tem_conselho_educacao boolean, tem_conselho_meio_ambiente boolean, "
        "tem_guarda_municipal boolean, total_servidores int, servidores_estatutarios int, "
        "servidores_comissionados int, total_vereadores smallint, data_carga timestamp_ntz"),
    "filiacoes": (
        "titulo_eleitor string, nome_filiado string, sigla_partido string, data_filiacao date, "
        "data_desfiliacao date, situacao_registro string, motivo_cancelamento string, "
        "data_extracao date, codigo_ibge string"),
    "emprego": (
        "codigo_ibge string, ano smallint, mes smallint, fonte_dado string, admissoes int, "
        f"desligamentos int, estoque_empregos int, massa_salarial {_MONEY}, "
        "total_estabelecimentos int, familias_cadastro_unico int, "
        f"beneficiarios_bolsa_familia int, valor_bolsa_familia {_MONEY}, beneficiarios_bpc int, "
        f"valor_bpc {_MONEY}, data_carga timestamp_ntz"),
    "cargas": (
        "id bigint, codigo_fonte string, tabela_destino string, data_referencia date, "
        "arquivo_origem string, hash_arquivo string, registros_brutos int, "
        "registros_inseridos int, registros_atualizados int, registros_erros int, "
        "duracao_segundos int, status string, erro_mensagem string, executado_em timestamp_ntz"),
    "seguranca": (
        "codigo_ibge string, ano smallint, mes smallint, homicidios int, latrocinios int, roubos int, furtos int, "
        "trafico_drogas int, data_carga timestamp_ntz"),
    "saude": (
        "codigo_ibge string, ano smallint, nascidos_vivos int, obitos_infantis int, obitos_geral int, leitos_sus int, "
        "cobertura_esf decimal(5,2), cobertura_vacinal decimal(5,2), repasse_fns_total decimal(15,2), "
        "data_carga timestamp_ntz"),
    "ambiente": (
        "codigo_ibge string, ano smallint, desmatamento_km2 decimal(10,3), area_protegida_km2 decimal(10,3), "
        "focos_incendio int, bioma_predominante string, data_carga timestamp_ntz"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The raw tables of one landing folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)
