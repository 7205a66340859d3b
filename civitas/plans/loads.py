"""Load jobs of the warehouse.

Each load has two entry points:

* a query ``load_x(spark, tables_dir)`` returning the rows the load accepts,
  exactly as they are written to the warehouse table;
* a job ``run_load_x(spark, tables_dir, root, ...)`` that also quarantines
  the rejected rows with their reasons, merges into the published table,
  writes a new snapshot, publishes it and appends a load-audit row.

Rejection reasons are collected as an array per row, so a row breaking
several rules lists all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.ids import digits_only, is_municipality_code, is_state_code
from civitas.functions.text import fold_name, squeeze_spaces, upper_trim
from civitas.operators.latest import latest_rows
from civitas.operators.merge import assign_surrogate_ids
from civitas.operators.quality import constraint_reasons
from civitas.plans.current import (AMENDMENT_LINE_KEY, VOTE_KEY, current_amendment_lines,
                                   current_demography, current_finances, current_works)
from civitas.sources.raw import Tables
from civitas.warehouse.loader import LoadResult, run_load

# ------------------------------------------------------------ helpers


def _known(municipios: DataFrame) -> DataFrame:
    return municipios.select("codigo_ibge").distinct().withColumn("__known", F.lit(True))


def split_known_municipality(df: DataFrame, municipios: DataFrame, allow_null: bool = False
                             ) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose municipality code is known and the rest
    (with ``motivos``).  With ``allow_null``, a null code is accepted."""
    tagged = df.join(_known(municipios), "codigo_ibge", "left")
    unknown = F.col("__known").isNull()
    if allow_null:
        unknown = unknown & F.col("codigo_ibge").isNotNull()
    accepted = tagged.where(~unknown).drop("__known")
    rejected = tagged.where(unknown).drop("__known").withColumn(
        "motivos", F.array(F.lit("municipio_desconhecido")))
    return accepted, rejected


def _run_ts(run_ts: str | None) -> Column | None:
    return F.lit(run_ts).cast("timestamp_ntz") if run_ts else None


# ------------------------------------------------------------ municipalities

MUNICIPALITY_COLUMNS = [
    "codigo_ibge", "nome", "nome_normalizado", "codigo_uf", "codigo_mesorregiao",
    "nome_mesorregiao", "codigo_microrregiao", "nome_microrregiao", "codigo_regiao_imediata",
    "nome_regiao_imediata", "codigo_regiao_intermediaria", "nome_regiao_intermediaria", "capital",
    "area_km2", "geom", "centroide"]


def conform_municipalities(municipios: DataFrame) -> DataFrame:
    """Cleaned municipality rows tagged with rejection reasons."""
    code = F.col("codigo_ibge")
    cleaned = municipios.withColumn("nome", squeeze_spaces(F.col("nome"))).withColumn(
        "nome_normalizado", fold_name(F.col("nome")))
    reasons = constraint_reasons([
        ("codigo_invalido", ~is_municipality_code(code)),
        ("uf_divergente", is_municipality_code(code)
         & ~F.coalesce(F.substring(code, 1, 2).cast("int") == F.col("codigo_uf"), F.lit(False))),
        ("uf_desconhecida", ~is_state_code(F.col("codigo_uf"))),
        ("nome_longo", F.coalesce(F.length("nome") > 120, F.lit(False))),
    ])
    return cleaned.withColumn("motivos", reasons)


def load_municipalities(spark: SparkSession, tables_dir: str, run_ts: str | None = None
                        ) -> DataFrame:
    """Municipality dimension rows as a first load stamps them (created and
    updated at the run time ``run_ts``, default now)."""
    ts = _run_ts(run_ts) if run_ts else F.current_timestamp().cast("timestamp_ntz")
    c = conform_municipalities(Tables(spark, tables_dir).municipios)
    return (c.where(F.size("motivos") == 0).select(*MUNICIPALITY_COLUMNS)
            .withColumn("created_at", ts).withColumn("updated_at", ts))


def run_load_municipalities(spark: SparkSession, tables_dir: str, root: str,
                            run_ts: str | None = None) -> LoadResult:
    raw = Tables(spark, tables_dir).municipios
    c = conform_municipalities(raw)
    return run_load(spark, root=root, table="dim_municipio", source="G03", raw=raw,
                    accepted=c.where(F.size("motivos") == 0).select(*MUNICIPALITY_COLUMNS),
                    rejected=c.where(F.size("motivos") > 0), keys=["codigo_ibge"],
                    run_ts=_run_ts(run_ts), stamp=True)


# ------------------------------------------------------------------- parties

PARTY_COLUMNS = ["id_partido", "sigla", "nome", "numero", "data_criacao", "situacao",
                 "vigencia_inicio", "vigencia_fim"]


def first_party_versions(partidos: DataFrame) -> DataFrame:
    """Rows in ascending id order, dropping any whose id or (sigla,
    vigencia_inicio) pair appeared in an earlier row."""
    by_pair = latest_rows(partidos, ["sigla", "vigencia_inicio"], [F.col("id_partido").asc()])
    return latest_rows(by_pair, ["id_partido"], [F.col("sigla").asc(), F.col("vigencia_inicio").asc()])


def load_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party dimension rows: the first row per id and per (sigla, start)."""
    return first_party_versions(Tables(spark, tables_dir).partidos).select(*PARTY_COLUMNS)


def run_load_parties(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    """Insert new party versions; a version already held (same id, or same
    sigla and start) is left alone."""
    from civitas.warehouse.snapshots import read_published

    raw = Tables(spark, tables_dir).partidos
    batch = first_party_versions(raw).select(*PARTY_COLUMNS)
    existing = read_published(spark, root, "dim_partido")
    if existing is not None:
        batch = (batch.join(existing.select("id_partido"), "id_partido", "left_anti")
                 .join(existing.select("sigla", "vigencia_inicio"), ["sigla", "vigencia_inicio"],
                       "left_anti").select(*PARTY_COLUMNS))
    return run_load(spark, root=root, table="dim_partido", source="E01", raw=raw, accepted=batch,
                    rejected=None, keys=["id_partido"])


# --------------------------------------------------------------------- votes

VOTE_COLUMNS = ["sq_candidato", "ano_eleicao", "turno", "codigo_cargo", "codigo_ibge",
                "zona_eleitoral", "votos", "situacao", "data_carga"]


def conform_votes(votacao: DataFrame) -> tuple[DataFrame, DataFrame]:
    bad = F.col("votos").isNull() | (F.col("votos") < 0)
    rejected = votacao.where(bad).withColumn("motivos", F.array(F.lit("votos_invalidos")))
    accepted = latest_rows(votacao.where(~bad), VOTE_KEY, [F.col("data_carga").desc()])
    return accepted.select(*VOTE_COLUMNS), rejected


def load_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest restatement of every zone and total vote row; rows without a
    valid vote count are refused."""
    return conform_votes(Tables(spark, tables_dir).votacao)[0]


def run_load_votes(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    raw = Tables(spark, tables_dir).votacao
    accepted, rejected = conform_votes(raw)
    return run_load(spark, root=root, table="fato_votacao", source="E01", raw=raw,
                    accepted=accepted, rejected=rejected, keys=VOTE_KEY,
                    partition_by=["ano_eleicao"])


# ---------------------------------------------------------------- amendments

AMENDMENT_COLUMNS = [
    "numero_emenda", "localidade_gasto", "ano_loa", "tipo_emenda", "codigo_autor", "nome_autor",
    "codigo_ibge", "codigo_uf", "codigo_funcao", "codigo_subfuncao", "programa", "acao",
    "valor_empenhado", "valor_liquidado", "valor_pago", "valor_resto_pagar", "situacao",
    "beneficiario_cnpj", "beneficiario_nome", "data_carga"]


def conform_amendments(emendas: DataFrame, municipios: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = current_amendment_lines(emendas)
    accepted, rejected = split_known_municipality(lines, municipios, allow_null=True)
    cnpj = digits_only(F.col("beneficiario_cnpj"))
    accepted = (accepted.withColumn("beneficiario_cnpj", F.when(F.length(cnpj) == 14, cnpj))
                .withColumn("nome_autor", F.trim("nome_autor")))
    return accepted.select(*AMENDMENT_COLUMNS), rejected


def load_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current amendment lines with known (or no) municipality, cleaned."""
    t = Tables(spark, tables_dir)
    return conform_amendments(t.emendas, t.municipios)[0]


def run_load_amendments(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    """Replace the fact's rows of every budget year present in the input."""
    t = Tables(spark, tables_dir)
    accepted, rejected = conform_amendments(t.emendas, t.municipios)
    return run_load(spark, root=root, table="fato_emenda", source="P04", raw=t.emendas,
                    accepted=accepted, rejected=rejected, keys=AMENDMENT_LINE_KEY,
                    partition_by=["ano_loa"], replace_partitions="ano_loa")


# --------------------------------------------------------------- public works

def conform_works(obras: DataFrame, municipios: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_known_municipality(current_works(obras), municipios)


def load_public_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per public work of a known municipality."""
    t = Tables(spark, tables_dir)
    return conform_works(t.obras, t.municipios)[0].select(*t.obras.columns)


def run_load_public_works(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    t = Tables(spark, tables_dir)
    accepted, rejected = conform_works(t.obras, t.municipios)
    return run_load(spark, root=root, table="fato_obra_pac", source="I01", raw=t.obras,
                    accepted=accepted.select(*t.obras.columns), rejected=rejected,
                    keys=["id_obra_externo"])


# ----------------------------------------------------------------- demography

DEMOGRAPHY_COLUMNS = [
    "codigo_ibge", "ano_referencia", "fonte_dado", "populacao_total", "populacao_urbana",
    "populacao_rural", "populacao_masculina", "populacao_feminina", "pib_total", "pib_per_capita",
    "pib_agropecuaria", "pib_industria", "pib_servicos", "pib_administracao", "idhm",
    "idhm_educacao", "idhm_renda", "idhm_longevidade", "gini", "salario_medio_mensal",
    "renda_per_capita", "pct_pobreza", "pct_extrema_pobreza", "taxa_ocupacao", "empregos_formais",
    "taxa_mortalidade_infantil", "esperanca_vida", "taxa_analfabetismo", "data_carga"]


def load_demography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per municipality, year and source (null sources equal)."""
    t = Tables(spark, tables_dir)
    return split_known_municipality(current_demography(t.demografia), t.municipios)[0].select(
        *DEMOGRAPHY_COLUMNS)


def run_load_demography(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    t = Tables(spark, tables_dir)
    accepted, rejected = split_known_municipality(current_demography(t.demografia), t.municipios)
    return run_load(spark, root=root, table="fato_demografia", source="G02", raw=t.demografia,
                    accepted=accepted.select(*DEMOGRAPHY_COLUMNS), rejected=rejected,
                    keys=["codigo_ibge", "ano_referencia", "fonte_dado"])


# ------------------------------------------------------------------- finances

def conform_finances(financas: DataFrame, municipios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current finance rows split by the declared constraints; a rejected
    key is absent (older rows never replace it)."""
    from civitas.plans.quality import tag_finance_constraints

    tagged = tag_finance_constraints(current_finances(financas), municipios)
    cols = financas.columns
    return (tagged.where("aceito").select(*cols),
            tagged.where("not aceito").select(*cols, "motivos"))


def load_finances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current finance rows that satisfy the declared types and references."""
    t = Tables(spark, tables_dir)
    return conform_finances(t.financas, t.municipios)[0]


def run_load_finances(spark: SparkSession, tables_dir: str, root: str,
                      quarantine: bool = True) -> LoadResult:
    """By default rejects are quarantined and the audit row is Parcial; with
    ``quarantine=False`` any reject fails the load."""
    t = Tables(spark, tables_dir)
    accepted, rejected = conform_finances(t.financas, t.municipios)
    return run_load(spark, root=root, table="fato_financas", source="F01", raw=t.financas,
                    accepted=accepted, rejected=rejected, keys=["codigo_ibge", "ano"],
                    fail_on_reject=not quarantine)


# ---------------------------------------------------------------- management

def conform_management(gestao: DataFrame, municipios: DataFrame) -> tuple[DataFrame, DataFrame]:
    cleaned = (gestao.withColumn("nome_prefeito", squeeze_spaces(F.col("nome_prefeito")))
               .withColumn("vice_prefeito", squeeze_spaces(F.col("vice_prefeito")))
               .withColumn("partido_prefeito", upper_trim(F.col("partido_prefeito"))))
    accepted, rejected = split_known_municipality(cleaned, municipios)
    return accepted.select(*gestao.columns), rejected


def load_municipal_management(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Administration survey rows of known municipalities, names cleaned."""
    t = Tables(spark, tables_dir)
    return conform_management(t.gestao, t.municipios)[0]


def run_load_municipal_management(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    t = Tables(spark, tables_dir)
    accepted, rejected = conform_management(t.gestao, t.municipios)
    return run_load(spark, root=root, table="fato_gestao_municipal", source="G01", raw=t.gestao,
                    accepted=accepted, rejected=rejected, keys=["codigo_ibge", "ano"])


# ----------------------------------------------------------------- employment

def load_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment and welfare rows of known municipalities, unchanged."""
    t = Tables(spark, tables_dir)
    return split_known_municipality(t.emprego, t.municipios)[0].select(*t.emprego.columns)


def run_load_employment(spark: SparkSession, tables_dir: str, root: str) -> LoadResult:
    t = Tables(spark, tables_dir)
    accepted, rejected = split_known_municipality(t.emprego, t.municipios)
    return run_load(spark, root=root, table="fato_emprego", source="G02", raw=t.emprego,
                    accepted=accepted.select(*t.emprego.columns), rejected=rejected,
                    keys=["codigo_ibge", "ano", "mes", "fonte_dado"], partition_by=["ano"])


# ----------------------------------------------------------- load monitoring

def _status(value: str) -> Column:
    return F.lower(F.trim("status")) == value.lower()


def load_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures, partial loads, row counts and last success per source
    and target table of the load log."""
    c = Tables(spark, tables_dir).cargas
    return c.groupBy("codigo_fonte", "tabela_destino").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count_if(_status("Falha")).alias("falhas"),
        F.count_if(_status("Parcial")).alias("parciais"),
        F.sum("registros_brutos").cast("bigint").alias("registros_brutos"),
        F.sum("registros_erros").cast("bigint").alias("registros_erros"),
        F.max(F.when(_status("Sucesso"), F.col("executado_em"))).alias("ultimo_sucesso"))


def incremental_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files (path and content hash) that no run loaded successfully;
    a changed hash makes a file due again."""
    c = Tables(spark, tables_dir).cargas.where(
        F.col("arquivo_origem").isNotNull() & F.col("hash_arquivo").isNotNull())
    g = c.groupBy("arquivo_origem", "hash_arquivo").agg(
        F.count(F.lit(1)).alias("tentativas"), F.max("executado_em").alias("ultima_execucao"),
        F.count_if(_status("Sucesso")).alias("__ok"))
    return g.where(F.col("__ok") == 0).drop("__ok")


# -------------------------------------------------------------- surrogate ids

def surrogate_keys(spark: SparkSession, tables_dir: str, previous: DataFrame | None = None
                   ) -> DataFrame:
    """Stable 64-bit id of every candidacy (previous assignment kept)."""
    c = Tables(spark, tables_dir).candidaturas.select("sq_candidato")
    return assign_surrogate_ids(spark, c, "sq_candidato", previous)


# ---------------------------------------------------------- nested documents

FIN_STRUCT = "array<struct<ano:smallint,receita_total:decimal(15,2),despesa_total:decimal(15,2)>>"
ADM_STRUCT = "array<struct<ano:smallint,nome_prefeito:string,partido_prefeito:string>>"


def nest_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per municipality with its yearly finance and administration
    records as arrays ordered by year (empty, never null, when it has none).

    Children are reduced to one row per (municipality, year) before they are
    collected, so an array holds at most one element per year.
    """
    t = Tables(spark, tables_dir)
    fin = current_finances(t.financas.select("codigo_ibge", "ano", "receita_total", "despesa_total",
                                             "data_carga"))
    fin_arr = fin.groupBy("codigo_ibge").agg(F.array_sort(F.collect_list(
        F.struct("ano", "receita_total", "despesa_total"))).alias("financas"))
    adm_arr = t.gestao.groupBy("codigo_ibge").agg(F.array_sort(F.collect_list(
        F.struct("ano", "nome_prefeito", "partido_prefeito"))).alias("gestao"))
    m = t.municipios.select("codigo_ibge")
    return (m.join(fin_arr, "codigo_ibge", "left").join(adm_arr, "codigo_ibge", "left")
            .select("codigo_ibge",
                    F.coalesce("financas", F.array().cast(FIN_STRUCT)).alias("financas"),
                    F.coalesce("gestao", F.array().cast(ADM_STRUCT)).alias("gestao")))


# ------------------------------------------------------------ reference SQL

_CUR = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY data_carga DESC)
  AS rn FROM {t}) WHERE rn = 1"""

LOAD_PARTIES_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sigla, vigencia_inicio
             ORDER BY id_partido) AS k FROM partidos) WHERE k = 1)
SELECT id_partido, sigla, nome, numero, data_criacao, situacao, vigencia_inicio, vigencia_fim
FROM (SELECT *, row_number() OVER (PARTITION BY id_partido ORDER BY sigla, vigencia_inicio) AS k2
      FROM a) WHERE k2 = 1
"""

LOAD_VOTES_SQL = """
SELECT sq_candidato, ano_eleicao, turno, codigo_cargo, codigo_ibge, zona_eleitoral, votos, situacao,
       data_carga
FROM (SELECT *, row_number() OVER (PARTITION BY sq_candidato, turno, codigo_ibge, zona_eleitoral
        ORDER BY data_carga DESC) AS rn FROM votacao WHERE votos IS NOT NULL AND votos >= 0)
WHERE rn = 1
"""

LOAD_AMENDMENTS_SQL = f"""
WITH c AS ({_CUR.format(keys='numero_emenda, localidade_gasto', t='emendas')})
SELECT numero_emenda, localidade_gasto, ano_loa, tipo_emenda, codigo_autor, trim(nome_autor) AS nome_autor,
       codigo_ibge, codigo_uf, codigo_funcao, codigo_subfuncao, programa, acao, valor_empenhado,
       valor_liquidado, valor_pago, valor_resto_pagar, situacao,
       CASE WHEN length(regexp_replace(beneficiario_cnpj, '[^0-9]', '', 'g')) = 14
            THEN regexp_replace(beneficiario_cnpj, '[^0-9]', '', 'g') END AS beneficiario_cnpj,
       beneficiario_nome, data_carga
FROM c WHERE codigo_ibge IS NULL OR codigo_ibge IN (SELECT codigo_ibge FROM municipios
                                                     WHERE codigo_ibge IS NOT NULL)
"""

LOAD_PUBLIC_WORKS_SQL = f"""
SELECT * EXCLUDE (rn) FROM ({_CUR.format(keys='id_obra_externo', t='obras')})
WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios WHERE codigo_ibge IS NOT NULL)
"""

LOAD_DEMOGRAPHY_SQL = f"""
SELECT {', '.join(DEMOGRAPHY_COLUMNS)}
FROM ({_CUR.format(keys='codigo_ibge, ano_referencia, fonte_dado', t='demografia')})
WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios WHERE codigo_ibge IS NOT NULL)
"""

LOAD_FINANCES_SQL = f"""
SELECT * EXCLUDE (rn) FROM ({_CUR.format(keys='codigo_ibge, ano', t='financas')})
WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios WHERE codigo_ibge IS NOT NULL)
  AND ano IS NOT NULL AND (capag IS NULL OR length(capag) <= 1)
"""

_SQUEEZE = "trim(regexp_replace({0}, '\\s+', ' ', 'g'))"

LOAD_MUNICIPAL_MANAGEMENT_SQL = f"""
SELECT codigo_ibge, ano, {_SQUEEZE.format('nome_prefeito')} AS nome_prefeito,
       upper(trim(partido_prefeito)) AS partido_prefeito,
       {_SQUEEZE.format('vice_prefeito')} AS vice_prefeito, tem_plano_diretor, tem_conselho_saude,
       tem_conselho_educacao, tem_conselho_meio_ambiente, tem_guarda_municipal, total_servidores,
       servidores_estatutarios, servidores_comissionados, total_vereadores, data_carga
FROM gestao WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios WHERE codigo_ibge IS NOT NULL)
"""

LOAD_EMPLOYMENT_SQL = """
SELECT * FROM emprego WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios
                                            WHERE codigo_ibge IS NOT NULL)
"""

LOAD_MONITORING_SQL = """
SELECT codigo_fonte, tabela_destino, count(*) AS execucoes,
       count(*) FILTER (WHERE lower(trim(status)) = 'falha') AS falhas,
       count(*) FILTER (WHERE lower(trim(status)) = 'parcial') AS parciais,
       CAST(sum(registros_brutos) AS BIGINT) AS registros_brutos,
       CAST(sum(registros_erros) AS BIGINT) AS registros_erros,
       max(executado_em) FILTER (WHERE lower(trim(status)) = 'sucesso') AS ultimo_sucesso
FROM cargas GROUP BY codigo_fonte, tabela_destino
"""

INCREMENTAL_FILES_SQL = """
SELECT arquivo_origem, hash_arquivo, count(*) AS tentativas, max(executado_em) AS ultima_execucao
FROM cargas WHERE arquivo_origem IS NOT NULL AND hash_arquivo IS NOT NULL
GROUP BY arquivo_origem, hash_arquivo
HAVING count(*) FILTER (WHERE lower(trim(status)) = 'sucesso') = 0
"""

NEST_CHILDREN_SQL = f"""
WITH f AS ({_CUR.format(keys='codigo_ibge, ano', t='financas')}),
fa AS (SELECT codigo_ibge, list({{'ano': ano, 'receita_total': receita_total,
         'despesa_total': despesa_total}} ORDER BY ano, receita_total, despesa_total) AS financas
       FROM f GROUP BY codigo_ibge),
ga AS (SELECT codigo_ibge, list({{'ano': ano, 'nome_prefeito': nome_prefeito,
         'partido_prefeito': partido_prefeito}} ORDER BY ano, nome_prefeito, partido_prefeito) AS gestao
       FROM gestao GROUP BY codigo_ibge)
SELECT m.codigo_ibge, coalesce(fa.financas, []) AS financas, coalesce(ga.gestao, []) AS gestao
FROM municipios m LEFT JOIN fa ON fa.codigo_ibge = m.codigo_ibge
LEFT JOIN ga ON ga.codigo_ibge = m.codigo_ibge
"""


# ------------------------------------------------------ declared-type checks

def conform_types_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current finance rows checked against the declared finance-fact schema.

    Every column is cast to its declared type (a value that does not fit is
    a reason, never an error), then NOT NULL, the (municipality, year) key
    and the municipality reference are enforced.  One row per current
    finance row with its reasons and whether it is accepted.
    """
    from civitas.warehouse.conform import conform_types, enforce_constraints

    t = Tables(spark, tables_dir)
    batch = conform_types(current_finances(t.financas), "fato_financas")
    dims = {"dim_municipio": t.municipios.select("codigo_ibge")}
    checked = enforce_constraints(batch, "fato_financas", dims)
    return checked.select("codigo_ibge", "ano", "capag", "motivos",
                          (F.size("motivos") == 0).alias("aceito"))
