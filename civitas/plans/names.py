"""Name work: folding, trigram similarity, typo-tolerant search and bulk
matching of amendment destinations to municipalities, and validation of the
municipality codes used by the facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.ids import is_municipality_code, is_state_code, state_of_code
from civitas.functions.text import fold_clean, fold_name, trigram_similarity, trigrams, jaccard
from civitas.operators.fuzzy import trigram_join
from civitas.plans.current import AMENDMENT_LINE_KEY, current_amendment_lines
from civitas.plans.marts import CURRENT_LINES_SQL
from civitas.sources.raw import Tables
from civitas.sources.seeds import STATE_ABBREVIATIONS, STATE_CODES

FACT_TABLES = ["votacao", "emendas", "obras", "demografia", "financas", "gestao", "emprego",
               "filiacoes"]


def normalize_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality names folded to lower case without accents."""
    m = Tables(spark, tables_dir).municipios
    return m.select("codigo_ibge", "nome", fold_name(F.col("nome")).alias("nome_normalizado"))


def destination_name(localidade: F.Column) -> F.Column:
    """Destination text up to its last ' - ' (the state suffix), or all of it."""
    return F.when(localidade.contains(" - "),
                  F.regexp_extract(localidade, r"(?s)^(.*) - ", 1)).otherwise(localidade)


def trigram_similarity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each current amendment line's destination name matches the
    name of the municipality its code points to."""
    t = Tables(spark, tables_dir)
    lines = current_amendment_lines(t.emendas.select(
        *AMENDMENT_LINE_KEY, "data_carga", "codigo_ibge"))
    m = t.municipios.select("codigo_ibge", F.col("nome").alias("nome_municipio"))
    j = lines.join(m, "codigo_ibge", "inner").withColumn(
        "nome_origem", destination_name(F.col("localidade_gasto")))
    return j.select(*AMENDMENT_LINE_KEY, "codigo_ibge", "nome_origem", "nome_municipio",
                    trigram_similarity(F.col("nome_origem"), F.col("nome_municipio")).alias(
                        "similaridade"))


def search_names(df: DataFrame, text_col: str, query: str, threshold: float, k: int,
                 id_col: str) -> DataFrame:
    """Top ``k`` rows whose folded ``text_col`` is most similar to ``query``.

    A full scan scoring each row against one literal trigram set; the top-k
    is taken per task first and merged, never sorting the whole table.
    """
    q = F.lit(fold_name(F.lit(query)))
    scored = df.withColumn("similaridade", jaccard(trigrams(fold_name(F.col(text_col))), trigrams(q)))
    best = (scored.where(F.col("similaridade") >= threshold)
            .orderBy(F.col("similaridade").desc(), F.col(id_col).asc()).limit(k))
    return best


def fuzzy_name_search(spark: SparkSession, tables_dir: str, query: str = "Sao Benedito do Sul",
                      threshold: float = 0.3, k: int = 10) -> DataFrame:
    """Typo-tolerant search of municipality names for one query text."""
    m = Tables(spark, tables_dir).municipios.select("codigo_ibge", "nome")
    best = search_names(m, "nome", query, threshold, k, "codigo_ibge")
    # Numbering k rows (k is a small parameter) after the global top-k.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("similaridade").desc(), F.col("codigo_ibge").asc())
    return best.select(F.row_number().over(w).cast("int").alias("posicao"), "codigo_ibge", "nome",
                       "similaridade")


def amendment_destinations(emendas: DataFrame) -> DataFrame:
    """Distinct (folded name, state) of destinations written 'NAME - UF'."""
    loc = F.col("localidade_gasto")
    uf = F.regexp_extract(loc, r"(?s)^.* - (.*)$", 1)
    name = F.regexp_extract(loc, r"(?s)^(.*) - ", 1)
    return (emendas.select(loc).where(loc.contains(" - "))
            .select(fold_clean(name).alias("nome_origem"), uf.alias("sigla_uf"))
            .where(F.col("sigla_uf").isin(STATE_ABBREVIATIONS)).distinct())


def fuzzy_name_join(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Amendment destination names matched to same-state municipalities by
    trigram similarity (exact, via prefix filtering)."""
    t = Tables(spark, tables_dir)
    left = amendment_destinations(t.emendas).withColumn(
        "__lid", F.concat_ws("\u0001", "sigla_uf", "nome_origem"))
    right = t.municipios.select("codigo_ibge", F.col("nome").alias("nome_municipio"), "sigla_uf",
                                fold_clean(F.col("nome")).alias("__nome"))
    pairs = trigram_join(left, right, "__lid", "codigo_ibge", "nome_origem", "__nome",
                         ["sigla_uf"], threshold, left_extra=["nome_origem"],
                         right_extra=["nome_municipio"])
    return pairs.select("nome_origem", "sigla_uf", "codigo_ibge", "nome_municipio", "similaridade")


def municipality_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every distinct municipality code used by the facts."""
    t = Tables(spark, tables_dir)
    codes = reduce(DataFrame.unionByName,
                   [t[n].select("codigo_ibge").where(F.col("codigo_ibge").isNotNull())
                    for n in FACT_TABLES]).distinct()
    known = t.municipios.select("codigo_ibge").distinct().withColumn("conhecido", F.lit(True))
    uf = state_of_code(F.col("codigo_ibge"))
    return codes.join(known, "codigo_ibge", "left").select(
        "codigo_ibge", is_municipality_code(F.col("codigo_ibge")).alias("valido"),
        uf.alias("codigo_uf"), is_state_code(uf).alias("uf_valida"),
        F.coalesce(F.col("conhecido"), F.lit(False)).alias("conhecido"))


# ------------------------------------------------------------ reference SQL

def _tri_sql(text: str) -> str:
    words = f"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}]+')"
    return (f"list_distinct(flatten(list_transform({words}, lambda w: list_transform("
            f"range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3)))))")


def _sim_sql(a: str, b: str) -> str:
    ta, tb = _tri_sql(a), _tri_sql(b)
    union = f"len(list_distinct(list_concat({ta}, {tb})))"
    return (f"(CASE WHEN {union} = 0 THEN 0.0 ELSE "
            f"len(list_intersect({ta}, {tb})) / {union} END)")


NORMALIZE_NAME_SQL = "SELECT codigo_ibge, nome, strip_accents(lower(nome)) AS nome_normalizado FROM municipios"

TRIGRAM_SIMILARITY_SQL = f"""
WITH l AS ({CURRENT_LINES_SQL}),
j AS (SELECT l.numero_emenda, l.localidade_gasto, l.codigo_ibge,
             CASE WHEN contains(l.localidade_gasto, ' - ')
                  THEN regexp_extract(l.localidade_gasto, '(?s)^(.*) - ', 1) ELSE l.localidade_gasto END
               AS nome_origem, m.nome AS nome_municipio
      FROM l JOIN municipios m ON l.codigo_ibge = m.codigo_ibge)
SELECT *, {_sim_sql('nome_origem', 'nome_municipio')} AS similaridade FROM j
"""

FUZZY_NAME_SEARCH_SQL = f"""
WITH s AS (SELECT codigo_ibge, nome,
             {_sim_sql('strip_accents(lower(nome))', "strip_accents(lower('Sao Benedito do Sul'))")}
               AS similaridade FROM municipios)
SELECT CAST(row_number() OVER (ORDER BY similaridade DESC, codigo_ibge) AS INTEGER) AS posicao,
       codigo_ibge, nome, similaridade
FROM s WHERE similaridade >= 0.3 ORDER BY similaridade DESC, codigo_ibge LIMIT 10
"""

_FOLD_CLEAN = "strip_accents(lower(trim(regexp_replace({0}, '\\s+', ' ', 'g'))))"
_UFS = ", ".join(f"'{u}'" for u in STATE_ABBREVIATIONS)

FUZZY_NAME_JOIN_SQL = f"""
WITH l AS (SELECT DISTINCT {_FOLD_CLEAN.format("regexp_extract(localidade_gasto, '(?s)^(.*) - ', 1)")}
             AS nome_origem, regexp_extract(localidade_gasto, '(?s)^.* - (.*)$', 1) AS sigla_uf
           FROM emendas WHERE contains(localidade_gasto, ' - ')),
r AS (SELECT codigo_ibge, nome, sigla_uf, {_FOLD_CLEAN.format('nome')} AS f FROM municipios),
p AS (SELECT l.nome_origem, l.sigla_uf, r.codigo_ibge, r.nome AS nome_municipio,
             {_sim_sql('l.nome_origem', 'r.f')} AS similaridade
      FROM l JOIN r ON l.sigla_uf = r.sigla_uf WHERE l.sigla_uf IN ({_UFS}))
SELECT * FROM p WHERE similaridade >= 0.5
"""

MUNICIPALITY_CODE_SQL = f"""
WITH c AS (SELECT DISTINCT codigo_ibge FROM (
  {' UNION ALL '.join(f'SELECT codigo_ibge FROM {n}' for n in FACT_TABLES)}) WHERE codigo_ibge IS NOT NULL),
v AS (SELECT codigo_ibge, regexp_full_match(codigo_ibge, '[0-9]{{7}}') AS valido FROM c)
SELECT codigo_ibge, valido,
       CASE WHEN valido THEN CAST(substring(codigo_ibge, 1, 2) AS SMALLINT) END AS codigo_uf,
       coalesce(valido AND CAST(substring(codigo_ibge, 1, 2) AS SMALLINT) IN
         ({', '.join(str(c) for c in STATE_CODES)}), false) AS uf_valida,
       codigo_ibge IN (SELECT codigo_ibge FROM municipios WHERE codigo_ibge IS NOT NULL) AS conhecido
FROM v
"""
