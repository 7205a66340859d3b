"""Derived indicators: employment, demography, public finance and works.

Every ratio is exact decimal arithmetic rounded half up, and is null rather
than an error when an operand is null, the divisor is zero or the result
does not fit its column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.numeric import ratio
from civitas.functions.text import fold_name
from civitas.plans.current import current_demography, current_finances, current_works
from civitas.plans.sql_helpers import sql_ratio
from civitas.sources.raw import Tables

FLOWS = ["admissoes", "desligamentos", "massa_salarial", "valor_bolsa_familia", "valor_bpc"]
STOCKS = ["estoque_empregos", "total_estabelecimentos", "familias_cadastro_unico",
          "beneficiarios_bolsa_familia", "beneficiarios_bpc"]
FLOW_TYPES = {"admissoes": "bigint", "desligamentos": "bigint", "massa_salarial": "decimal(25,2)",
              "valor_bolsa_familia": "decimal(25,2)", "valor_bpc": "decimal(25,2)"}


def annualize(df: DataFrame, keys: list[str], period: str, flows: list[str],
              stocks: list[str], flow_types: dict[str, str]) -> DataFrame:
    """Reduce mixed monthly and annual rows to one row per key.

    When the key has an annual row (null ``period``) every measure comes from
    it and ``meses`` is 0; otherwise flows are summed over the monthly rows
    and stocks come from the latest month.  One grouped aggregation does both,
    so the two are never added together.
    """
    annual = F.col(period).isNull()
    pick_annual = F.when(annual, F.lit(1))
    aggs = [F.count_if(annual).alias("__annual"), F.count_if(~annual).alias("__months")]
    for c in flows:
        aggs += [F.max_by(c, pick_annual).alias(f"__a_{c}"),
                 F.sum(F.when(~annual, F.col(c))).alias(f"__m_{c}")]
    for c in stocks:
        aggs += [F.max_by(c, pick_annual).alias(f"__a_{c}"),
                 F.max_by(c, F.col(period)).alias(f"__m_{c}")]
    g = df.groupBy(*keys).agg(*aggs)
    has_annual = F.col("__annual") > 0
    out = [*keys, F.when(has_annual, F.lit(0)).otherwise(F.col("__months")).cast("int").alias("meses")]
    for c in flows:
        out.append(F.when(has_annual, F.col(f"__a_{c}")).otherwise(F.col(f"__m_{c}"))
                   .cast(flow_types[c]).alias(c))
    for c in stocks:
        out.append(F.when(has_annual, F.col(f"__a_{c}")).otherwise(F.col(f"__m_{c}")).alias(c))
    return g.select(*out)


def annualize_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One employment row per municipality, year and source, never double
    counting monthly and annual rows."""
    e = Tables(spark, tables_dir).emprego
    a = annualize(e, ["codigo_ibge", "ano", "fonte_dado"], "mes", FLOWS, STOCKS, FLOW_TYPES)
    return a.select("codigo_ibge", "ano", "fonte_dado", "meses", "admissoes", "desligamentos",
                    "massa_salarial", "valor_bolsa_familia", "valor_bpc", *STOCKS)


def employment_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net job creation (CAGED) and mean wage (RAIS) per municipality and year."""
    a = annualize_employment(spark, tables_dir).where(F.col("fonte_dado").isin("CAGED", "RAIS"))
    caged, rais = F.col("fonte_dado") == "CAGED", F.col("fonte_dado") == "RAIS"
    g = a.groupBy("codigo_ibge", "ano").agg(
        F.max(F.when(caged, F.col("admissoes") - F.col("desligamentos"))).alias("saldo_emprego"),
        F.max(F.when(rais, F.col("massa_salarial"))).alias("__massa"),
        F.max(F.when(rais, F.col("estoque_empregos"))).alias("__estoque"))
    return g.select("codigo_ibge", "ano", F.col("saldo_emprego").cast("bigint"),
                    ratio(F.col("__massa"), F.col("__estoque"), "decimal(15,2)").alias("salario_medio"))


def demographic_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density, urban share and GDP per head of every current demography row
    (GDP is stored in thousands)."""
    t = Tables(spark, tables_dir)
    d = current_demography(t.demografia.select(
        "codigo_ibge", "ano_referencia", "fonte_dado", "populacao_total", "populacao_urbana",
        "pib_total", "data_carga"))
    area = t.municipios.select("codigo_ibge", "area_km2")
    j = d.join(area, "codigo_ibge", "left")
    return j.select(
        "codigo_ibge", "ano_referencia", "fonte_dado",
        ratio(F.col("populacao_total"), F.col("area_km2"), "decimal(10,2)").alias(
            "densidade_demografica"),
        ratio(F.col("populacao_urbana"), F.col("populacao_total"), "decimal(5,2)", 100).alias(
            "taxa_urbanizacao"),
        ratio(F.col("pib_total"), F.col("populacao_total"), "decimal(12,2)", 1000).alias(
            "pib_per_capita"))


def fiscal_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of every municipality's current yearly accounts."""
    return indicators_of_accounts(current_finances(Tables(spark, tables_dir).financas))


def indicators_of_accounts(f: DataFrame) -> DataFrame:
    """Per-head revenue and spending, spending shares and the flag for
    personnel spending above 54% (of current revenue, the available base)."""
    pct_pessoal = ratio(F.col("despesa_pessoal"), F.col("receita_corrente"), "decimal(7,2)", 100)
    return f.select(
        "codigo_ibge", "ano",
        ratio(F.col("receita_total"), F.col("populacao_ref"), "decimal(15,2)").alias(
            "receita_per_capita"),
        ratio(F.col("despesa_total"), F.col("populacao_ref"), "decimal(15,2)").alias(
            "despesa_per_capita"),
        pct_pessoal.alias("pct_pessoal"),
        ratio(F.col("despesa_saude"), F.col("despesa_total"), "decimal(7,2)", 100).alias("pct_saude"),
        ratio(F.col("despesa_educacao"), F.col("despesa_total"), "decimal(7,2)", 100).alias(
            "pct_educacao"),
        (pct_pessoal > 54).alias("acima_limite_pessoal"))


def works_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial progress of each current public work beside its reported
    physical progress."""
    w = current_works(Tables(spark, tables_dir).obras)
    return w.select(
        "id_obra_externo", "codigo_ibge", "valor_total", "valor_executado",
        ratio(F.col("valor_executado"), F.col("valor_total"), "decimal(5,2)", 100).alias(
            "pct_execucao_financeira"),
        "pct_execucao_fisica", "status")


def stalled_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works that are stalled, or past their planned end and not finished,
    with days of delay at the snapshot date."""
    w = current_works(Tables(spark, tables_dir).obras)
    status = fold_name(F.trim("status"))
    snapshot = F.to_date("data_carga")
    late = F.col("data_previsao_fim") < snapshot
    listed = (status == "paralisada") | (late & ~status.isin("concluida", "cancelada"))
    delay = F.datediff(snapshot, F.col("data_previsao_fim"))
    dias = F.when(delay > 0, delay).otherwise(F.lit(0)).cast("int")
    return w.where(F.coalesce(listed, F.lit(False))).select(
        "id_obra_externo", "codigo_ibge", "status", "data_previsao_fim",
        dias.alias("dias_atraso"), "valor_total")


def incidence_rates(events: DataFrame, population: DataFrame, areas: DataFrame) -> DataFrame:
    """Homicides per 100,000 inhabitants, infant deaths per 1,000 live births
    and the protected share of the area, per municipality and year.

    ``events`` holds ``codigo_ibge``, ``ano`` and the counts ``homicidios``,
    ``obitos_infantis``, ``nascidos_vivos`` and ``area_protegida_km2``;
    ``population`` holds ``codigo_ibge``, ``ano``, ``populacao_total``;
    ``areas`` holds ``codigo_ibge``, ``area_km2``.  Bases are joined on the
    keys; a missing or zero base gives a null rate.
    """
    j = (events.join(population, ["codigo_ibge", "ano"], "left")
         .join(areas.select("codigo_ibge", "area_km2"), "codigo_ibge", "left"))
    return j.select(
        "codigo_ibge", "ano",
        ratio(F.col("homicidios"), F.col("populacao_total"), "decimal(8,2)", 100_000).alias(
            "taxa_homicidios_100k"),
        ratio(F.col("obitos_infantis"), F.col("nascidos_vivos"), "decimal(8,2)", 1000).alias(
            "mortalidade_infantil"),
        ratio(F.col("area_protegida_km2"), F.col("area_km2"), "decimal(5,2)", 100).alias(
            "pct_area_protegida"))


# ------------------------------------------------------------ reference SQL

def _annual_sql() -> str:
    parts = []
    for c in FLOWS:
        typ = FLOW_TYPES[c].upper()
        parts.append(f"CAST(CASE WHEN count(*) FILTER (WHERE mes IS NULL) > 0 THEN "
                     f"max({c}) FILTER (WHERE mes IS NULL) ELSE sum({c}) FILTER (WHERE mes IS NOT NULL) "
                     f"END AS {typ}) AS {c}")
    for c in STOCKS:
        parts.append(f"CASE WHEN count(*) FILTER (WHERE mes IS NULL) > 0 THEN "
                     f"max({c}) FILTER (WHERE mes IS NULL) ELSE arg_max_null({c}, mes) FILTER "
                     f"(WHERE mes IS NOT NULL) END AS {c}")
    return (f"SELECT codigo_ibge, ano, fonte_dado, CAST(CASE WHEN count(*) FILTER (WHERE mes IS NULL) > 0 "
            f"THEN 0 ELSE count(*) FILTER (WHERE mes IS NOT NULL) END AS INTEGER) AS meses, "
            f"{', '.join(parts)} FROM emprego GROUP BY codigo_ibge, ano, fonte_dado")


ANNUALIZE_EMPLOYMENT_SQL = _annual_sql()

EMPLOYMENT_INDICATORS_SQL = f"""
WITH a AS ({ANNUALIZE_EMPLOYMENT_SQL}),
g AS (SELECT codigo_ibge, ano,
             max(admissoes - desligamentos) FILTER (WHERE fonte_dado = 'CAGED') AS saldo_emprego,
             max(massa_salarial) FILTER (WHERE fonte_dado = 'RAIS') AS massa,
             max(estoque_empregos) FILTER (WHERE fonte_dado = 'RAIS') AS estoque
      FROM a WHERE fonte_dado IN ('CAGED', 'RAIS') GROUP BY codigo_ibge, ano)
SELECT codigo_ibge, ano, CAST(saldo_emprego AS BIGINT) AS saldo_emprego,
       {sql_ratio('massa', 'estoque', 'decimal(15,2)')} AS salario_medio
FROM g
"""

_CUR_DEMO = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge, ano_referencia,
  fonte_dado ORDER BY data_carga DESC) AS rn FROM demografia) WHERE rn = 1"""

DEMOGRAPHIC_INDICATORS_SQL = f"""
SELECT d.codigo_ibge, d.ano_referencia, d.fonte_dado,
       {sql_ratio('d.populacao_total', 'm.area_km2', 'decimal(10,2)')} AS densidade_demografica,
       {sql_ratio('d.populacao_urbana', 'd.populacao_total', 'decimal(5,2)', 100)} AS taxa_urbanizacao,
       {sql_ratio('d.pib_total', 'd.populacao_total', 'decimal(12,2)', 1000)} AS pib_per_capita
FROM ({_CUR_DEMO}) d LEFT JOIN municipios m ON m.codigo_ibge = d.codigo_ibge
"""

_CUR_FIN = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge, ano
  ORDER BY data_carga DESC) AS rn FROM financas) WHERE rn = 1"""

FISCAL_INDICATORS_SQL = f"""
SELECT codigo_ibge, ano,
       {sql_ratio('receita_total', 'populacao_ref', 'decimal(15,2)')} AS receita_per_capita,
       {sql_ratio('despesa_total', 'populacao_ref', 'decimal(15,2)')} AS despesa_per_capita,
       {sql_ratio('despesa_pessoal', 'receita_corrente', 'decimal(7,2)', 100)} AS pct_pessoal,
       {sql_ratio('despesa_saude', 'despesa_total', 'decimal(7,2)', 100)} AS pct_saude,
       {sql_ratio('despesa_educacao', 'despesa_total', 'decimal(7,2)', 100)} AS pct_educacao,
       {sql_ratio('despesa_pessoal', 'receita_corrente', 'decimal(7,2)', 100)} > 54 AS acima_limite_pessoal
FROM ({_CUR_FIN})
"""

_CUR_WORKS = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_obra_externo
  ORDER BY data_carga DESC) AS rn FROM obras) WHERE rn = 1"""

WORKS_EXECUTION_SQL = f"""
SELECT id_obra_externo, codigo_ibge, valor_total, valor_executado,
       {sql_ratio('valor_executado', 'valor_total', 'decimal(5,2)', 100)} AS pct_execucao_financeira,
       pct_execucao_fisica, status
FROM ({_CUR_WORKS})
"""

STALLED_WORKS_SQL = f"""
WITH w AS (SELECT *, strip_accents(lower(trim(status))) AS s, CAST(data_carga AS DATE) AS d
           FROM ({_CUR_WORKS}))
SELECT id_obra_externo, codigo_ibge, status, data_previsao_fim,
       CAST(CASE WHEN date_diff('day', data_previsao_fim, d) > 0 THEN date_diff('day', data_previsao_fim, d)
            ELSE 0 END AS INTEGER) AS dias_atraso, valor_total
FROM w WHERE s = 'paralisada' OR (data_previsao_fim < d AND s NOT IN ('concluida', 'cancelada'))
"""
