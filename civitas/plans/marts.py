"""The two published marts and their building blocks.

* ``municipality_profile``: one row per municipality with its territory and
  the latest demography, finance and administration rows.
* ``amendments_by_municipality``: per municipality and budget year, the
  number of amendment lines, committed and paid totals, individual authors
  and amendment types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.ids import region_of_state
from civitas.plans.current import (current_amendment_lines, latest_demography, latest_finances,
                                   latest_management)
from civitas.plans.seeds_sql import REGIONS_CTE, STATES_CTE
from civitas.sources.raw import Tables
from civitas.sources.seeds import regions_df, states_df

# ---------------------------------------------------------------- territory


def attach_territory(spark: SparkSession, municipios: DataFrame) -> DataFrame:
    """Inner join to the seeded states and regions (broadcast: 27 and 5 rows).

    Municipalities whose state code is not one of the 27 states drop out.
    Adds ``uf``, ``estado``, ``codigo_regiao`` and ``regiao``.
    """
    states = F.broadcast(states_df(spark))
    regions = F.broadcast(regions_df(spark))
    return (municipios.join(states, "codigo_uf", "inner")
            .join(regions, "codigo_regiao", "inner"))


def territory_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and region of every municipality of a seeded state."""
    m = Tables(spark, tables_dir).municipios
    return attach_territory(spark, m).select(
        "codigo_ibge", "nome", "codigo_uf", "uf", "estado",
        region_of_state(F.col("codigo_uf")).alias("codigo_regiao"), "regiao")


TERRITORY_JOIN_SQL = f"""
WITH {STATES_CTE}, {REGIONS_CTE}
SELECT m.codigo_ibge, m.nome, m.codigo_uf, s.uf, s.estado,
       CAST(s.codigo_regiao AS SMALLINT) AS codigo_regiao, r.regiao
FROM municipios m
JOIN seed_uf s ON m.codigo_uf = s.codigo_uf
JOIN seed_regiao r ON s.codigo_regiao = r.codigo_regiao
"""

# ----------------------------------------------------------- latest per key


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest whole demography row per municipality."""
    d = latest_demography(Tables(spark, tables_dir).demografia)
    return d.select("codigo_ibge", "ano_referencia", "fonte_dado", "populacao_total",
                    "pib_per_capita", "idhm", "gini", "data_carga")


LATEST_DEMOGRAPHY_SQL = """
SELECT codigo_ibge, ano_referencia, fonte_dado, populacao_total, pib_per_capita, idhm, gini,
       data_carga
FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge
        ORDER BY ano_referencia DESC, data_carga DESC, fonte_dado ASC NULLS LAST) AS rn
      FROM demografia)
WHERE rn = 1
"""

# ----------------------------------------------------- municipality profile

PROFILE_COLUMNS = [
    "codigo_ibge", "nome", "uf", "estado", "regiao", "area_km2", "capital", "populacao_total",
    "pib_per_capita", "idhm", "gini", "ano_dado_demografico", "receita_total", "despesa_total",
    "capag", "ano_dado_financeiro", "nome_prefeito", "partido_prefeito", "total_vereadores"]


def build_municipality_profile(spark: SparkSession, municipios: DataFrame, demografia: DataFrame,
                               financas: DataFrame, gestao: DataFrame) -> DataFrame:
    """One profile row per municipality of a seeded state.

    Each fact contributes its own latest whole row (years may differ between
    facts); a municipality without rows in a fact gets nulls.  Every fact is
    reduced to one row per municipality before the join, and all three joins
    share the municipality-code partitioning.
    """
    territory = attach_territory(spark, municipios.select(
        "codigo_ibge", "nome", "codigo_uf", "area_km2", "capital"))
    demo = latest_demography(demografia).select(
        "codigo_ibge", "populacao_total", "pib_per_capita", "idhm", "gini",
        F.col("ano_referencia").alias("ano_dado_demografico"))
    fin = latest_finances(financas).select(
        "codigo_ibge", "receita_total", "despesa_total", "capag",
        F.col("ano").alias("ano_dado_financeiro"))
    adm = latest_management(gestao).select(
        "codigo_ibge", "nome_prefeito", "partido_prefeito", "total_vereadores")
    return (territory.join(demo, "codigo_ibge", "left")
            .join(fin, "codigo_ibge", "left")
            .join(adm, "codigo_ibge", "left")
            .select(*PROFILE_COLUMNS))


def municipality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship mart: territory plus latest demography, finance and administration."""
    t = Tables(spark, tables_dir)
    return build_municipality_profile(spark, t.municipios, t.demografia, t.financas, t.gestao)


MUNICIPALITY_PROFILE_SQL = f"""
WITH {STATES_CTE}, {REGIONS_CTE},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge
        ORDER BY ano_referencia DESC, data_carga DESC, fonte_dado ASC NULLS LAST) AS rn
      FROM demografia) WHERE rn = 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge
        ORDER BY ano DESC, data_carga DESC) AS rn FROM financas) WHERE rn = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge
        ORDER BY ano DESC, data_carga DESC) AS rn FROM gestao) WHERE rn = 1)
SELECT m.codigo_ibge, m.nome, s.uf, s.estado, r.regiao, m.area_km2, m.capital,
       d.populacao_total, d.pib_per_capita, d.idhm, d.gini, d.ano_referencia AS ano_dado_demografico,
       f.receita_total, f.despesa_total, f.capag, f.ano AS ano_dado_financeiro,
       g.nome_prefeito, g.partido_prefeito, g.total_vereadores
FROM municipios m
JOIN seed_uf s ON m.codigo_uf = s.codigo_uf
JOIN seed_regiao r ON s.codigo_regiao = r.codigo_regiao
LEFT JOIN d ON d.codigo_ibge = m.codigo_ibge
LEFT JOIN f ON f.codigo_ibge = m.codigo_ibge
LEFT JOIN g ON g.codigo_ibge = m.codigo_ibge
"""

# ----------------------------------------------- amendments by municipality

# Amendment types whose author is an individual member of parliament
# (compared trimmed and lower-cased).
INDIVIDUAL_AMENDMENT_TYPES = ["individual", "transferência especial", "pix"]


def summarize_amendments(lines: DataFrame, municipios: DataFrame) -> DataFrame:
    """Summary per (municipality, budget year) of current amendment lines.

    Lines without a municipality, or with a code unknown to the municipality
    dimension, drop out.  Sums are exact decimals and stay null when every
    value is null; cancelled lines are counted.
    """
    known = municipios.select("codigo_ibge")
    individual = F.lower(F.trim(F.col("tipo_emenda"))).isin(INDIVIDUAL_AMENDMENT_TYPES)
    return (lines.where(F.col("codigo_ibge").isNotNull())
            .join(known, "codigo_ibge", "left_semi")
            .groupBy("codigo_ibge", "ano_loa")
            .agg(F.count(F.lit(1)).alias("total_emendas"),
                 F.sum("valor_empenhado").alias("total_empenhado"),
                 F.sum("valor_pago").alias("total_pago"),
                 F.count_distinct(F.when(individual, F.col("codigo_autor")))
                 .alias("total_parlamentares"),
                 F.count_distinct("tipo_emenda").alias("tipos_emenda")))


def build_amendments_by_municipality(emendas: DataFrame, municipios: DataFrame) -> DataFrame:
    lines = current_amendment_lines(emendas.select(
        "numero_emenda", "localidade_gasto", "data_carga", "codigo_ibge", "ano_loa",
        "tipo_emenda", "codigo_autor", "valor_empenhado", "valor_pago"))
    return summarize_amendments(lines, municipios)


def amendments_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amendment summary per municipality and budget year."""
    t = Tables(spark, tables_dir)
    return build_amendments_by_municipality(t.emendas, t.municipios)


CURRENT_LINES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto
                 ORDER BY data_carga DESC) AS rn FROM emendas) WHERE rn = 1
"""

AMENDMENTS_BY_MUNICIPALITY_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT codigo_ibge, ano_loa, count(*) AS total_emendas,
       sum(valor_empenhado) AS total_empenhado, sum(valor_pago) AS total_pago,
       count(DISTINCT CASE WHEN lower(trim(tipo_emenda)) IN
             ('individual', 'transferência especial', 'pix') THEN codigo_autor END)
         AS total_parlamentares,
       count(DISTINCT tipo_emenda) AS tipos_emenda
FROM cur
WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios)
GROUP BY codigo_ibge, ano_loa
"""

# ----------------------------------------------------------- refresh marts


def default_marts_root(spark: SparkSession, tables_dir: str) -> str:
    """Marts of one landing folder live under the shared checkpoint folder."""
    import hashlib

    from civitas.session import checkpoint_dir

    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/civitas/marts/{digest}"


def refresh_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute both marts into a new snapshot and publish them together.

    Readers keep the previous snapshot until both marts are written; a
    failure in either publishes neither.  Returns the published row count of
    each mart, read back from the written snapshot.
    """
    from civitas.warehouse.snapshots import new_run_id, publish, write_snapshot

    root = root or default_marts_root(spark, tables_dir)
    run_id = new_run_id()
    paths = {
        "municipality_profile": write_snapshot(
            municipality_profile(spark, tables_dir), root, "municipality_profile", run_id),
        "amendments_by_municipality": write_snapshot(
            amendments_by_municipality(spark, tables_dir), root, "amendments_by_municipality",
            run_id, partition_by=["ano_loa"]),
    }
    publish(spark, root, paths, run_id)
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("linhas"))
              .select(F.lit(name).alias("mart"), "linhas") for name, p in paths.items()]
    return counts[0].unionByName(counts[1])


REFRESH_MARTS_SQL = f"""
SELECT 'municipality_profile' AS mart, count(*) AS linhas FROM ({MUNICIPALITY_PROFILE_SQL})
UNION ALL
SELECT 'amendments_by_municipality', count(*) FROM ({AMENDMENTS_BY_MUNICIPALITY_SQL})
"""
