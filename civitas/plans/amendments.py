"""Budget-amendment queries over the current amendment lines.

An amendment line is keyed by (numero_emenda, localidade_gasto); daily
extracts restate it, and only its latest extract counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.ids import digits_only, region_of_state
from civitas.functions.numeric import ratio
from civitas.operators.latest import latest_rows, top_n_rows
from civitas.operators.merge import merge_by_key
from civitas.operators.ranking import dense_group_rank
from civitas.plans.current import (AMENDMENT_LINE_KEY, current_amendment_lines, current_demography,
                                   current_works)
from civitas.plans.marts import (AMENDMENTS_BY_MUNICIPALITY_SQL, CURRENT_LINES_SQL,
                                 build_amendments_by_municipality)
from civitas.plans.sql_helpers import sql_ratio
from civitas.session import checkpoint_dir
from civitas.sources.raw import Tables


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_amendments_by_municipality(t.emendas, t.municipios)


# ------------------------------------------------------------------ slices

def slice_lines(lines: DataFrame, codigo_uf: int, first_year: int, last_year: int,
                excluded_status: str = "Cancelada") -> DataFrame:
    """Lines of one state and a range of budget years, without one status.

    Null state or status never qualifies.  On a fact stored partitioned by
    budget year these predicates prune partitions and reach the Parquet scan.
    """
    return lines.where((F.col("codigo_uf") == codigo_uf)
                       & F.col("ano_loa").between(first_year, last_year)
                       & (F.col("situacao") != excluded_status))


def fact_slice(spark: SparkSession, tables_dir: str, codigo_uf: int = 35, first_year: int = 2019,
               last_year: int = 2022) -> DataFrame:
    """Current, non-cancelled lines of state 35 for budget years 2019 to 2022."""
    lines = current_amendment_lines(Tables(spark, tables_dir).emendas)
    return slice_lines(lines, codigo_uf, first_year, last_year).select(
        "numero_emenda", "localidade_gasto", "ano_loa", "codigo_ibge", "tipo_emenda",
        "valor_empenhado", "valor_pago", "situacao")


# ---------------------------------------------------------- ranked summaries

def amendment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every municipality within its budget year by total paid.

    Ties share a rank and leave gaps; null totals rank after all others.  The
    rank is exact but computed without gathering a whole year in one task
    (see :mod:`civitas.operators.ranking`).
    """
    # The summary is read by several steps of the rank; it is small (one row
    # per municipality and year), so it is checkpointed once.
    checkpoint_dir(spark)
    s = _summary(spark, tables_dir).select("ano_loa", "codigo_ibge", "total_pago").checkpoint()
    return dense_group_rank(s, "ano_loa", "total_pago", "posicao").select(
        "ano_loa", "codigo_ibge", "total_pago", "posicao")


def cumulative_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of paid value per municipality across budget years."""
    s = _summary(spark, tables_dir)
    w = (Window.partitionBy("codigo_ibge").orderBy("ano_loa")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select("codigo_ibge", "ano_loa", "total_pago",
                    F.sum("total_pago").over(w).cast("decimal(25,2)").alias("total_pago_acumulado"))


def territory_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid totals at municipality, state, region and national level.

    Lines are first aggregated per municipality; the rollup then expands only
    that small summary, not the raw lines.
    """
    t = Tables(spark, tables_dir)
    lines = current_amendment_lines(t.emendas.select(
        *AMENDMENT_LINE_KEY, "data_carga", "codigo_ibge", "valor_pago"))
    munis = t.municipios.select("codigo_ibge", "codigo_uf")
    per_muni = (lines.join(munis, "codigo_ibge", "inner")
                .withColumn("codigo_regiao", region_of_state(F.col("codigo_uf")))
                .groupBy("codigo_regiao", "codigo_uf", "codigo_ibge")
                .agg(F.sum("valor_pago").alias("pago"), F.count(F.lit(1)).alias("n")))
    rolled = per_muni.rollup("codigo_regiao", "codigo_uf", "codigo_ibge").agg(
        F.sum("pago").cast("decimal(25,2)").alias("total_pago"),
        F.sum("n").cast("bigint").alias("linhas"),
        F.grouping_id().alias("__g"))
    nivel = (F.when(F.col("__g") == 0, "municipio").when(F.col("__g") == 1, "uf")
             .when(F.col("__g") == 3, "regiao").otherwise("brasil"))
    return rolled.select(nivel.alias("nivel"), "codigo_regiao", "codigo_uf", "codigo_ibge",
                         "total_pago", "linhas")


def top_beneficiaries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten largest beneficiaries by paid value per budget year.

    The per-year top-k is a ``row_number`` filter: each task keeps its k best
    rows per year before the shuffle, so no year is gathered whole.
    """
    lines = current_amendment_lines(Tables(spark, tables_dir).emendas.select(
        *AMENDMENT_LINE_KEY, "data_carga", "ano_loa", "beneficiario_cnpj", "beneficiario_nome",
        "valor_pago")).where(F.col("beneficiario_cnpj").isNotNull())
    per = (lines.withColumn("cnpj", digits_only(F.col("beneficiario_cnpj")))
           .groupBy("ano_loa", "cnpj")
           .agg(F.sum("valor_pago").alias("total_pago"),
                F.min("beneficiario_nome").alias("beneficiario_nome"))
           .where(F.col("total_pago").isNotNull()))
    top = top_n_rows(per, ["ano_loa"], [F.col("total_pago").desc(), F.col("cnpj").asc()], k,
                     "posicao")
    return top.select("ano_loa", F.col("posicao").cast("int"), "cnpj", "beneficiario_nome",
                      "total_pago")


# ------------------------------------------------------------------- union

UNION_COLUMNS = ["origem", "identificador", "localidade_gasto", "codigo_ibge", "ano", "valor",
                 "valor_total", "situacao", "descricao"]


def stack_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack DataFrames with different columns, tagging each row by origin;
    a column missing from a source is null there."""
    frames = [df.withColumn("origem", F.lit(tag)) for tag, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal money per municipality from amendment lines and public works."""
    t = Tables(spark, tables_dir)
    lines = current_amendment_lines(t.emendas).where(F.col("codigo_ibge").isNotNull()).select(
        F.col("numero_emenda").alias("identificador"), "localidade_gasto", "codigo_ibge",
        F.col("ano_loa").alias("ano"), F.col("valor_pago").alias("valor"),
        F.col("valor_empenhado").alias("valor_total"), "situacao")
    works = current_works(t.obras).select(
        F.col("id_obra_externo").alias("identificador"), "codigo_ibge",
        F.year("data_inicio").cast("smallint").alias("ano"),
        F.col("valor_executado").alias("valor"), "valor_total",
        F.col("status").alias("situacao"), "descricao")
    return stack_sources({"emenda": lines, "obra": works}).select(*UNION_COLUMNS)


# ------------------------------------------------------------------ upsert

UPSERT_CUTOFF = "2024-01-01 00:00:00"


def upsert(spark: SparkSession, tables_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Merge the extracts from ``cutoff`` on into the state before it.

    Each key is marked ``insert`` (batch only), ``update`` (both) or ``keep``
    (target only); merged values come from the batch row when present.
    """
    e = Tables(spark, tables_dir).emendas.select(
        *AMENDMENT_LINE_KEY, "valor_pago", "situacao", "data_carga")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    target = current_amendment_lines(e.where(F.col("data_carga") < cut))
    batch = current_amendment_lines(e.where(F.col("data_carga") >= cut))
    # The line key columns are required in every extract, so a plain
    # equi-join is exact and keeps the windows' partitioning.
    merged = merge_by_key(target, batch, AMENDMENT_LINE_KEY,
                          ["valor_pago", "situacao", "data_carga"], null_safe=False)
    return merged.select(*AMENDMENT_LINE_KEY, "acao", "valor_pago", "situacao", "data_carga")


# ------------------------------------------------------------- per capita

def latest_as_of(facts: DataFrame, key: str, fact_year: str, history: DataFrame,
                 history_year: str, values: list[str]) -> DataFrame:
    """As-of join: attach to each fact row the ``values`` of the ``history``
    row of the same ``key`` with the highest ``history_year`` not after
    ``fact_year`` (null when none).

    ``history`` must hold at most one row per (key, year).  Both sides are
    stacked into one timeline per key and the latest history row is carried
    forward with ``last(..., ignorenulls)`` over a window ordered by year, so
    no pairs are formed; a key's window holds its own rows only.
    """
    carried = F.struct(F.col(history_year).alias("__year"), *[F.col(v) for v in values])
    h = history.select(F.col(key), F.col(history_year).alias("__t"), F.lit(0).alias("__kind"),
                       carried.alias("__hist"))
    f = facts.select("*", F.col(fact_year).alias("__t"), F.lit(1).alias("__kind"),
                     F.lit(None).cast(h.schema["__hist"].dataType).alias("__hist"))
    timeline = f.unionByName(h, allowMissingColumns=True)
    w = (Window.partitionBy(key).orderBy("__t", "__kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (timeline.withColumn("__hist", F.last("__hist", ignorenulls=True).over(w))
           .where(F.col("__kind") == 1))
    return out.select(*facts.columns, *[F.col(f"__hist.{v}").alias(v) for v in values],
                      F.col("__hist.__year").alias(f"__{history_year}"))


def amendments_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid value per inhabitant of every municipality and budget year."""
    t = Tables(spark, tables_dir)
    return paid_per_inhabitant(build_amendments_by_municipality(t.emendas, t.municipios), t.demografia)


def paid_per_inhabitant(summary: DataFrame, demografia: DataFrame) -> DataFrame:
    """Paid value per inhabitant with the latest population known for the
    budget year: the population row of the latest year not after the budget
    year (ties by later load, then source), found by an as-of join."""
    summary = summary.select("codigo_ibge", "ano_loa", "total_pago")
    pop = current_demography(demografia.select(
        "codigo_ibge", "ano_referencia", "fonte_dado", "populacao_total", "data_carga")).where(
        F.col("populacao_total").isNotNull())
    per_year = latest_rows(pop, ["codigo_ibge", "ano_referencia"], [
        F.col("data_carga").desc(), F.col("fonte_dado").asc_nulls_last()])
    joined = latest_as_of(summary, "codigo_ibge", "ano_loa", per_year, "ano_referencia",
                          ["populacao_total"])
    return joined.select(
        "codigo_ibge", "ano_loa", "total_pago", F.col("populacao_total").alias("populacao"),
        F.col("__ano_referencia").alias("ano_populacao"),
        ratio(F.col("total_pago"), F.col("populacao_total"), "decimal(15,2)").alias(
            "pago_per_capita"))


# ------------------------------------------------------------ reference SQL

FACT_SLICE_SQL = f"""
SELECT numero_emenda, localidade_gasto, ano_loa, codigo_ibge, tipo_emenda, valor_empenhado,
       valor_pago, situacao
FROM ({CURRENT_LINES_SQL})
WHERE codigo_uf = 35 AND ano_loa BETWEEN 2019 AND 2022 AND situacao <> 'Cancelada'
"""

AMENDMENT_RANKING_SQL = f"""
SELECT ano_loa, codigo_ibge, total_pago,
       CAST(rank() OVER (PARTITION BY ano_loa ORDER BY total_pago DESC NULLS LAST) AS INTEGER) AS posicao
FROM ({AMENDMENTS_BY_MUNICIPALITY_SQL})
"""

CUMULATIVE_TOTAL_SQL = f"""
SELECT codigo_ibge, ano_loa, total_pago,
       sum(total_pago) OVER (PARTITION BY codigo_ibge ORDER BY ano_loa
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_pago_acumulado
FROM ({AMENDMENTS_BY_MUNICIPALITY_SQL})
"""

TERRITORY_ROLLUP_SQL = f"""
WITH l AS (SELECT c.valor_pago, c.codigo_ibge, m.codigo_uf, CAST(m.codigo_uf // 10 AS SMALLINT) AS codigo_regiao
           FROM ({CURRENT_LINES_SQL}) c JOIN municipios m ON c.codigo_ibge = m.codigo_ibge)
SELECT CASE grouping(codigo_regiao, codigo_uf, codigo_ibge) WHEN 0 THEN 'municipio' WHEN 1 THEN 'uf'
            WHEN 3 THEN 'regiao' ELSE 'brasil' END AS nivel,
       codigo_regiao, codigo_uf, codigo_ibge, sum(valor_pago) AS total_pago, count(*) AS linhas
FROM l GROUP BY ROLLUP (codigo_regiao, codigo_uf, codigo_ibge)
"""

TOP_BENEFICIARIES_SQL = f"""
WITH l AS (SELECT * FROM ({CURRENT_LINES_SQL}) WHERE beneficiario_cnpj IS NOT NULL),
p AS (SELECT ano_loa, regexp_replace(beneficiario_cnpj, '[^0-9]', '', 'g') AS cnpj,
             sum(valor_pago) AS total_pago, min(beneficiario_nome) AS beneficiario_nome
      FROM l GROUP BY 1, 2 HAVING sum(valor_pago) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ano_loa ORDER BY total_pago DESC, cnpj ASC) AS posicao
      FROM p)
SELECT ano_loa, CAST(posicao AS INTEGER) AS posicao, cnpj, beneficiario_nome, total_pago
FROM r WHERE posicao <= 10
"""

CURRENT_WORKS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_obra_externo ORDER BY data_carga DESC)
                 AS rn FROM obras) WHERE rn = 1
"""

UNION_SOURCES_SQL = f"""
SELECT 'emenda' AS origem, numero_emenda AS identificador, localidade_gasto, codigo_ibge,
       ano_loa AS ano, valor_pago AS valor, valor_empenhado AS valor_total, situacao,
       CAST(NULL AS VARCHAR) AS descricao
FROM ({CURRENT_LINES_SQL}) WHERE codigo_ibge IS NOT NULL
UNION ALL
SELECT 'obra', id_obra_externo, NULL, codigo_ibge, CAST(year(data_inicio) AS SMALLINT),
       valor_executado, valor_total, status, descricao
FROM ({CURRENT_WORKS_SQL})
"""

UPSERT_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto
             ORDER BY data_carga DESC) AS rn FROM emendas
             WHERE data_carga < TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto
             ORDER BY data_carga DESC) AS rn FROM emendas
             WHERE data_carga >= TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1)
SELECT coalesce(b.numero_emenda, t.numero_emenda) AS numero_emenda,
       coalesce(b.localidade_gasto, t.localidade_gasto) AS localidade_gasto,
       CASE WHEN t.numero_emenda IS NULL AND t.localidade_gasto IS NULL AND t.data_carga IS NULL
            THEN 'insert'
            WHEN b.data_carga IS NULL THEN 'keep' ELSE 'update' END AS acao,
       CASE WHEN b.data_carga IS NOT NULL THEN b.valor_pago ELSE t.valor_pago END AS valor_pago,
       CASE WHEN b.data_carga IS NOT NULL THEN b.situacao ELSE t.situacao END AS situacao,
       coalesce(b.data_carga, t.data_carga) AS data_carga
FROM t FULL OUTER JOIN b ON t.numero_emenda IS NOT DISTINCT FROM b.numero_emenda
  AND t.localidade_gasto IS NOT DISTINCT FROM b.localidade_gasto
"""

AMENDMENTS_PER_CAPITA_SQL = f"""
WITH s AS ({AMENDMENTS_BY_MUNICIPALITY_SQL}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge, ano_referencia, fonte_dado
        ORDER BY data_carga DESC) AS rn FROM demografia) WHERE rn = 1 AND populacao_total IS NOT NULL),
j AS (SELECT s.codigo_ibge, s.ano_loa, s.total_pago, d.populacao_total, d.ano_referencia,
             row_number() OVER (PARTITION BY s.codigo_ibge, s.ano_loa ORDER BY d.ano_referencia DESC NULLS LAST,
               d.data_carga DESC NULLS LAST, d.fonte_dado ASC NULLS LAST) AS k
      FROM s LEFT JOIN d ON d.codigo_ibge = s.codigo_ibge AND d.ano_referencia <= s.ano_loa)
SELECT codigo_ibge, ano_loa, total_pago, populacao_total AS populacao, ano_referencia AS ano_populacao,
       {sql_ratio('total_pago', 'populacao_total', 'decimal(15,2)')} AS pago_per_capita
FROM j WHERE k = 1
"""


def run_upsert_amendments(spark: SparkSession, tables_dir: str, root: str,
                          cutoff: str = UPSERT_CUTOFF, run_ts: str | None = None):
    """Load the extracts before ``cutoff`` as the amendment state, then merge
    the extracts from ``cutoff`` on into it by key.

    The state is stored in buckets by key; a merge writes only those it touches.

    Returns the two :class:`~civitas.warehouse.loader.LoadResult` objects;
    the second reports the inserted and updated keys of the merge.  Written
    rows carry ``created_at`` (kept from the first load of the key) and
    ``updated_at`` (the run time of the load that last wrote them).
    """
    from civitas.warehouse.loader import run_load

    e = Tables(spark, tables_dir).emendas
    cut = F.lit(cutoff).cast("timestamp_ntz")
    ts = F.lit(run_ts).cast("timestamp_ntz") if run_ts else None
    results = []
    for part in (e.where(F.col("data_carga") < cut), e.where(F.col("data_carga") >= cut)):
        results.append(run_load(spark, root=root, table="emendas_estado", source="P04", raw=part,
                                accepted=current_amendment_lines(part), rejected=None,
                                keys=AMENDMENT_LINE_KEY, run_ts=ts, stamp=True, bucketed=True))
    return tuple(results)
