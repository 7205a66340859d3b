"""Watching the raw extracts: days without any, and figures changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import day_of_week
from civitas.plans.seeds_sql import STATES_CTE
from civitas.sources.raw import Tables
from civitas.sources.seeds import STATE_CODES


def daily_series(rows: DataFrame, day: str, first_last: DataFrame) -> DataFrame:
    """Rows per state and day, with empty days and the length of each gap so far.

    ``first_last`` has one row with the columns ``inicio`` and ``fim``, the days of
    the series.
    """
    states = F.explode(F.array(*[F.lit(code).cast("smallint") for code in STATE_CODES]))
    days = first_last.select("inicio", F.explode(F.sequence("inicio", "fim")).alias("dia")).withColumn("codigo_uf", states)
    counts = (rows.where(F.col("codigo_uf").isin(STATE_CODES)).distinct()
              .groupBy("codigo_uf", F.to_date(day).alias("dia")).agg(F.count("*").alias("registros")))
    # A state has one row per day, so its window stays small.
    so_far = Window.partitionBy("codigo_uf").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_seen = F.max(F.when(F.col("registros").isNotNull(), F.col("dia"))).over(so_far)
    return days.join(counts, ["codigo_uf", "dia"], "left").select(
        "codigo_uf", "dia", day_of_week(F.col("dia")).alias("dia_semana"),
        F.coalesce("registros", F.lit(0).cast("long")).alias("registros"),
        F.datediff("dia", F.coalesce(last_seen, F.date_sub("inicio", 1))).alias("dias_sem_carga"))


def extract_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amendment extracts per state and day, from the first day with any to the last."""
    emendas = Tables(spark, tables_dir).emendas
    ends = emendas.agg(F.to_date(F.min("data_carga")).alias("inicio"), F.to_date(F.max("data_carga")).alias("fim"))
    return daily_series(emendas, "data_carga", ends)


EXTRACT_GAPS_SQL = f"""
WITH {STATES_CTE},
dias AS (SELECT CAST(unnest(generate_series(min(data_carga)::DATE, max(data_carga)::DATE, INTERVAL 1 DAY)) AS DATE) AS dia
         FROM emendas),
n AS (SELECT codigo_uf, data_carga::DATE AS dia, count(*) AS registros FROM (SELECT DISTINCT * FROM emendas) GROUP BY 1, 2),
s AS (SELECT CAST(u.codigo_uf AS SMALLINT) AS codigo_uf, d.dia, coalesce(n.registros, 0) AS registros
      FROM dias d CROSS JOIN seed_uf u LEFT JOIN n ON n.codigo_uf = u.codigo_uf AND n.dia = d.dia),
g AS (SELECT *, count(*) FILTER (WHERE registros > 0) OVER (PARTITION BY codigo_uf ORDER BY dia) AS grupo FROM s)
SELECT codigo_uf, dia, CAST(dayofweek(dia) AS SMALLINT), registros,
       CAST(count(*) FILTER (WHERE registros = 0) OVER (PARTITION BY codigo_uf, grupo ORDER BY dia) AS INTEGER)
FROM g
"""

# ------------------------------------------------------------- restatements

KEY = ["codigo_ibge", "ano"]


def money_figures(financas: DataFrame) -> list[str]:
    return [c for c in financas.columns
            if c.startswith(("receita_", "despesa_")) or c in ("superavit_primario", "divida_consolidada")]


def changed_figures(financas: DataFrame) -> DataFrame:
    """Every figure of a municipality's year whose latest value is not its first.

    The versions of one year's accounts are few, so they are gathered in an array
    and all figures are compared there: one shuffle, and no row per figure before
    the comparison.
    """
    figures = money_figures(financas)
    versions = financas.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(F.struct("data_carga", *figures))).alias("versoes")).where(F.size("versoes") > 1)

    def change(figure: str):
        first, last = F.col("versoes")[0][figure], F.element_at("versoes", -1)[figure]
        # The last version with another value; the next one brought today's.
        other = F.array_max(F.transform(F.filter("versoes", lambda v: ~v[figure].eqNullSafe(last)), lambda v: v["data_carga"]))
        since = F.array_min(F.filter(F.transform("versoes", lambda v: v["data_carga"]), lambda day: day > other))
        return F.when(~first.eqNullSafe(last), F.struct(
            F.lit(figure).alias("coluna"), first.alias("valor_original"), last.alias("valor_atual"),
            (last - first).cast("decimal(16,2)").alias("diferenca"), since.alias("revisado_em")))

    return (versions.select(*KEY, F.explode(F.array(*[change(f) for f in figures])).alias("mudanca"))
            .where("mudanca IS NOT NULL").select(*KEY, "mudanca.*"))


def account_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal account figures that changed after their first publication."""
    return changed_figures(Tables(spark, tables_dir).financas)


ACCOUNT_RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT codigo_ibge, ano, data_carga,
                  COLUMNS('^(receita_|despesa_|superavit_primario|divida_consolidada).*') FROM financas),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (codigo_ibge, ano, data_carga))))),
r AS (SELECT *, first_value(valor) OVER w AS primeiro, last_value(valor) OVER w AS atual
      FROM u WINDOW w AS (PARTITION BY codigo_ibge, ano, coluna ORDER BY data_carga
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
d AS (SELECT *, max(data_carga) FILTER (WHERE valor IS DISTINCT FROM atual) OVER (PARTITION BY codigo_ibge, ano, coluna) AS outro
      FROM r WHERE primeiro IS DISTINCT FROM atual)
SELECT codigo_ibge, ano, coluna, any_value(primeiro), any_value(atual), any_value(atual - primeiro), min(data_carga)
FROM d WHERE data_carga > outro GROUP BY codigo_ibge, ano, coluna
"""
