"""The warehouse's quality suite over the raw tables.

Rules are data (:class:`civitas.operators.quality.Rule`).  The suite runs as
one Spark job of small aggregations and reports, per rule, the number of
failures and a status graded by the rule's severity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.quality import (QualityError, Rule, constraint_reasons, run_rules,
                                       with_status)
from civitas.plans.current import current_finances
from civitas.sources.raw import Tables
from civitas.sources.seeds import STATE_CODES, states_df

# Required columns of the raw tables: (table, columns).
NOT_NULL = [
    ("municipios", ["codigo_ibge", "nome", "codigo_uf"]),
    ("partidos", ["id_partido", "sigla", "nome", "numero"]),
    ("candidaturas", ["sq_candidato", "ano_eleicao", "codigo_cargo"]),
    ("votacao", ["codigo_ibge", "votos"]),
    ("emendas", ["ano_loa", "tipo_emenda"]),
    ("obras", ["codigo_ibge"]),
    ("demografia", ["codigo_ibge", "ano_referencia"]),
    ("financas", ["codigo_ibge", "ano"]),
    ("gestao", ["codigo_ibge"]),
    ("emprego", ["codigo_ibge"]),
    ("cargas", ["id", "codigo_fonte"]),
]

# Identifier columns: (table, column).
UNIQUE = [("municipios", "codigo_ibge"), ("partidos", "id_partido"),
          ("candidaturas", "sq_candidato"), ("obras", "id_obra_externo"), ("cargas", "id")]

# References: (table, column, parent as table.column).
RELATIONSHIPS = [
    *[(t, "codigo_ibge", "municipios.codigo_ibge") for t in (
        "votacao", "emendas", "obras", "demografia", "financas", "gestao", "emprego", "filiacoes")],
    ("votacao", "sq_candidato", "candidaturas.sq_candidato"),
    ("municipios", "codigo_uf", "seed.codigo_uf"),
]

# Accepted lists, compared exactly: (table, column, values, severity).
ACCEPTED_VALUES = [
    ("emendas", "tipo_emenda",
     ["Individual", "Bancada", "Comissão", "Relator", "Pix", "Transferência Especial"], "warn"),
    ("obras", "status",
     ["Em licitação", "Em execução", "Concluída", "Paralisada", "Não iniciada", "Cancelada"], "warn"),
    ("financas", "capag", ["A", "B", "C", "D"], "warn"),
    ("candidaturas", "genero", ["Masculino", "Feminino", "Não Informado"], "warn"),
    ("partidos", "situacao", ["Ativo", "Extinto", "Incorporado"], "error"),
    ("cargas", "status", ["Sucesso", "Falha", "Parcial"], "error"),
]

# Inclusive bounds, None meaning open: (table, column, min, max, severity).
ACCEPTED_RANGE = [
    ("municipios", "codigo_ibge", "1100015", "5300108", "error"),
    ("municipios", "area_km2", 0, 200000, "error"),
    ("votacao", "votos", 0, None, "error"),
    ("emendas", "valor_empenhado", 0, None, "error"),
    ("emendas", "valor_pago", 0, None, "error"),
    ("obras", "pct_execucao_fisica", 0, 100, "error"),
    ("demografia", "idhm", 0, 1, "error"),
    ("demografia", "gini", 0, 1, "error"),
    ("financas", "pct_pessoal_rcl", 0, 100, "warn"),
]


def warehouse_rules() -> list[Rule]:
    rules = [Rule(t, c, "not_null") for t, cols in NOT_NULL for c in cols]
    rules += [Rule(t, c, "unique") for t, c in UNIQUE]
    rules += [Rule(t, c, "relationships", parent=p) for t, c, p in RELATIONSHIPS]
    rules += [Rule(t, c, "accepted_values", severity=s, values=tuple(v))
              for t, c, v, s in ACCEPTED_VALUES]
    rules += [Rule(t, c, "accepted_range", severity=s, min_value=lo, max_value=hi)
              for t, c, lo, hi, s in ACCEPTED_RANGE]
    return rules


def _run(spark: SparkSession, tables_dir: str, tests: set[str]) -> DataFrame:
    t = Tables(spark, tables_dir)
    rules = [r for r in warehouse_rules() if r.test in tests]
    names = {r.table for r in rules} | {r.parent.split(".")[0] for r in rules if r.parent}
    frames = {n: t[n] for n in names if n != "seed"}
    seed = {"seed.codigo_uf": states_df(spark).select("codigo_uf")}
    return run_rules(spark, frames, rules, seed)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a null in each required column of the raw tables."""
    return _run(spark, tables_dir, {"not_null"}).select("tabela", "coluna", "falhas")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier values occurring more than once."""
    return _run(spark, tables_dir, {"unique"}).select("tabela", "coluna", "falhas")


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose non-null reference has no parent row."""
    return _run(spark, tables_dir, {"relationships"}).select("tabela", "coluna", "referencia",
                                                             "falhas")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values outside each column's accepted list, graded by severity."""
    return with_status(_run(spark, tables_dir, {"accepted_values"})).select(
        "tabela", "coluna", "severidade", "falhas", "status")


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows outside inclusive bounds, graded by severity."""
    return with_status(_run(spark, tables_dir, {"accepted_range"})).select(
        "tabela", "coluna", "severidade", "falhas", "status")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole suite: failures and status per rule."""
    tests = {"not_null", "unique", "relationships", "accepted_values", "accepted_range"}
    return with_status(_run(spark, tables_dir, tests)).select(
        "tabela", "coluna", "teste", "severidade", "falhas", "status")


def run_quality_suite(spark: SparkSession, tables_dir: str, report_dir: str,
                      fail_on_error: bool = True) -> DataFrame:
    """Write the quality report as a Parquet table, then fail the run when an
    error-severity rule failed (warn failures never fail it)."""
    quality_report(spark, tables_dir).write.mode("errorifexists").parquet(report_dir)
    report = spark.read.parquet(report_dir)
    errors = report.where(F.col("status") == "error").select("tabela", "coluna", "teste").collect()
    if errors and fail_on_error:
        raise QualityError(f"{len(errors)} error-severity rule(s) failed: "
                           + ", ".join(f"{r.tabela}.{r.coluna} {r.teste}" for r in errors))
    return report

# ------------------------------------------------------- enforce constraints


def tag_finance_constraints(batch: DataFrame, municipios: DataFrame) -> DataFrame:
    """Tag every finance row with the constraints it breaks, in a fixed order:
    ``codigo_ibge_nulo``, ``ano_nulo``, ``municipio_desconhecido``,
    ``capag_longa``.  ``aceito`` is true when there are none."""
    known = municipios.select("codigo_ibge").distinct().withColumn("__known", F.lit(True))
    tagged = batch.join(known, "codigo_ibge", "left")
    reasons = constraint_reasons([
        ("codigo_ibge_nulo", F.col("codigo_ibge").isNull()),
        ("ano_nulo", F.col("ano").isNull()),
        ("municipio_desconhecido", F.col("codigo_ibge").isNotNull() & F.col("__known").isNull()),
        ("capag_longa", F.coalesce(F.length("capag") > 1, F.lit(False))),
    ])
    return (tagged.withColumn("motivos", reasons)
            .withColumn("aceito", F.size("motivos") == 0).drop("__known"))


def enforce_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current finance rows tagged with every constraint they break."""
    t = Tables(spark, tables_dir)
    batch = current_finances(t.financas.select("codigo_ibge", "ano", "capag", "data_carga"))
    return tag_finance_constraints(batch, t.municipios).select(
        "codigo_ibge", "ano", "motivos", "aceito")


# ------------------------------------------------------------ reference SQL

def _state_list() -> str:
    return ", ".join(str(c) for c in STATE_CODES)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*) FILTER (WHERE {c} IS NULL) AS falhas "
    f"FROM {t}" for t, cols in NOT_NULL for c in cols)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, (SELECT count(*) FROM (SELECT {c} FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS falhas" for t, c in UNIQUE)


def _relationship_sql(t: str, c: str, p: str) -> str:
    if p == "seed.codigo_uf":
        parent = f"{c} NOT IN ({_state_list()})"
    else:
        pt, pc = p.split(".")
        parent = f"{c} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
    return (f"SELECT '{t}' AS tabela, '{c}' AS coluna, '{p}' AS referencia, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {parent}) AS falhas FROM {t}")


CHECK_RELATIONSHIPS_SQL = " UNION ALL ".join(_relationship_sql(*r) for r in RELATIONSHIPS)


def _sql_literal(v) -> str:
    return "'" + v.replace("'", "''") + "'" if isinstance(v, str) else str(v)


def _status(severity: str) -> str:
    return f"CASE WHEN falhas = 0 THEN 'pass' ELSE '{severity}' END"


def _values_sql(t, c, values, s) -> str:
    vals = ", ".join(_sql_literal(v) for v in values)
    return (f"SELECT '{t}' AS tabela, '{c}' AS coluna, '{s}' AS severidade, falhas, {_status(s)} "
            f"AS status FROM (SELECT count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} "
            f"NOT IN ({vals})) AS falhas FROM {t})")


def _range_sql(t, c, lo, hi, s) -> str:
    conds = []
    if lo is not None:
        conds.append(f"{c} < {_sql_literal(lo)}")
    if hi is not None:
        conds.append(f"{c} > {_sql_literal(hi)}")
    return (f"SELECT '{t}' AS tabela, '{c}' AS coluna, '{s}' AS severidade, falhas, {_status(s)} "
            f"AS status FROM (SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND ({' OR '.join(conds)})) "
            f"AS falhas FROM {t})")


CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(_values_sql(*r) for r in ACCEPTED_VALUES)
CHECK_ACCEPTED_RANGE_SQL = " UNION ALL ".join(_range_sql(*r) for r in ACCEPTED_RANGE)

QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT tabela, coluna, 'not_null' AS teste, 'error' AS severidade, falhas FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL
  SELECT tabela, coluna, 'unique', 'error', falhas FROM ({CHECK_UNIQUE_SQL})
  UNION ALL
  SELECT tabela, coluna, 'relationships', 'error', falhas FROM ({CHECK_RELATIONSHIPS_SQL})
  UNION ALL
  SELECT tabela, coluna, 'accepted_values', severidade, falhas FROM ({CHECK_ACCEPTED_VALUES_SQL})
  UNION ALL
  SELECT tabela, coluna, 'accepted_range', severidade, falhas FROM ({CHECK_ACCEPTED_RANGE_SQL}))
SELECT tabela, coluna, teste, severidade, falhas,
       CASE WHEN falhas = 0 THEN 'pass' ELSE severidade END AS status
FROM r
"""

ENFORCE_CONSTRAINTS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_ibge, ano
                ORDER BY data_carga DESC) AS rn FROM financas) WHERE rn = 1),
tagged AS (
  SELECT codigo_ibge, ano, list_filter([
      CASE WHEN codigo_ibge IS NULL THEN 'codigo_ibge_nulo' END,
      CASE WHEN ano IS NULL THEN 'ano_nulo' END,
      CASE WHEN codigo_ibge IS NOT NULL AND codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios
           WHERE codigo_ibge IS NOT NULL) THEN 'municipio_desconhecido' END,
      CASE WHEN length(capag) > 1 THEN 'capag_longa' END], lambda x: x IS NOT NULL) AS motivos
  FROM cur)
SELECT codigo_ibge, ano, motivos, len(motivos) = 0 AS aceito FROM tagged
"""


def run_enforced_finance_load(spark: SparkSession, tables_dir: str, root: str,
                              quarantine: bool = False):
    """Finance load under the declared constraints: by default any rejected
    row fails the load and nothing is published; with ``quarantine`` the
    rejects are written with their reasons and the audit row is Parcial."""
    from civitas.plans.loads import run_load_finances

    return run_load_finances(spark, tables_dir, root, quarantine=quarantine)
