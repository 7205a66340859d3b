"""Declarative data-quality checks.

Each check takes a DataFrame and a rule and returns a one-row DataFrame with
the rule's failure count, so that a whole suite is one union of small
aggregations that Spark runs together.  Counting follows the usual
conventions: nulls pass every check except ``not_null``; ``unique`` and
``accepted_values`` count distinct offending values, the others count rows.

Checks pre-aggregate before they shuffle: a relationship check groups the
child column first, so a value that holds a large share of the rows travels
through the join as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "tabela string, coluna string, teste string, severidade string, falhas bigint"


@dataclass(frozen=True)
class Rule:
    """One quality rule on ``table.column``.

    ``test`` is ``not_null``, ``unique``, ``relationships``,
    ``accepted_values`` or ``accepted_range``.  ``where`` optionally scopes
    the rule to some rows (a SQL predicate).
    """

    table: str
    column: str
    test: str
    severity: str = "error"
    values: Sequence = field(default_factory=tuple)
    min_value: object = None
    max_value: object = None
    parent: str | None = None          # "table.column" or "seed.codigo_uf"
    where: str | None = None


def _scoped(df: DataFrame, rule: Rule) -> DataFrame:
    return df.where(F.expr(rule.where)) if rule.where else df


def with_status(results: DataFrame) -> DataFrame:
    """``pass`` when nothing failed, else the rule's severity (warn or error)."""
    return results.withColumn(
        "status", F.when(F.col("falhas") == 0, F.lit("pass")).otherwise(F.col("severidade")))


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def _row_check_sql(rule: Rule) -> str:
    """SQL aggregate counting a rule's failures, for rules decided row by row."""
    c = f"`{rule.column}`"
    scope = f" AND ({rule.where})" if rule.where else ""
    if rule.test == "not_null":
        return f"count_if({c} IS NULL{scope})"
    if rule.test == "accepted_range":
        bounds = []
        if rule.min_value is not None:
            bounds.append(f"{c} < {_literal(rule.min_value)}")
        if rule.max_value is not None:
            bounds.append(f"{c} > {_literal(rule.max_value)}")
        outside = " OR ".join(bounds) or "false"
        return f"count_if({c} IS NOT NULL AND ({outside}){scope})"
    if rule.test == "accepted_values":
        values = ", ".join(_literal(v) for v in rule.values)
        return f"count(DISTINCT CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({values}){scope} THEN {c} END)"
    raise ValueError(rule.test)


def table_checks(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All row-decided rules of one table in a single scan and aggregation,
    unpivoted to one result row per rule.  Expressions are written as SQL
    text so that a large suite is planned with few calls."""
    wide = df.agg(*[F.expr(_row_check_sql(r)).alias(f"c{i}") for i, r in enumerate(rules)])
    return _unpivot(wide, rules)


def _unpivot(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule from the single-row aggregate (no per-rule branches,
    so the aggregate is computed once)."""
    rows = ", ".join(f"{_literal(r.table)}, {_literal(r.column)}, {_literal(r.test)}, "
                     f"{_literal(r.severity)}, CAST(c{i} AS BIGINT)" for i, r in enumerate(rules))
    return wide.selectExpr(
        f"stack({len(rules)}, {rows}) AS (tabela, coluna, teste, severidade, falhas)")


def _rules_frame(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = [(i, r.table, r.column, r.test, r.severity, r.parent) for i, r in enumerate(rules)]
    return spark.createDataFrame(
        rows, "__rule int, tabela string, coluna string, teste string, severidade string, "
              "referencia string")


def _tagged_values(tables: dict[str, DataFrame], rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    """(rule, value as text, rows) for the non-null values of each rule's
    column, pre-aggregated per table before any shuffle-heavy step."""
    parts = []
    for i, r in rules:
        c = F.col(r.column)
        parts.append(_scoped(tables[r.table], r).where(c.isNotNull())
                     .groupBy(c.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
                     .select(F.col("__v").cast("string"), "__n", F.lit(i).alias("__rule")))
    return reduce(DataFrame.unionByName, parts)


def unique_failures_all(tables: dict[str, DataFrame], rules: Sequence[tuple[int, Rule]]
                        ) -> DataFrame:
    """Per rule, distinct non-null values occurring in more than one row; all
    rules in one aggregation (values compared as text, which is exact for
    the integer and text identifiers these rules apply to)."""
    values = _tagged_values(tables, rules)
    return (values.where(F.col("__n") > 1).groupBy("__rule")
            .agg(F.count(F.lit(1)).alias("falhas")))


def relationship_failures_all(tables: dict[str, DataFrame], rules: Sequence[tuple[int, Rule]],
                              parent: DataFrame, parent_column: str) -> DataFrame:
    """Per rule, child rows whose non-null value has no parent row; all rules
    sharing one parent use one anti-join against its distinct keys."""
    values = _tagged_values(tables, rules)
    keys = (parent.select(F.col(parent_column).cast("string").alias("__v"))
            .where(F.col("__v").isNotNull()).distinct().withColumn("__p", F.lit(True)))
    # A left join with a presence marker (rather than an anti-join, which the
    # optimizer would copy into every branch of the union) builds the
    # parent's keys once for all children.
    return (values.join(keys, "__v", "left").where(F.col("__p").isNull())
            .groupBy("__rule").agg(F.sum("__n").alias("falhas")))


def run_rules(spark: SparkSession, tables: dict[str, DataFrame], rules: Sequence[Rule],
              parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``rules`` over ``tables``; one result row per rule.

    Rules decided row by row (not null, ranges, accepted values) share one
    aggregation per table; all uniqueness rules share one aggregation; all
    relationship rules with the same parent share one anti-join.  ``parents``
    maps a ``referencia`` such as ``seed.codigo_uf`` to a DataFrame holding
    that column, for parents that are not in ``tables``.
    """
    parents = parents or {}
    result_cols = ["tabela", "coluna", "teste", "severidade", "falhas", "referencia"]
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.test in ("not_null", "accepted_range", "accepted_values"):
            by_table.setdefault(r.table, []).append(r)
    for table, group in by_table.items():
        parts.append(table_checks(tables[table], group)
                     .withColumn("referencia", F.lit(None).cast("string")))
    indexed = list(enumerate(rules))
    counted: list[DataFrame] = []
    unique = [(i, r) for i, r in indexed if r.test == "unique"]
    if unique:
        counted.append(unique_failures_all(tables, unique))
    by_parent: dict[str, list[tuple[int, Rule]]] = {}
    for i, r in indexed:
        if r.test == "relationships":
            by_parent.setdefault(r.parent, []).append((i, r))
    for ref, group in by_parent.items():
        ptable, pcol = ref.split(".")
        parent = parents.get(ref)
        if parent is None:
            parent = tables[ptable]
        counted.append(relationship_failures_all(tables, group, parent, pcol))
    if counted:
        keyed = [i for i, r in indexed if r.test in ("unique", "relationships")]
        frame = _rules_frame(spark, rules).where(F.col("__rule").isin(keyed))
        counts = reduce(DataFrame.unionByName, counted)
        parts.append(frame.join(counts, "__rule", "left").select(
            "tabela", "coluna", "teste", "severidade",
            F.coalesce(F.col("falhas"), F.lit(0)).cast("bigint").alias("falhas"),
            F.when(F.col("teste") == "relationships", F.col("referencia")).alias("referencia")))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA + ", referencia string")
    return reduce(DataFrame.unionByName, [p.select(*result_cols) for p in parts])


def constraint_reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the broken constraints, in the given order.

    Names are only listed for rows that break something, which few do.
    """
    broken = reduce(Column.__or__, [cond for _, cond in checks], F.lit(False))
    names = F.array(*[F.when(cond, F.lit(name)).otherwise(F.lit("")) for name, cond in checks])
    return F.when(broken, F.array_remove(names.cast("array<string>"), "")).otherwise(F.array().cast("array<string>"))


class QualityError(RuntimeError):
    """Raised when an error-severity rule fails or a load refuses rows."""
