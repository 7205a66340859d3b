"""Conforming batches to the declared warehouse schema.

* :func:`apply_defaults` fills columns the batch omits (never explicit nulls).
* :func:`conform_types` casts every column to its declared type without
  failing: a non-null value that cannot be represented (overflow, bad
  format) or a string longer than its declared length is a reject reason.
* :func:`enforce_constraints` tags rows with every broken constraint:
  NOT NULL, primary and unique keys repeated inside the batch, references
  without a parent row.

Reasons are collected per row as an array, so accepted and rejected rows are
split with one filter and the two always add up to the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.operators.quality import constraint_reasons
from civitas.warehouse.schema import TABLES


def _default_value(default: str, typ: str, run_ts: Column) -> Column:
    if default == "now":
        return run_ts.cast(typ)
    if typ == "boolean":
        return F.lit(default.lower() == "true")
    return F.lit(default).cast(typ)


def apply_defaults(df: DataFrame, table: str, run_ts: Column | None = None) -> DataFrame:
    """Add every declared column that ``df`` lacks, with its default or null."""
    run_ts = run_ts if run_ts is not None else F.current_timestamp()
    present = set(df.columns)
    missing = {c.name: (_default_value(c.default, c.type, run_ts) if c.default is not None
                        else F.lit(None).cast(c.type))
               for c in TABLES[table].columns if c.name not in present}
    return df.withColumns(missing) if missing else df


def conform_types(df: DataFrame, table: str) -> DataFrame:
    """Cast declared columns present in ``df`` to their types; add ``motivos``
    with ``tipo_invalido:<col>`` and ``comprimento_excedido:<col>`` reasons."""
    checks = []
    casts = {}
    for c in TABLES[table].columns:
        if c.name not in df.columns:
            continue
        source = F.col(c.name)
        target = source.try_cast(c.type)
        casts[c.name] = target
        checks.append((f"tipo_invalido:{c.name}", source.isNotNull() & target.isNull()))
        if c.max_length is not None:
            checks.append((f"comprimento_excedido:{c.name}",
                           F.coalesce(F.length(target) > c.max_length, F.lit(False))))
    reasons = constraint_reasons(checks)
    return df.withColumn("motivos", reasons).withColumns(casts)


def enforce_constraints(df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None,
                        keys: list[tuple[str, ...]] | None = None) -> DataFrame:
    """Append to ``motivos`` every NOT NULL, key and reference constraint the
    row breaks.  ``keys`` defaults to the primary and unique keys present in
    ``df``; a key is broken when another batch row has the same non-null
    values.  ``parents`` maps a parent table name to a DataFrame holding its
    primary key column; references to other tables are not checked."""
    t = TABLES[table]
    parents = parents or {}
    out = df if "motivos" in df.columns else df.withColumn("motivos", F.array().cast("array<string>"))
    checks: list[tuple[str, Column]] = []
    for c in t.columns:
        if c.not_null and c.name in df.columns:
            checks.append((f"nulo:{c.name}", F.col(c.name).isNull()))
    key_sets = keys if keys is not None else [t.primary_key, *t.unique]
    for i, key in enumerate(key_sets):
        if not all(k in df.columns for k in key):
            continue
        flag = f"__dup{i}"
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        out = out.withColumn(flag, F.when(complete, F.count(F.lit(1)).over(
            Window.partitionBy(*key))).otherwise(F.lit(1)) > 1)
        checks.append((f"chave_repetida:{','.join(key)}", F.col(flag)))
    for c in t.columns:
        if c.parent and c.parent in parents and c.name in df.columns:
            parent_key = TABLES[c.parent].primary_key[0]
            flag = f"__ref_{c.name}"
            known = parents[c.parent].select(F.col(parent_key).alias(c.name)).distinct().withColumn(
                flag, F.lit(True))
            out = out.join(known, c.name, "left")
            checks.append((f"referencia_inexistente:{c.name}",
                           F.col(c.name).isNotNull() & F.col(flag).isNull()))
    reasons = F.concat(F.col("motivos"), constraint_reasons(checks))
    helpers = [c for c in out.columns if c.startswith("__dup") or c.startswith("__ref_")]
    return out.withColumn("motivos", reasons).drop(*helpers)
