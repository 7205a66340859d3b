"""A load run: quarantine, keyed merge into the published table, new
snapshot, publish, audit.

The load's own transformation is a plain ``DataFrame -> DataFrame``
function; this module supplies what every load shares.  Counts come from
``DataFrame.observe`` on the writes themselves, so no extra pass over the
data is needed to fill the audit row.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civitas.operators.quality import QualityError
from civitas.warehouse.audit import PARTIAL, SUCCESS, audit_frame, audit_row, log_failure
from civitas.warehouse.snapshots import (BucketedTable, new_run_id, publish, published_parts, read_published,
                                         snapshot_path, write_snapshot, written_parts)

#: Column that tells the age of a row's extract.
EXTRACTED = "data_carga"


@dataclass
class LoadResult:
    table: str
    status: str
    raw: int
    inserted: int
    updated: int
    rejected: int
    snapshot: str | None


def _keys_match(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def merge_into(existing: DataFrame | None, new: DataFrame, keys: Sequence[str], run_ts: Column,
               stamp: bool) -> DataFrame:
    """New table contents: existing rows not in ``new`` are kept, rows of
    ``new`` replace or add (keys match null-safely).  With ``stamp``,
    ``created_at`` is kept from the existing row and ``updated_at`` is the
    run time for every written row.  An existing row from a later extract stays.
    Adds ``__acao`` (insert/update/keep)."""
    n = new
    if stamp:
        n = n.withColumn("created_at", run_ts).withColumn("updated_at", run_ts)
    if existing is None:
        return n.withColumn("__acao", F.lit("insert"))
    n2 = n.withColumn("__in", F.lit(True))
    e2 = existing.select(*n.columns).withColumn("__old", F.lit(True))
    joined = n2.alias("n").join(e2.alias("e"), _keys_match(keys, "n", "e"), "full_outer")
    in_new, in_old = F.col("n.__in").isNotNull(), F.col("e.__old").isNotNull()
    if EXTRACTED in n.columns:
        in_new &= ~F.coalesce(F.col(f"e.{EXTRACTED}") > F.col(f"n.{EXTRACTED}"), F.lit(False))
    joined_cols = []
    for c in n.columns:
        if stamp and c == "created_at":
            value = F.when(in_old, F.col("e.created_at")).otherwise(F.col("n.created_at"))
        else:
            value = F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"e.{c}"))
        joined_cols.append(value.alias(c))
    acao = F.when(in_new & in_old, "update").when(in_new, "insert").otherwise("keep")
    return joined.select(*joined_cols, acao.alias("__acao"))


def without_refused(existing: DataFrame, refused: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key has a refused row from the same extract or a later one.

    The latest row of a key decides, so an older one must not stand in for it.
    """
    if not {*keys, EXTRACTED} <= {*existing.columns} & {*refused.columns}:
        return existing
    latest = refused.groupBy(*keys).agg(F.max(EXTRACTED).alias(EXTRACTED))
    newer = F.col(f"r.{EXTRACTED}") >= F.col(f"e.{EXTRACTED}")
    return existing.alias("e").join(latest.alias("r"), _keys_match(keys, "r", "e") & newer, "left_anti")


def run_load(spark: SparkSession, *, root: str, table: str, source: str, raw: DataFrame,
             accepted: DataFrame, rejected: DataFrame | None, keys: Sequence[str],
             run_ts: Column | None = None, stamp: bool = False,
             partition_by: list[str] | None = None, replace_partitions: str | None = None,
             fail_on_reject: bool = False, sort_by: list[str] | None = None, bucketed: bool = False,
             replace_all: bool = False, log: DataFrame | None = None) -> LoadResult:
    """Run one load into ``<root>/<table>`` and log it.

    ``rejected`` rows (with a ``motivos`` column) go to the quarantine table
    ``<table>_rejeitados``, which keeps those of earlier runs (column ``v`` names
    the run).  Facts are sorted by municipality code inside
    their files unless ``sort_by`` says otherwise.  With ``replace_partitions`` (a column), every
    value of that column present in ``raw`` is replaced whole; otherwise
    rows merge by ``keys``.  With ``fail_on_reject``, any reject fails the
    run, writes nothing and leaves the previous snapshot current.  ``replace_all``
    replaces the whole table, for facts derived from all rows of the input.

    In a merge the latest extract of a key decides: an older one loaded late
    changes nothing, and a refused row removes the older row of its key.

    With ``partition_by`` (one column, never null), partitions that the input
    doesn't name keep their files.  A key must not move between partitions.  With
    ``bucketed`` the table is divided by the hash of the key, and buckets without keys
    of the batch keep their files.

    ``log`` replaces the run's one audit row, for instance by a row per file.
    """
    started = time.time()
    run_id = new_run_id()
    run_ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    try:
        raw_count = raw.count()
        paths = {}
        n_rejected = 0
        if rejected is not None:
            obs_r = Observation(f"rejected_{run_id}")
            if fail_on_reject and (n_rejected := rejected.count()):
                raise QualityError(f"{n_rejected} row(s) refused by {table}'s constraints")
            q = rejected.observe(obs_r, F.count(F.lit(1)).alias("n"))
            write_snapshot(q, root, f"{table}_rejeitados", run_id)
            n_rejected = int(obs_r.get["n"])
            paths[f"{table}_rejeitados"] = f"{root.rstrip('/')}/{table}_rejeitados"
        touched: list = []
        store = BucketedTable(spark, root, table, keys) if bucketed else None
        if store:
            named = rejected is not None and {*keys} <= {*rejected.columns}
            touched = store.touched(accepted, *([rejected] if named else []))
        existing = read_published(spark, root, table, touched if store else None)
        if partition_by and published_parts(spark, root, table) is not None:
            # Only the partitions that the input names are read and written.
            part = F.col(partition_by[0])
            named = accepted.select(part)
            if rejected is not None and partition_by[0] in rejected.columns:
                named = named.unionByName(rejected.select(part.cast(accepted.schema[partition_by[0]].dataType)))
            touched = [r[0] for r in (raw.select(part) if replace_partitions else named).distinct().collect()]
            if existing is not None:
                existing = existing.where(part.isin(touched))
        if replace_partitions and existing is not None:
            loaded = raw.select(replace_partitions).distinct()
            kept = existing.join(loaded, replace_partitions, "left_anti").withColumn(
                "__acao", F.lit("keep"))
            merged = accepted.withColumn("__acao", F.lit("insert")).unionByName(
                kept.select(*accepted.columns, "__acao"))
        else:
            if existing is not None and rejected is not None:
                existing = without_refused(existing, rejected, keys)
            merged = merge_into(existing, accepted, keys, run_ts, stamp)
            if replace_all:
                merged = merged.where("__acao <> 'keep'")
        obs = Observation(f"merge_{run_id}")
        counted = merged.observe(obs, F.count_if(F.col("__acao") == "insert").alias("ins"),
                                 F.count_if(F.col("__acao") == "update").alias("upd"), F.count("*").alias("n"))
        if sort_by is None and "codigo_ibge" in accepted.columns:
            sort_by = ["codigo_ibge"]
        rows, parts = counted.drop("__acao"), {}
        if store:
            parts[table] = store.write(rows, touched, run_id)
        else:
            paths[table] = write_snapshot(rows, root, table, run_id, partition_by, sort_by)
        if partition_by:
            parts[table] = {str(v): None for v in touched} | written_parts(spark, paths.pop(table), partition_by[0])
        stats = obs.get
        status = PARTIAL if n_rejected else SUCCESS
        result = LoadResult(table, status, raw_count, int(stats["ins"]), int(stats["upd"]), n_rejected,
                            snapshot_path(root, table, run_id))
        row = audit_row(source=source, table=table, status=status, raw=raw_count, inserted=result.inserted,
                        updated=result.updated, rejected=n_rejected, started=started)
        publish(spark, root, paths, run_id, parts, audit_frame(spark, row) if log is None else log)
        return result
    except Exception as exc:
        log_failure(spark, root, source=source, table=table, started=started, error=exc)
        raise
