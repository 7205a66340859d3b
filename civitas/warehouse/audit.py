"""The load audit log: one row per load run, failed ones included.

The rows of a successful run are written in the same step that publishes its data
(:func:`civitas.warehouse.snapshots.publish`).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from civitas.warehouse.snapshots import AUDIT_SCHEMA, new_run_id, publish, read_log

SUCCESS, FAILURE, PARTIAL = "Sucesso", "Falha", "Parcial"


def audit_row(*, source: str, table: str, status: str,
              raw: int | None = None, inserted: int | None = None, updated: int | None = None,
              rejected: int | None = None, started: float | None = None,
              file_path: str | None = None, file_hash: str | None = None,
              reference_date: dt.date | None = None, error: str | None = None) -> tuple:
    """One row of the log (its id is the current time in microseconds)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    seconds = int(round(time.time() - started)) if started is not None else None
    return (time.time_ns() // 1000, source, table, reference_date, file_path, file_hash, raw,
            inserted, updated, rejected, seconds, status, error, now)


def audit_frame(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), AUDIT_SCHEMA)


def log_failure(spark: SparkSession, root: str, *, source: str, table: str, started: float, error: Exception) -> None:
    """Log a run that published nothing."""
    row = audit_row(source=source, table=table, status=FAILURE, started=started, error=str(error))
    publish(spark, root, {}, new_run_id(), audit=audit_frame(spark, row))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The whole log; empty if nothing was ever loaded."""
    log = read_log(spark, root)
    if log is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return log.where("auditoria IS NOT NULL").select("auditoria.*")
