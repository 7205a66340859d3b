"""Resumable loading of a backlog of landed amendment extract files.

Files are listed with their content hash; a file is due unless the audit
log holds a successful load of that exact (path, hash).  Due files are
merged into the current amendment lines in path order (landing paths carry
the extract date, so path order is arrival order).  Because "latest extract
wins" is associative, merging several files at once gives the same state as
merging them one by one; each file still gets its own audit row.

Lines, facts and rejects are stored in buckets by line, and a merge writes only
the buckets that its files touch.

A run may stop after ``max_files`` files (or fail); the next run picks up
exactly the files not yet loaded, and the final state equals an
uninterrupted load.  The audit rows are published in the same step as the data,
so a file is never loaded without being logged, or logged without being loaded.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.merge import assign_surrogate_ids
from civitas.plans.current import AMENDMENT_LINE_KEY, current_amendment_lines
from civitas.plans.loads import conform_amendments
from civitas.session import work_dir
from civitas.sources.files import SOURCE_FILE, due_files, fingerprint_files, relative_path
from civitas.sources.raw import RAW_SCHEMAS
from civitas.warehouse.audit import SUCCESS, audit_row, read_audit
from civitas.warehouse.snapshots import AUDIT_SCHEMA, BucketedTable, new_run_id, publish

LINES, FACT = "emendas_linhas", "fato_emenda"


def _require_empty(spark: SparkSession, folder: str, unread: list[str]) -> None:
    """Fail if a due file that gave no rows does hold some."""
    if unread:
        # Names may hold characters that Spark takes for patterns.
        paths = [f"{folder.rstrip('/')}/" + re.sub(r"([\\\[\]{}*?,])", r"\\\1", name) for name in unread]
        if not spark.read.schema(RAW_SCHEMAS["emendas"]).parquet(*paths).isEmpty():
            raise RuntimeError(f"due files were not read: {', '.join(unread[:5])}")


def load_amendment_backlog(spark: SparkSession, landing_dir: str, root: str,
                           municipios: DataFrame, max_files: int | None = None,
                           files_per_merge: int = 5_000,
                           landed: DataFrame | None = None) -> int:
    """Load the due files of ``landing_dir`` (Parquet extracts) into
    ``<root>``; returns the number of files loaded by this run.

    ``landed`` may pass an already computed :func:`fingerprint_files` of the
    folder.  The folder is listed once; each merge reads only its files,
    selected by the ``_metadata.file_path`` column.
    """
    landed = landed if landed is not None else fingerprint_files(spark, landing_dir)
    folder = work_dir(spark, "backlog")
    due_files(landed, read_audit(spark, root)).select("caminho", "sha256").write.parquet(f"{folder}/due")
    due = spark.read.parquet(f"{folder}/due")
    assign_surrogate_ids(spark, due, "caminho", id_col="ordem").join(due, "caminho").write.parquet(f"{folder}/queue")
    queue = spark.read.parquet(f"{folder}/queue")
    files = queue.count() if max_files is None else min(queue.count(), max_files)
    extracts = (spark.read.schema(RAW_SCHEMAS["emendas"]).option("recursiveFileLookup", "true")
                .parquet(landing_dir)
                .withColumn("caminho", relative_path(SOURCE_FILE, landing_dir)))
    lines = BucketedTable(spark, root, LINES, AMENDMENT_LINE_KEY)
    fact, refused = (BucketedTable(spark, root, name, AMENDMENT_LINE_KEY, beside=lines) for name in (FACT, f"{FACT}_rejeitados"))
    for first in range(1, files + 1, files_per_merge):
        started = time.time()
        last = min(first + files_per_merge - 1, files)
        chunk = queue.where(F.col("ordem").between(first, last))
        # At most ``files_per_merge`` names.
        tagged = extracts.join(F.broadcast(chunk.select("caminho")), "caminho")
        counts = tagged.groupBy("caminho").agg(F.count("*").cast("int").alias("linhas"))
        counts.write.parquet(f"{folder}/counts-{first}")
        logged = chunk.join(spark.read.parquet(f"{folder}/counts-{first}"), "caminho", "left")
        _require_empty(spark, landing_dir, [r.caminho for r in logged.where("linhas IS NULL").collect()])

        run_id, rows = new_run_id(), tagged.drop("caminho")
        touched = lines.touched(rows)
        previous = lines.read(touched)
        merged = current_amendment_lines(rows if previous is None else previous.unionByName(rows))
        parts = {LINES: lines.write(merged, touched, run_id)}
        accepted, rejected = conform_amendments(lines.written(run_id), municipios)
        parts[FACT] = fact.write(accepted, touched, run_id)
        parts[f"{FACT}_rejeitados"] = refused.write(rejected, touched, run_id)
        columns = [c.split() for c in AUDIT_SCHEMA.split(", ")]
        common = dict(zip([name for name, _ in columns], audit_row(source="P04", table=FACT, status=SUCCESS, started=started)))
        per_file = {"id": F.lit(common["id"]) + F.col("ordem"), "arquivo_origem": F.col("caminho"),
                    "hash_arquivo": F.col("sha256"), "registros_brutos": F.coalesce("linhas", F.lit(0))}
        audit = logged.select(*[per_file.get(name, F.lit(common[name])).cast(kind).alias(name) for name, kind in columns])
        publish(spark, root, {}, run_id, parts, audit)
    return files
