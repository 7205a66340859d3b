"""Versioned snapshots of warehouse tables.

Parquet folders cannot be updated in place, and overwriting a folder that a
running query reads fails.  Every write therefore goes to a new folder
``<root>/<table>/v=<run_id>``; a table becomes visible only when a pointer
row naming its folder is appended under ``<root>/_published/run=<run_id>``.
Tables in partitions are published
by partition, so a load writes only those it touches.
One pointer file may publish several tables together, so readers switch to all
of them at once; until then they keep reading the previous snapshot.  The run's
audit rows are in the same file, so there is no data without its log entry and no
log entry without its data.  Run ids sort in time order.

A table can also be divided into *buckets* by a hash of its key.  A merge then
reads and writes only the buckets that hold keys of its batch.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_published"
POINTER_SCHEMA = "run_id string, tabela string, caminho string, particao string"
AUDIT_SCHEMA = (
    "id bigint, codigo_fonte string, tabela_destino string, data_referencia date, "
    "arquivo_origem string, hash_arquivo string, registros_brutos int, registros_inseridos int, "
    "registros_atualizados int, registros_erros int, duracao_segundos int, status string, "
    "erro_mensagem string, executado_em timestamp_ntz")
LOG_SCHEMA = f"{POINTER_SCHEMA}, auditoria struct<{AUDIT_SCHEMA}>"
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
BUCKET = "balde"
BUCKET_ROWS, LEAST_BUCKETS, MOST_BUCKETS = 1_000_000, 4, 10_000


def new_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def snapshot_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={run_id}"


def write_snapshot(df: DataFrame, root: str, table: str, run_id: str,
                   partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet published, snapshot of ``table``.

    ``partition_by`` folders the data (for partition pruning, such as by
    year); ``sort_by`` sorts rows inside each file so that Parquet min/max
    statistics let scans skip row groups (such as by municipality code).
    """
    path = snapshot_path(root, table, run_id)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(spark: SparkSession, root: str, paths: dict[str, str], run_id: str,
            parts: dict[str, dict[str, str | None]] | None = None, audit: DataFrame | None = None) -> None:
    """Make the given snapshots current and log the run, all together (one file).

    ``paths`` replaces whole tables.  ``parts`` replaces only the named partitions
    of a table: value to folder, or to null for a partition that became empty.
    ``audit`` holds the run's rows for the audit log (columns of ``AUDIT_SCHEMA``).
    """
    rows = [(run_id, table, path, None) for table, path in sorted(paths.items())]
    rows += [(run_id, table, path, value) for table, folders in sorted((parts or {}).items())
             for value, path in sorted(folders.items())]
    log = spark.createDataFrame(rows, POINTER_SCHEMA)
    if audit is not None:
        entry = F.struct(*audit.columns).alias("auditoria")
        log = log.unionByName(audit.select(F.lit(run_id).alias("run_id"), entry), allowMissingColumns=True)
    (log.coalesce(1).write.mode("errorifexists").option("timestampNTZFormat", MICROSECONDS)
     .json(f"{root.rstrip('/')}/{POINTERS}/run={run_id}"))


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """Everything published under ``root``; null if nothing was."""
    try:
        return spark.read.schema(LOG_SCHEMA).option("timestampNTZFormat", MICROSECONDS).json(f"{root.rstrip('/')}/{POINTERS}")
    except AnalysisException:
        return None


def _pointers(spark: SparkSession, root: str) -> DataFrame | None:
    log = read_log(spark, root)
    return None if log is None else log.where("tabela IS NOT NULL").drop("auditoria")


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder last published for every table."""
    pointers = _pointers(spark, root)
    if pointers is None:
        return {}
    latest = pointers.groupBy("tabela").agg(F.max_by("caminho", "run_id").alias("caminho"))
    return {r.tabela: r.caminho for r in latest.collect()}


def published_parts(spark: SparkSession, root: str, table: str) -> dict[str, str] | None:
    """Current folder of each partition of a table, null if it was last published whole."""
    pointers = _pointers(spark, root)
    if pointers is None:
        return None
    own = pointers.where(F.col("tabela") == table)
    whole = own.where("particao IS NULL").agg(F.max("run_id")).first()[0] or ""
    latest = own.where(F.col("particao").isNotNull() & (F.col("run_id") > whole)).groupBy("particao").agg(
        F.max_by("caminho", "run_id").alias("caminho")).collect()
    return {r.particao: r.caminho for r in latest if r.caminho} if latest else None


def read_published(spark: SparkSession, root: str, table: str, only: Sequence[str] | None = None) -> DataFrame | None:
    """The current rows of a table; null if it has none yet.

    ``only`` names the partitions to read of a table that is published in parts.
    """
    parts = published_parts(spark, root, table)
    if parts is None:
        path = published_paths(spark, root).get(table)
        return spark.read.parquet(path) if path else None
    folders = sorted(path for value, path in parts.items() if only is None or value in only)
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{root.rstrip('/')}/{table}").parquet(*folders)
    return rows.drop("v", *[c for c in rows.columns if c.startswith(f"{BUCKET}_")])


def written_parts(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """The folder of each partition in a snapshot that was written by ``column``."""
    try:
        values = spark.read.parquet(folder).select(column).distinct().collect()
    except AnalysisException:  # nothing was written
        return {}
    return {str(r[0]): f"{folder}/{column}={r[0]}" for r in values}


class BucketedTable:
    """A published table in buckets by the hash of its key.

    The number of buckets follows from the first batch, one for each
    ``BUCKET_ROWS`` rows, unless ``buckets`` gives it.  It is part of the folders'
    names and stays as it is.  A table created ``beside`` another with the same key
    has the same buckets.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, keys: Sequence[str], buckets: int | None = None,
                 beside: BucketedTable | None = None):
        self.spark, self.root, self.table, self.keys, self.beside = spark, root, table, list(keys), beside
        written = next(iter((published_parts(spark, root, table) or {}).values()), "") if beside is None else ""
        found = re.search(rf"/{BUCKET}_(\d+)=", written)
        self._buckets = int(found.group(1)) if found else buckets

    @property
    def buckets(self) -> int | None:
        return self.beside.buckets if self.beside else self._buckets

    @property
    def column(self) -> str:
        return f"{BUCKET}_{self.buckets}"

    def touched(self, *batches: DataFrame) -> list[str]:
        """The buckets that hold the keys of some rows."""
        if self._buckets is None:
            rows = sum(b.count() for b in batches)
            self._buckets = min(max(-(-rows // BUCKET_ROWS), LEAST_BUCKETS), MOST_BUCKETS)
        hits = [b.select(self._bucket().alias(BUCKET)).distinct() for b in batches]
        rows = hits[0] if len(hits) == 1 else hits[0].unionByName(hits[1]).distinct()
        return sorted(str(r[0]) for r in rows.collect())  # no more rows than there are buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def read(self, only: Sequence[str] | None = None) -> DataFrame | None:
        return read_published(self.spark, self.root, self.table, only)

    def written(self, run_id: str) -> DataFrame:
        """What this object's last write, made in the given run, holds; published or not."""
        return (self.spark.read.schema(self.schema).parquet(snapshot_path(self.root, self.table, run_id))
                .select(*self.schema.names))

    def write(self, rows: DataFrame, touched: Sequence[str], run_id: str) -> dict[str, str | None]:
        """Write new contents of the ``touched`` buckets, and return what to publish as the table's parts."""
        self.schema = rows.schema
        folder = write_snapshot(rows.withColumn(self.column, self._bucket()).hint("rebalance", self.column), self.root,
                                self.table, run_id, [self.column])
        return {b: None for b in touched} | written_parts(self.spark, folder, self.column)
