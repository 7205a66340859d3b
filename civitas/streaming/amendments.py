"""Streaming maintenance of amendment lines and the amendment summary.

Daily extract files land in a folder and are read with Structured
Streaming (file source, offsets checkpointed).  ``foreachBatch`` hands each
micro-batch to :class:`civitas.plans.upkeep.AmendmentUpkeep`, which writes
only the buckets that the batch touches.  For every line the row with the
latest ``data_carga`` wins, so a late row carrying an older extract never
replaces a newer one and a repeated row changes nothing.

Versions are named by the micro-batch id and a fresh suffix.  A batch whose
first attempt broke off before publishing is written again beside its remains.
A micro-batch whose id is already published is skipped, so a batch replayed
after a failure (Spark replays the last uncommitted one) is applied once.
The stream can be stopped at any point and restarted on the same
checkpoint without loss or double counting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans.upkeep import LINE_COLUMNS, AmendmentUpkeep
from civitas.session import work_dir
from civitas.sources.raw import RAW_SCHEMAS, Tables
from civitas.warehouse.snapshots import read_log


def _version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def _published_batches(spark: SparkSession, root: str) -> int:
    """Highest micro-batch id already published, -1 if none."""
    log = read_log(spark, root)
    last = log and log.where("run_id LIKE 'batch-%'").agg(F.max("run_id")).first()[0]
    return int(last.split("-")[1]) if last else -1


class AmendmentStream:
    """Keeps current amendment lines and their summary up to date from a
    folder of landed extract files."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_root: str,
                 checkpoint: str, municipios: DataFrame, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_root = state_root
        self.checkpoint = checkpoint
        self.municipios = municipios
        self.file_glob = file_glob
        self.max_files = max_files_per_trigger

    def source(self) -> DataFrame:
        reader = (self.spark.readStream.schema(RAW_SCHEMAS["emendas"])
                  .option("pathGlobFilter", self.file_glob)
                  .option("recursiveFileLookup", "true"))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.landing_dir).select(*LINE_COLUMNS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id > _published_batches(spark, self.state_root):
            AmendmentUpkeep(spark, self.state_root, self.municipios).apply(batch, _version(batch_id))

    def run_available(self) -> None:
        """Process every file landed so far, then stop (restartable)."""
        query = (self.source().writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def lines(self) -> DataFrame:
        return AmendmentUpkeep(self.spark, self.state_root, self.municipios).lines.read()

    def totals(self) -> DataFrame:
        return AmendmentUpkeep(self.spark, self.state_root, self.municipios).totals.read()


def _stream_tables(spark: SparkSession, tables_dir: str) -> AmendmentStream:
    run = work_dir(spark, "amendment_stream")
    stream = AmendmentStream(spark, f"{tables_dir}/emendas.parquet", f"{run}/state", f"{run}/checkpoint",
                             Tables(spark, tables_dir).municipios)
    stream.run_available()
    return stream


def streaming_amendment_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every amendment line, maintained by the stream."""
    return _stream_tables(spark, tables_dir).lines().select(
        "numero_emenda", "localidade_gasto", "ano_loa", "codigo_ibge", "valor_pago", "situacao",
        "data_carga")


def streaming_amendment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amendment summary per municipality and budget year, maintained
    incrementally by the stream."""
    return _stream_tables(spark, tables_dir).totals().select(
        "codigo_ibge", "ano_loa", "total_emendas", "total_empenhado", "total_pago",
        "total_parlamentares", "tipos_emenda")


STREAMING_AMENDMENT_UPSERT_SQL = """
SELECT numero_emenda, localidade_gasto, ano_loa, codigo_ibge, valor_pago, situacao, data_carga
FROM (SELECT *, row_number() OVER (PARTITION BY numero_emenda, localidade_gasto
        ORDER BY data_carga DESC) AS rn FROM emendas) WHERE rn = 1
"""
