"""Extract, transform, load as plain DataFrame functions, plus the folder
conventions of the landing zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F



@dataclass
class EtlRun:
    """Statistics of one run: rows extracted, inserted, updated and
    rejected, start and end times and duration in seconds."""

    extraidos: int
    inseridos: int
    atualizados: int
    erros: int
    inicio: dt.datetime
    fim: dt.datetime

    @property
    def duracao_segundos(self) -> float:
        return (self.fim - self.inicio).total_seconds()


def run_etl(extract: Callable[[], DataFrame], transform: Callable[[DataFrame], DataFrame],
            load: Callable[[DataFrame], object], name: str = "etl") -> EtlRun:
    """Run ``load(transform(extract()))`` and report counts.

    ``load`` returns an object with ``inserted``, ``updated`` and ``rejected``
    attributes (such as :class:`civitas.warehouse.loader.LoadResult`).  The
    extracted rows are its ``raw`` if it has that.  Otherwise an observation
    counts them during the load's first action, which must then read them all.
    Errors propagate to the caller after the run's times are known.
    """
    start = dt.datetime.now(dt.timezone.utc)
    obs = Observation(f"{name}_{start:%H%M%S%f}")
    extracted = extract().observe(obs, F.count(F.lit(1)).alias("n"))
    result = load(transform(extracted))
    end = dt.datetime.now(dt.timezone.utc)
    raw = getattr(result, "raw", None)
    return EtlRun(int(obs.get.get("n", 0)) if raw is None else raw, getattr(result, "inserted", 0),
                  getattr(result, "updated", 0), getattr(result, "rejected", 0), start, end)


class LandingZone:
    """Raw and processed folders of one data source: ``<root>/raw/<source>``
    holds files as downloaded, ``<root>/processed/<source>`` their cleaned
    Parquet form."""

    def __init__(self, root: str, source: str):
        self.root = root.rstrip("/")
        self.source = source

    @property
    def raw_dir(self) -> str:
        return f"{self.root}/raw/{self.source}"

    @property
    def processed_dir(self) -> str:
        return f"{self.root}/processed/{self.source}"

    def read_raw(self, spark: SparkSession, fmt: str, schema: str, **options) -> DataFrame:
        """Raw files with a declared schema and the file each row came from."""
        df = (spark.read.format(fmt).schema(schema).options(**options)
              .option("recursiveFileLookup", "true").load(self.raw_dir))
        return df.withColumn("arquivo_origem", F.col("_metadata.file_path"))

    def write_processed(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.processed_dir)
        return self.processed_dir
