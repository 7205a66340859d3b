"""Models that build on each other, each rebuilt only when its inputs changed.

A model reads source tables and other models by name.  Views are registered for
SQL and cost nothing until they are read.  Tables are written as snapshots.  Every
model has a version that follows from the versions of what it reads, down to the
contents of the source tables.  A table whose published version is still right is
kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from graphlib import TopologicalSorter
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.warehouse.snapshots import new_run_id, publish, read_published, write_snapshot

VERSIONS = "modelos"


@dataclass(frozen=True)
class Model:
    """``build`` gets the DataFrames named in ``reads``, in that order.

    Raise ``revision`` when ``build`` changes, so that the table is built again.
    """

    name: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    table: bool = False
    revision: int = 1


def content_version(rows: DataFrame) -> str:
    """A digest of a table's columns and rows, whatever their order.

    One scan without a shuffle.  Repeated rows count.
    """
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)")
    found = rows.agg(F.count("*").alias("rows"), F.sum(hashed).alias("hashes")).first()
    return sha256(f"{rows.schema.simpleString()}|{found.rows}|{found.hashes}".encode()).hexdigest()


def build_order(models: Iterable[Model]) -> list[Model]:
    """The models, each after those it reads; a cycle is an error."""
    known = {m.name: m for m in models}
    order = TopologicalSorter({m.name: [r for r in m.reads if r in known] for m in known.values()})
    return [known[name] for name in order.static_order()]


def run_models(spark: SparkSession, root: str, models: Iterable[Model], sources: dict[str, DataFrame]) -> DataFrame:
    """Bring all tables under ``root`` up to date and publish them together.

    Returns one row per table: ``modelo``, ``linhas`` and ``reconstruido``, which
    says whether this run built it.  If a model fails, nothing is published.
    """
    versions = {name: content_version(rows) for name, rows in sources.items()}
    published = read_published(spark, root, VERSIONS)
    known = {r.modelo: r.versao for r in published.collect()} if published else {}  # one row per model
    frames, paths, run_id = dict(sources), {}, new_run_id()
    order = build_order(models)
    for model in order:
        inputs = "|".join(f"{name}={versions[name]}" for name in model.reads)
        versions[model.name] = sha256(f"{model.name}|{model.revision}|{inputs}".encode()).hexdigest()
        if model.table and known.get(model.name) == versions[model.name]:
            frames[model.name] = read_published(spark, root, model.name)
            continue
        rows = model.build(*[frames[name] for name in model.reads])
        if model.table:
            paths[model.name] = write_snapshot(rows, root, model.name, run_id)
            rows = spark.read.parquet(paths[model.name])
        frames[model.name] = rows
    for model in order:
        frames[model.name].createOrReplaceTempView(model.name)
    tables = [m.name for m in order if m.table]
    if paths:
        current = spark.createDataFrame([(name, versions[name]) for name in tables], "modelo string, versao string")
        publish(spark, root, paths | {VERSIONS: write_snapshot(current, root, VERSIONS, run_id)}, run_id)
    report = None
    for name in tables:
        row = frames[name].agg(F.count("*").alias("linhas")).select(
            F.lit(name).alias("modelo"), "linhas", F.lit(name in paths).alias("reconstruido"))
        report = row if report is None else report.unionByName(row)
    return report
