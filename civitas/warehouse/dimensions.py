"""Seeded dimensions and the calendar, written into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import MONTH_NAMES_PT, day_of_week, month_name, semester, year_month
from civitas.operators.latest import latest_rows
from civitas.sources.seeds import OFFICES, REGIONS, SOURCES, STATES
from civitas.warehouse.schema import TABLES, spark_schema


def calendar_dim(spark: SparkSession, start: str = "2000-01-01", end: str = "2035-12-31",
                 month_names: list[str] | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (13,149 rows
    for the defaults), with year, month, quarter, semester, day of week
    (Sunday 0) and labels.  The day sequence is generated by Spark."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)),
                                                      F.to_date(F.lit(end)))).alias("data"))
    d = F.col("data")
    return days.select(
        "data", F.year(d).cast("smallint").alias("ano"), F.month(d).cast("smallint").alias("mes"),
        F.quarter(d).cast("smallint").alias("trimestre"), semester(d).alias("semestre"),
        day_of_week(d).alias("dia_semana"),
        month_name(d, month_names or MONTH_NAMES_PT).alias("nome_mes"),
        year_month(d).alias("ano_mes"))


def seed_frames(spark: SparkSession) -> dict[str, DataFrame]:
    """The seeded rows of the four fixed dimensions, in warehouse types."""
    return {
        "dim_regiao": spark.createDataFrame(REGIONS, spark_schema("dim_regiao")),
        "dim_uf": spark.createDataFrame([(*s, None) for s in STATES], spark_schema("dim_uf")),
        "dim_fonte": spark.createDataFrame([(i + 1, *s) for i, s in enumerate(SOURCES)],
                                           spark_schema("dim_fonte")),
        "dim_cargo": spark.createDataFrame([(i + 1, *o) for i, o in enumerate(OFFICES)],
                                           spark_schema("dim_cargo")),
    }


def insert_absent(existing: DataFrame | None, batch: DataFrame, keys: list[tuple[str, ...]],
                  order: list) -> DataFrame:
    """Rows of ``batch`` that conflict with no existing row on any of the
    unique ``keys``, nor with an earlier batch row (by ``order``).

    Conflicts are resolved key by key (first row per key wins); a chain of
    conflicts across different keys can drop more rows than inserting one by
    one would.  Null key values never conflict.
    """
    out = batch
    for key in keys:
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        with_key = latest_rows(out.where(complete), list(key), order)
        out = with_key.unionByName(out.where(~complete))
        if existing is not None:
            out = out.join(existing.select(*key).where(complete).distinct(), list(key), "left_anti")
    return out


def seed_dimensions(spark: SparkSession, root: str) -> dict[str, int]:
    """Insert the seeded regions, states, sources and offices that are not in
    the published dimensions yet; returns rows added per table.  Running it
    again adds nothing."""
    from civitas.warehouse.snapshots import new_run_id, publish, read_published, write_snapshot

    run_id = new_run_id()
    added, paths = {}, {}
    for name, rows in seed_frames(spark).items():
        t = TABLES[name]
        existing = read_published(spark, root, name)
        new = insert_absent(existing, rows, [t.primary_key, *t.unique],
                            [F.col(t.primary_key[0]).asc()])
        n = new.count()
        added[name] = n
        merged = new if existing is None else existing.unionByName(new)
        paths[name] = write_snapshot(merged, root, name, run_id)
    publish(spark, root, paths, run_id)
    return added
