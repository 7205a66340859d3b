"""Loading yearly account files whose column layout changes.

A file may order its columns differently or bring new ones, which are left out.
A file in which a declared column is missing or has another type is refused as a
whole, since its figures could end up in the wrong place.  It doesn't stop the
other files.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.plans.loads import conform_finances
from civitas.sources.raw import RAW_SCHEMAS
from civitas.warehouse.audit import FAILURE, SUCCESS, audit_frame, audit_row
from civitas.warehouse.loader import LoadResult, run_load
from civitas.warehouse.pipeline import LandingZone, run_etl
from civitas.warehouse.snapshots import new_run_id, publish

TABLE, SOURCE = "fato_financas", "F01"
REPORT = ("ano smallint, registros_brutos bigint, colunas_novas array<string>, colunas_ausentes array<string>, "
          "colunas_retipadas array<string>, aceito boolean, registros_inseridos bigint")


@dataclass
class Layout:
    """How a file's columns differ from the declared ones, each list in order of name."""

    added: list[str]
    missing: list[str]
    retyped: list[str]

    @classmethod
    def compare(cls, found: T.StructType, declared: T.StructType) -> Layout:
        has, wants = ({f.name: f.dataType for f in schema.fields} for schema in (found, declared))
        return cls(sorted(has.keys() - wants.keys()), sorted(wants.keys() - has.keys()),
                   sorted(name for name in has.keys() & wants.keys() if has[name] != wants[name]))

    @property
    def accepted(self) -> bool:
        return not self.missing and not self.retyped

    def __str__(self) -> str:
        return f"missing columns: {', '.join(self.missing) or 'none'}; other types: {', '.join(self.retyped) or 'none'}"


def load_account_files(spark: SparkSession, zone: LandingZone, municipios: DataFrame, root: str) -> DataFrame:
    """Load the yearly Parquet files of a landing zone into the finance fact.

    Returns one row per file: its year, rows, differences from the declared
    layout, whether it was accepted, and the fact rows of its year.  The audit log gets a
    row per file.  There is one file per year, so the files are listed on the driver;
    only their schemas are read there.
    """
    started = time.time()
    declared = spark.createDataFrame([], RAW_SCHEMAS["financas"]).schema
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(zone.raw_dir)
    files = {r.path: spark.read.parquet(r.path) for r in listed.select("path").orderBy("path").collect()}
    layouts = {path: Layout.compare(rows.schema, declared) for path, rows in files.items()}
    if not files:
        return spark.createDataFrame([], REPORT)
    sizes = reduce(DataFrame.unionAll, [rows.agg(F.min("ano").cast("int"), F.count("*")).select(F.lit(path), "*")
                                        for path, rows in files.items()])
    sizes = {path: (year, n) for path, year, n in sizes.collect()}
    good = [rows.select(*declared.names) for path, rows in files.items() if layouts[path].accepted]
    inserted: dict[int, int] = {}

    def entries() -> DataFrame:
        rows = []
        for number, (path, layout) in enumerate(layouts.items()):
            year, raw = sizes[path]
            row = audit_row(source=SOURCE, table=TABLE, raw=raw, started=started, file_path=path,
                            status=SUCCESS if layout.accepted else FAILURE, error=None if layout.accepted else str(layout),
                            inserted=inserted.get(year, 0) if layout.accepted else 0)
            rows.append((row[0] + number, *row[1:]))
        return audit_frame(spark, *rows)

    def load(rows: DataFrame) -> LoadResult:
        accepted, rejected = conform_finances(rows, municipios)
        inserted.update({r.ano: r["count"] for r in accepted.groupBy("ano").count().collect()})  # a row per year
        return run_load(spark, root=root, table=TABLE, source=SOURCE, raw=rows, accepted=accepted, rejected=rejected,
                        keys=["codigo_ibge", "ano"], log=entries())

    if good:
        run_etl(lambda: reduce(DataFrame.unionByName, good), lambda rows: rows, load, "account_files")
    else:
        publish(spark, root, {}, new_run_id(), audit=entries())
    report = [(sizes[path][0], sizes[path][1], layout.added, layout.missing, layout.retyped, layout.accepted,
               inserted.get(sizes[path][0], 0) if layout.accepted else 0) for path, layout in layouts.items()]
    return spark.createDataFrame(report, REPORT)
