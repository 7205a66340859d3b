"""The warehouse's model layers: staging views, intermediate views and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans import current
from civitas.plans.amendments import AMENDMENTS_PER_CAPITA_SQL, UPSERT_CUTOFF, paid_per_inhabitant
from civitas.plans.indicators import FISCAL_INDICATORS_SQL, indicators_of_accounts
from civitas.plans.marts import (AMENDMENTS_BY_MUNICIPALITY_SQL, MUNICIPALITY_PROFILE_SQL, build_municipality_profile,
                                 summarize_amendments)
from civitas.session import work_dir
from civitas.sources.raw import RAW_SCHEMAS, Tables
from civitas.warehouse.models import Model, run_models

#: Views with the current version of restated rows.
CURRENT_ROWS = {
    "int_linhas_emenda": ("emendas", current.current_amendment_lines),
    "int_candidaturas": ("candidaturas", current.preferred_candidacies),
    "int_votacao": ("votacao", current.current_votes),
    "int_demografia": ("demografia", current.current_demography),
    "int_financas": ("financas", current.current_finances),
    "int_obras": ("obras", current.current_works)}


def warehouse_models(spark: SparkSession, tables: list[str]) -> list[Model]:
    """Every model that the given raw tables suffice for."""
    models = [Model(f"stg_{t}", (t,), lambda rows: rows) for t in tables]
    models += [Model(name, (f"stg_{source}",), build) for name, (source, build) in CURRENT_ROWS.items()]
    models += [
        Model("municipality_profile", ("stg_municipios", "stg_demografia", "stg_financas", "stg_gestao"),
              lambda *rows: build_municipality_profile(spark, *rows), table=True),
        Model("amendments_by_municipality", ("int_linhas_emenda", "stg_municipios"), summarize_amendments, table=True),
        Model("amendments_per_capita", ("amendments_by_municipality", "stg_demografia"), paid_per_inhabitant, table=True),
        Model("fiscal_indicators", ("int_financas",), indicators_of_accounts, table=True)]
    offered = set(tables)
    for _ in models:  # models may read models
        offered |= {m.name for m in models if offered.issuperset(m.reads)}
    return [m for m in models if m.name in offered]


def build_layers(spark: SparkSession, root: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Build the layers over raw tables; see :func:`civitas.warehouse.models.run_models`."""
    return run_models(spark, root, warehouse_models(spark, list(sources)), sources)


def run_build_layers(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Build the layers over all raw tables of a folder."""
    return build_layers(spark, root, {name: Tables(spark, tables_dir)[name] for name in RAW_SCHEMAS})


def layered_models(spark: SparkSession, tables_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build the layers, let the amendment extracts from ``cutoff`` on arrive, and build them again.

    Returns what the second run did with each mart.
    """
    t, root = Tables(spark, tables_dir), work_dir(spark, "layers")
    sources = {name: t[name] for name in ("municipios", "demografia", "financas", "gestao", "emendas")}
    earlier = t.emendas.where(F.col("data_carga") < F.lit(cutoff).cast("timestamp_ntz"))
    build_layers(spark, root, sources | {"emendas": earlier})
    return build_layers(spark, root, sources)


LAYERED_MODELS_SQL = f"""
WITH novas AS (SELECT count(*) > 0 AS chegaram FROM emendas WHERE data_carga >= TIMESTAMP '{UPSERT_CUTOFF}')
SELECT 'municipality_profile', count(*), false FROM ({MUNICIPALITY_PROFILE_SQL})
UNION ALL SELECT 'fiscal_indicators', count(*), false FROM ({FISCAL_INDICATORS_SQL})
UNION ALL SELECT 'amendments_by_municipality', count(*), (SELECT chegaram FROM novas) FROM ({AMENDMENTS_BY_MUNICIPALITY_SQL})
UNION ALL SELECT 'amendments_per_capita', count(*), (SELECT chegaram FROM novas) FROM ({AMENDMENTS_PER_CAPITA_SQL})
"""
