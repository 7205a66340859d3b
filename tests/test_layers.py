import pytest
from pyspark.sql import functions as F

from civitas.plans import marts
from civitas.plans.amendments import amendments_per_capita
from civitas.plans.indicators import fiscal_indicators
from civitas.plans.layers import LAYERED_MODELS_SQL, build_layers, layered_models, run_build_layers
from civitas.sources.raw import Tables
from civitas.warehouse.models import Model, build_order, content_version, run_models
from civitas.warehouse.snapshots import published_paths, read_published
from tests.helpers import assert_same_rows, duckdb_connection

MARTS = {"municipality_profile": marts.municipality_profile, "amendments_by_municipality": marts.amendments_by_municipality,
         "amendments_per_capita": amendments_per_capita, "fiscal_indicators": fiscal_indicators}


def test_second_build_matches_sql(spark, sf):
    assert assert_same_rows(layered_models(spark, sf), duckdb_connection(sf), LAYERED_MODELS_SQL) == 4


def test_only_changed_marts_are_rebuilt_and_all_are_right(spark, odd, scratch):
    assert {r.reconstruido for r in run_build_layers(spark, odd, scratch).collect()} == {True}
    paths = published_paths(spark, scratch)
    assert not any(r.reconstruido for r in run_build_layers(spark, odd, scratch).collect())
    assert published_paths(spark, scratch) == paths
    for name, build in MARTS.items():
        kept, fresh = read_published(spark, scratch, name), build(spark, odd)
        assert kept.exceptAll(fresh.select(*kept.columns)).count() == 0 and kept.count() == fresh.count()
    assert spark.table("stg_emendas").count() == Tables(spark, odd).emendas.count()
    assert spark.table("int_linhas_emenda").count() > 0

    sources = {t: Tables(spark, odd)[t] for t in ("municipios", "demografia", "financas", "gestao", "emendas")}
    fewer = sources | {"financas": sources["financas"].limit(20)}
    built = {r.modelo: r.reconstruido for r in build_layers(spark, scratch, fewer).collect()}
    assert built == {"municipality_profile": True, "fiscal_indicators": True, "amendments_by_municipality": False,
                     "amendments_per_capita": False}


def test_order_and_failures(spark, scratch):
    rows = spark.range(5)
    one = Model("one", ("raw",), lambda r: r, table=True)
    two = Model("two", ("one",), lambda r: r.where("id > 1"), table=True)
    broken = Model("broken", ("two",), lambda r: r.select("missing"), table=True)
    assert [m.name for m in build_order([broken, two, one])] == ["one", "two", "broken"]
    with pytest.raises(Exception, match="missing"):
        run_models(spark, scratch, [broken, two, one], {"raw": rows})
    assert published_paths(spark, scratch) == {}
    with pytest.raises(ValueError):
        build_order([Model("a", ("b",), None), Model("b", ("a",), None)])
    report = run_models(spark, scratch, [two, one], {"raw": rows})
    assert sorted(tuple(r) for r in report.collect()) == [("one", 5, True), ("two", 3, True)]


def test_version_follows_the_contents(spark):
    rows = spark.createDataFrame([(1, "a", [1.0]), (2, None, None), (2, None, None)], "k int, `v.x` string, g array<double>")
    assert content_version(rows) == content_version(rows.repartition(3).orderBy(F.desc("k")))
    assert len({content_version(r) for r in (rows, rows.distinct(), rows.limit(0), rows.withColumn("k", F.col("k") + 1))}) == 4
