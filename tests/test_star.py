import pytest
from pyspark.sql import functions as F

from civitas.operators.latest import latest_rows
from civitas.operators.merge import number_places, place_rows
from civitas.plans import loads, star
from civitas.warehouse.schema import TABLES
from civitas.warehouse.snapshots import read_published


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_star_schema_is_complete_stable_and_sound(spark, request, folder, scratch):
    tables, root = request.getfixturevalue(folder), f"{scratch}/wh"
    report = {r.tabela: (r.linhas, r.total) for r in star.run_build_warehouse(spark, tables, root).collect()}
    assert report.keys() == star.REPORT.keys() and all(n > 0 for n, _ in report.values())
    assert report["fato_financas"][0] == loads.load_finances(spark, tables).count()
    for table in report:
        assert read_published(spark, root, table).columns == TABLES[table].column_names
    if folder == "sf":
        rules = star.check_warehouse(spark, root).collect()
        assert len(rules) == 131
        broken = [r for r in rules if r.falhas and r.teste in ("not_null", "unique", "relationships")]
        assert not broken, broken
        before = read_published(spark, root, "fato_votacao").drop("created_at")
        again = {r.tabela: (r.linhas, r.total) for r in star.run_build_warehouse(spark, tables, root).collect()}
        after = read_published(spark, root, "fato_votacao").drop("created_at")
        assert again == report and before.exceptAll(after).count() == 0


def test_ids_follow_from_keys_and_stay(spark, scratch):
    def number(rows, name, previous=None):
        place_rows(spark.createDataFrame(rows, "a string, b int"), ["a", "b"], previous).write.parquet(f"{scratch}/{name}")
        numbered, ids = number_places(spark, spark.read.parquet(f"{scratch}/{name}"), "id", previous)
        return [((r.a, r.b), r.id) for r in numbered.collect()], ids

    keys = [("x", 1), ("x", 2), ("-", 1), (None, 1), ("x|1", None), ("x", None)]
    first, ids = number([*keys, ("x", 1)], "first")
    assert len(first) == 7 and len(set(first)) == 6 and len({i for _, i in first}) == 6
    later, all_ids = number([("new", 1), ("x", 2), ("new", 2), ("new", 1)], "later", ids)
    largest, later = max(i for _, i in first), dict(later)
    assert later["x", 2] == dict(first)["x", 2]
    assert min(later["new", 1], later["new", 2]) > largest and later["new", 1] != later["new", 2]
    assert all_ids.count() == all_ids.select("chave").distinct().count() == all_ids.select("novo_id").distinct().count() == 8


def test_numbering_current_rows_neither_shuffles_nor_sorts_again(spark, capsys):
    def steps(rows):
        rows.explain()
        plan = capsys.readouterr().out
        return plan.count("Exchange"), plan.count("Sort [")

    rows = spark.range(100).select((F.col("id") % 7).alias("k"), (F.col("id") % 3).alias("y"), "id")
    current = latest_rows(rows, ["k", "y"], [F.col("id").desc()])
    assert steps(place_rows(current, ["k", "y"])) == steps(current)
