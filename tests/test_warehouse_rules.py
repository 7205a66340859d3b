from collections import Counter

from civitas.warehouse.rules import run_warehouse_suite, warehouse_rules
from civitas.warehouse.schema import empty_table


def test_rule_inventory():
    rules = warehouse_rules()
    assert len(rules) == 131
    assert Counter(r.test for r in rules) == {"not_null": 66, "unique": 27, "relationships": 16,
                                               "accepted_values": 9, "accepted_range": 13}
    assert sum(r.severity == "warn" for r in rules) == 5


def test_suite_passes_on_empty_warehouse_and_finds_faults(spark):
    from civitas.warehouse.schema import TABLES
    tables = {name: empty_table(spark, name) for name in TABLES}
    out = run_warehouse_suite(spark, tables).collect()
    assert len(out) == 131 and {r.status for r in out} == {"pass"}
    # Planted faults: a repeated region code, a state of an unknown region.
    tables["dim_regiao"] = spark.createDataFrame([(1, "Norte"), (1, "Norte"), (2, None)],
                                                 "codigo_regiao smallint, nome string")
    tables["dim_uf"] = spark.createDataFrame([(11, "RO", "Rondônia", 9, None)],
                                             tables["dim_uf"].schema)
    got = {(r.tabela, r.coluna, r.teste): (r.falhas, r.status)
           for r in run_warehouse_suite(spark, tables).collect()}
    assert got[("dim_regiao", "codigo_regiao", "unique")] == (1, "error")
    assert got[("dim_regiao", "nome", "not_null")] == (1, "error")
    assert got[("dim_uf", "codigo_regiao", "relationships")] == (1, "error")
