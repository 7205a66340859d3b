import pytest

from civitas.operators.quality import QualityError, Rule, run_rules, with_status
from civitas.plans import quality
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    (quality.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (quality.check_accepted_range, quality.CHECK_ACCEPTED_RANGE_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.enforce_constraints, quality.ENFORCE_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) > 0


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [("A", 0.0, "x"), ("A", 1.0, "y"), ("A", 1.0001, "ok"), ("X", None, "ok"), ("X", 2.0, None),
         (None, 0.5, "ok")], "k string, v double, s string")
    parent = spark.createDataFrame([("A",)], "k string")
    rules = [Rule("t", "k", "not_null"), Rule("t", "k", "unique"),
             Rule("t", "v", "accepted_range", min_value=0, max_value=1),
             Rule("t", "s", "accepted_values", severity="warn", values=("ok",)),
             Rule("t", "k", "relationships", parent="p.k")]
    out = {(r.teste): (r.falhas, r.status) for r in
           with_status(run_rules(spark, {"t": df, "p": parent}, rules)).collect()}
    assert out == {"not_null": (1, "error"), "unique": (2, "error"),
                   "accepted_range": (2, "error"), "accepted_values": (2, "warn"),
                   "relationships": (2, "error")}


def test_suite_fails_on_error_rules(spark, sf, scratch):
    with pytest.raises(QualityError):
        quality.run_quality_suite(spark, sf, f"{scratch}/report")


def test_constraint_law_accepted_plus_rejected(spark, sf):
    tagged = quality.enforce_constraints(spark, sf)
    total = tagged.count()
    acc = tagged.where("aceito").count()
    rej = tagged.where("not aceito").count()
    assert acc + rej == total and rej > 0
