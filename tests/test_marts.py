import pytest

from civitas.plans import marts
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (marts.territory_join, marts.TERRITORY_JOIN_SQL),
    (marts.latest_per_key, marts.LATEST_DEMOGRAPHY_SQL),
    (marts.municipality_profile, marts.MUNICIPALITY_PROFILE_SQL),
    (marts.amendments_by_municipality, marts.AMENDMENTS_BY_MUNICIPALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, tables), duckdb_connection(tables), sql)
    assert n > 0


def test_profile_has_one_row_per_municipality(spark, sf):
    df = marts.municipality_profile(spark, sf)
    assert df.columns == marts.PROFILE_COLUMNS
    assert df.count() == df.select("codigo_ibge").distinct().count()


def test_amendment_summary_example(spark):
    # Three invented lines of one municipality and year.
    rows = [
        ("E1", "A - SP", "3500001", 2023, "Individual", "1", "100.10", "50.00", "2024-01-01"),
        ("E2", "A - SP", "3500001", 2023, "Individual", "1", "200.20", None, "2024-01-01"),
        ("E3", "A - SP", "3500001", 2023, "Bancada", "9", "0.70", "0.00", "2024-01-01"),
    ]
    lines = spark.createDataFrame(rows, "numero_emenda string, localidade_gasto string, "
                                        "codigo_ibge string, ano_loa smallint, tipo_emenda string, "
                                        "codigo_autor string, e string, p string, d string")
    lines = lines.selectExpr("*", "cast(e as decimal(15,2)) valor_empenhado",
                             "cast(p as decimal(15,2)) valor_pago",
                             "cast(d as timestamp_ntz) data_carga")
    muni = spark.createDataFrame([("3500001",)], "codigo_ibge string")
    out = marts.build_amendments_by_municipality(lines, muni).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_emendas, str(r.total_empenhado), str(r.total_pago), r.total_parlamentares,
            r.tipos_emenda) == (3, "301.00", "50.00", 1, 2)
