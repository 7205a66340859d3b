import pytest
from pyspark.sql import functions as F

from civitas.functions.geo import centroid, contains_point
from civitas.plans import geo
from tests.helpers import assert_same_rows, duckdb_connection

CASES = [
    (geo.polygon_centroid, geo.POLYGON_CENTROID_SQL),
    (geo.bbox_filter, geo.BBOX_FILTER_SQL),
    (geo.point_in_polygon, geo.POINT_IN_POLYGON_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), duckdb_connection(tables), sql) > 0


SQUARE_WITH_HOLE = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                     [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]]]
GEOM = "array<array<array<array<double>>>>"


def test_centroid_with_hole(spark):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE,)], f"geom {GEOM}")
    c = df.select(centroid("geom").alias("c")).first().c
    assert c.lon == pytest.approx(61 / 30) and c.lat == pytest.approx(61 / 30)


def test_points_holes_islands_and_shared_borders(spark):
    island = [[[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 11.0], [10.0, 10.0]]]
    left = [[[[20.0, 20.0], [21.0, 20.0], [21.0, 21.0], [20.0, 21.0], [20.0, 20.0]]]]
    right = [[[[21.0, 20.0], [22.0, 20.0], [22.0, 21.0], [21.0, 21.0], [21.0, 20.0]]]]
    bounds = spark.createDataFrame(
        [("A", SQUARE_WITH_HOLE + [island]), ("L", left), ("R", right), ("N", None)],
        f"codigo_ibge string, geom {GEOM}")
    pts = spark.createDataFrame(
        [("in", 3.0, 3.0), ("hole", 1.5, 1.5), ("island", 10.5, 10.5), ("out", 50.0, 50.0),
         ("border", 21.0, 20.5), ("neg", -0.5, 0.5)], "pid string, lon double, lat double")
    got = {r.pid: r.codigo_ibge_localizado for r in geo.locate_points(pts, bounds, "pid").collect()}
    assert got == {"in": "A", "hole": None, "island": "A", "out": None, "border": "R", "neg": None}
    brute = (pts.crossJoin(bounds.where("geom is not null"))
             .where(contains_point("geom", "lon", "lat"))
             .groupBy("pid").agg(F.min("codigo_ibge").alias("c")))
    assert {r.pid: r.c for r in brute.collect()} == {k: v for k, v in got.items() if v}
