import pytest

from civitas.plans.neighbours import NEIGHBOUR_COMPARISON_SQL, bordering_pairs, neighbour_comparison
from tests.helpers import assert_same_rows, duckdb_connection


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(neighbour_comparison(spark, tables), duckdb_connection(tables), NEIGHBOUR_COMPARISON_SQL) > 0


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def neighbours(spark, shapes, **options):
    df = spark.createDataFrame(list(shapes.items()), "codigo_ibge string, geom array<array<array<array<double>>>>")
    found = {}
    for r in bordering_pairs(df, **options).collect():
        found.setdefault(r.codigo_ibge, []).append(r.vizinho)
    return {k: "".join(sorted(v)) for k, v in found.items()}


def test_squares_touch_at_sides_and_corners(spark):
    grid = {"abcdefghi"[3 * i + j]: [[box(float(i), float(j), i + 1.0, j + 1.0)]] for i in range(3) for j in range(3)}
    found = neighbours(spark, grid)
    assert found["e"] == "abcdfghi" and found["a"] == "bde" and sum(map(len, found.values())) == 40


def test_gaps_holes_islands_and_crossings(spark):
    shapes = {
        "a": [[box(0.0, 0.0, 4.0, 4.0), box(1.0, 1.0, 2.0, 2.0)], [box(10.0, 10.0, 10.1, 10.1)]],
        "b": [[box(1.2, 1.2, 1.4, 1.4)]],               # in the hole of a, away from its edge
        "c": [[box(1.5, 1.5, 2.0, 1.9)]],               # in the hole, along its edge
        "d": [[box(4.000009, 1.0, 5.0, 2.0)]],          # a gap that counts as touching
        "e": [[box(4.00002, 3.0, 5.0, 3.5)]],           # a wider gap
        "f": [[[[10.05, 10.2], [10.06, 9.9], [10.3, 10.2], [10.05, 10.2]]]],  # crosses the island of a
        "g": None,
        "h": [[[[-3.0, -2.0], [0.0, -0.000005], [-3.0, -1.0], [-3.0, -2.0]]]],  # long slanting edges to a corner of a
    }
    expected = {"a": "cdfh", "c": "a", "d": "a", "f": "a", "h": "a"}
    assert neighbours(spark, shapes) == expected
    assert neighbours(spark, shapes, cell=1.7) == expected
