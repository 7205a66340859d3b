"""Planar geometry on (lon, lat) degrees, as Spark higher-order functions.

A boundary is a MultiPolygon nested as polygon → ring → vertex → [lon, lat];
the first ring of a polygon is its outer ring and later rings are holes;
rings are closed (last vertex equals the first).  Everything is evaluated
per row inside the JVM, so a table of boundaries is processed in parallel
without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges(ring: str) -> str:
    """Edge indexes 0..n-2 of a ring, empty for rings of fewer than 2 vertices
    (``sequence(0, -1)`` would count down)."""
    return f"IF(size({ring}) >= 2, sequence(0, size({ring}) - 2), array())"


def _ring_sums(ring: str) -> str:
    """Shoelace sums of one ring: s = Σ w_i, sx = Σ (x_i + x_i+1) w_i, sy likewise,
    with w_i = x_i y_i+1 − x_i+1 y_i (twice the signed area is s)."""
    w = f"({ring}[i][0] * {ring}[i + 1][1] - {ring}[i + 1][0] * {ring}[i][1])"
    return (f"aggregate({_edges(ring)}, named_struct('s', 0D, 'sx', 0D, 'sy', 0D), "
            f"(acc, i) -> named_struct('s', acc.s + {w}, "
            f"'sx', acc.sx + ({ring}[i][0] + {ring}[i + 1][0]) * {w}, "
            f"'sy', acc.sy + ({ring}[i][1] + {ring}[i + 1][1]) * {w}))")


def centroid(geom: str) -> Column:
    """Area-weighted centroid of a MultiPolygon, holes subtracted, islands
    included: struct ``lon``, ``lat``; null when the total weight is 0.

    Each ring has signed area A = s/2 and centroid (sx, sy) / (6A); it weighs
    |A|, positive for an outer ring and negative for a hole.
    """
    rings = (f"flatten(transform({geom}, p -> transform(p, (r, ri) -> "
             f"named_struct('sign', IF(ri = 0, 1D, -1D), 'st', {_ring_sums('r')}))))")
    area = "(q.st.s / 2)"
    num = ("aggregate({rings}, 0D, (acc, q) -> acc + IF(q.st.s = 0, 0D, "
           "q.sign * abs({area}) * (q.st.{c} / (6 * {area}))))")
    den = f"aggregate({rings}, 0D, (acc, q) -> acc + q.sign * abs({area}))"
    x = num.format(rings=rings, area=area, c="sx")
    y = num.format(rings=rings, area=area, c="sy")
    return F.expr(f"IF({den} = 0, NULL, named_struct('lon', {x} / {den}, 'lat', {y} / {den}))")


def vertices(geom: str) -> str:
    return f"flatten(flatten({geom}))"


def bounding_box(geom: str) -> Column:
    """Extremes over all vertices: struct lon_min, lat_min, lon_max, lat_max."""
    v = vertices(geom)
    return F.expr(f"named_struct('lon_min', array_min(transform({v}, p -> p[0])), "
                  f"'lat_min', array_min(transform({v}, p -> p[1])), "
                  f"'lon_max', array_max(transform({v}, p -> p[0])), "
                  f"'lat_max', array_max(transform({v}, p -> p[1])))")


def contains_point(geom: str, lon: str, lat: str) -> Column:
    """Even-odd ray test over all rings of all polygons.

    An edge (a, b) counts when (a.lat > lat) ≠ (b.lat > lat) and the point is
    left of the edge's crossing.  Holes exclude, islands include, and the
    half-open comparison gives a point on a shared border exactly one owner.
    """
    crossing = (f"(r[i][1] > {lat}) <> (r[i + 1][1] > {lat}) AND "
                f"{lon} < r[i][0] + ({lat} - r[i][1]) * (r[i + 1][0] - r[i][0]) / (r[i + 1][1] - r[i][1])")
    count = (f"aggregate(flatten({geom}), 0, (acc, r) -> acc + "
             f"size(filter({_edges('r')}, i -> CASE WHEN (r[i][1] > {lat}) <> (r[i + 1][1] > {lat}) "
             f"THEN {crossing} ELSE false END)))")
    return F.expr(f"{count} % 2 = 1")


def cells_of_box(box: str, cell: float) -> Column:
    """Grid cells (x, y) of size ``cell`` degrees overlapping a bounding box."""
    return F.expr(
        f"flatten(transform(sequence(CAST(floor({box}.lon_min / {cell}) AS BIGINT), "
        f"CAST(floor({box}.lon_max / {cell}) AS BIGINT)), cx -> transform(sequence("
        f"CAST(floor({box}.lat_min / {cell}) AS BIGINT), CAST(floor({box}.lat_max / {cell}) AS BIGINT)), "
        f"cy -> named_struct('cx', cx, 'cy', cy))))")


def cell_of_point(lon: str, lat: str, cell: float) -> Column:
    return F.expr(f"named_struct('cx', CAST(floor({lon} / {cell}) AS BIGINT), "
                  f"'cy', CAST(floor({lat} / {cell}) AS BIGINT))")


def boundary_edges(geom: str) -> Column:
    """All edges of all rings: structs x0, y0, x1, y1 with x0 <= x1."""
    a, b = "r[i]", "r[i + 1]"
    edge = lambda p, q: f"named_struct('x0', {p}[0], 'y0', {p}[1], 'x1', {q}[0], 'y1', {q}[1])"
    return F.expr(f"flatten(transform(flatten({geom}), r -> transform({_edges('r')}, "
                  f"i -> IF({a}[0] <= {b}[0], {edge(a, b)}, {edge(b, a)}))))")


def cells_of_edge(edge: str, cell: float, margin: float) -> Column:
    """Grid cells (cx, cy) that come within ``margin`` of an edge.

    For each column of cells, only the part of the edge that lies in it counts,
    so a long slanting edge gets the cells along it and not its whole box.
    """
    number = lambda x: f"CAST(floor(({x}) / {cell}D) AS BIGINT)"
    inside = lambda x: f"greatest({edge}.x0, least({edge}.x1, {x}))"
    height = lambda x: (f"({edge}.y0 + ({inside(x)} - {edge}.x0) * ({edge}.y1 - {edge}.y0) / ({edge}.x1 - {edge}.x0))")
    left, right = height(f"cx * {cell}D - {2 * margin}D"), height(f"(cx + 1) * {cell}D + {2 * margin}D")
    ends = f"IF({edge}.x0 = {edge}.x1, array({edge}.y0, {edge}.y1), array({left}, {right}))"
    return F.expr(
        f"flatten(transform(sequence({number(f'{edge}.x0 - {2 * margin}D')}, {number(f'{edge}.x1 + {2 * margin}D')}), "
        f"cx -> transform(array({ends}), ys -> transform(sequence({number(f'array_min(ys) - {2 * margin}D')}, "
        f"{number(f'array_max(ys) + {2 * margin}D')}), cy -> named_struct('cx', cx, 'cy', cy)))[0]))")


def edges_within(a: str, b: str, distance: float) -> Column:
    """Whether two edges cross or come within ``distance`` of each other.

    Edges that don't cross are closest at an end of one of them.
    """
    def near(x: str, y: str, e: str) -> str:
        dx, dy = f"({e}.x1 - {e}.x0)", f"({e}.y1 - {e}.y0)"
        size = f"({dx} * {dx} + {dy} * {dy})"
        t = f"IF({size} = 0, 0D, greatest(0D, least(1D, (({x} - {e}.x0) * {dx} + ({y} - {e}.y0) * {dy}) / {size})))"
        return f"hypot({e}.x0 + {t} * {dx} - {x}, {e}.y0 + {t} * {dy} - {y}) <= {distance}D"

    def sides(e: str, f: str) -> str:
        side = lambda n: f"signum(({e}.x1 - {e}.x0) * ({f}.y{n} - {e}.y0) - ({e}.y1 - {e}.y0) * ({f}.x{n} - {e}.x0))"
        return f"{side(0)} * {side(1)} < 0"

    ends = [near(f"{p}.x{n}", f"{p}.y{n}", e) for p, e in ((a, b), (b, a)) for n in (0, 1)]
    return F.expr(f"({' OR '.join(ends)} OR ({sides(a, b)} AND {sides(b, a)}))")
