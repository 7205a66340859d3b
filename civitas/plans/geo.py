"""Boundary geometry: centroids and boxes, map-window queries and placing
geocoded public works inside municipality boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.geo import (bounding_box, cell_of_point, cells_of_box, centroid,
                                   contains_point)
from civitas.plans.current import current_works
from civitas.sources.raw import Tables

# Grid cell size (degrees) of the spatial join; a boundary is replicated to
# every cell its box overlaps.
CELL_DEGREES = 0.25


def polygon_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid (holes subtracted) and bounding box of every boundary."""
    m = Tables(spark, tables_dir).municipios.where(F.col("geom").isNotNull())
    g = m.select("codigo_ibge", centroid("geom").alias("c"), bounding_box("geom").alias("b"))
    return g.select("codigo_ibge", F.col("c.lon").alias("centroide_lon"),
                    F.col("c.lat").alias("centroide_lat"), "b.lon_min", "b.lat_min", "b.lon_max",
                    "b.lat_max")


def in_window(df: DataFrame, box_col: str, lon_min: float, lat_min: float, lon_max: float,
              lat_max: float) -> DataFrame:
    """Rows whose box meets the window (edges included): four range predicates."""
    b = F.col(box_col)
    return df.where((b["lon_min"] <= lon_max) & (b["lon_max"] >= lon_min)
                    & (b["lat_min"] <= lat_max) & (b["lat_max"] >= lat_min))


def bbox_filter(spark: SparkSession, tables_dir: str, lon_min: float = -73.0,
                lat_min: float = -33.0, lon_max: float = -72.0, lat_max: float = -32.0) -> DataFrame:
    """Municipalities whose boundary box meets a map window."""
    m = Tables(spark, tables_dir).municipios.where(F.col("geom").isNotNull())
    boxed = m.select("codigo_ibge", "nome", bounding_box("geom").alias("__box"))
    return in_window(boxed, "__box", lon_min, lat_min, lon_max, lat_max).select("codigo_ibge", "nome")


def locate_points(points: DataFrame, boundaries: DataFrame, point_id: str,
                  cell: float = CELL_DEGREES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Containing boundary of every point, the smallest code if several.

    ``points`` has ``point_id``, ``lon``, ``lat`` (and the ``carry``
    columns); ``boundaries`` has ``codigo_ibge`` and ``geom``.  Boundaries
    are replicated to the grid cells their box overlaps and the points are
    left-joined to them on the point's cell, so each point is tested only
    against nearby boundaries and the points are read once.  Cells carry only
    codes; a boundary is attached once a point lies in its box.  A cell crowded
    with points is split by adaptive skew-join handling.  Returns
    ``point_id``, the ``carry`` columns and ``codigo_ibge_localizado`` (null
    if no boundary contains the point).
    """
    b = boundaries.where(F.col("geom").isNotNull()).select(
        F.col("codigo_ibge").alias("__code"), "geom", bounding_box("geom").alias("__box"))
    cells = b.select(F.col("__code").alias("__near"), F.col("__box").alias("__around"),
                     F.explode(cells_of_box("__box", cell)).alias("__cell"))
    p = points.select(point_id, *carry, "lon", "lat", cell_of_point("lon", "lat", cell).alias("__cell"))
    inside = F.when(contains_point("geom", "lon", "lat"), F.col("__code"))
    in_box = F.col("lon").between(F.col("__around.lon_min"), F.col("__around.lon_max")) & F.col("lat").between(
        F.col("__around.lat_min"), F.col("__around.lat_max"))
    near = p.join(cells, "__cell", "left").withColumn("__near", F.when(in_box, F.col("__near")))
    return (near.join(b.select("__code", "geom"), F.col("__near") == F.col("__code"), "left")
            .groupBy(point_id, *carry).agg(F.min(inside).alias("codigo_ibge_localizado")))


def geocoded_works(obras: DataFrame) -> DataFrame:
    w = current_works(obras.select("id_obra_externo", "codigo_ibge", "latitude", "longitude",
                                   "data_carga"))
    return w.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id_obra_externo", "codigo_ibge", F.col("longitude").cast("double").alias("lon"),
        F.col("latitude").cast("double").alias("lat"))


def point_in_polygon(spark: SparkSession, tables_dir: str, cell: float = CELL_DEGREES) -> DataFrame:
    """Municipality whose boundary contains each geocoded work, checked against
    the declared municipality."""
    t = Tables(spark, tables_dir)
    located = locate_points(geocoded_works(t.obras), t.municipios.select("codigo_ibge", "geom"),
                            "id_obra_externo", cell, carry=("codigo_ibge",))
    return located.select(
        "id_obra_externo", "codigo_ibge", "codigo_ibge_localizado",
        F.coalesce(F.col("codigo_ibge_localizado") == F.col("codigo_ibge"), F.lit(False)).alias(
            "coincide"))


# ------------------------------------------------------------ reference SQL

_RINGS_SQL = """
WITH p AS (SELECT codigo_ibge, geom, generate_subscripts(geom, 1) AS pi FROM municipios
           WHERE geom IS NOT NULL),
r AS (SELECT codigo_ibge, pi, geom[pi] AS poly, generate_subscripts(geom[pi], 1) AS ri FROM p),
e AS (SELECT codigo_ibge, pi, ri, poly[ri] AS ring, generate_subscripts(poly[ri], 1) AS vi FROM r),
w AS (SELECT codigo_ibge, pi, ri, ring[vi][1] AS x0, ring[vi][2] AS y0, ring[vi + 1][1] AS x1,
             ring[vi + 1][2] AS y1 FROM e WHERE vi < len(ring))
"""

POLYGON_CENTROID_SQL = _RINGS_SQL + """,
s AS (SELECT codigo_ibge, pi, ri, sum(x0 * y1 - x1 * y0) AS s,
             sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS sx, sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS sy
      FROM w GROUP BY 1, 2, 3),
c AS (SELECT codigo_ibge,
        sum(CASE WHEN s = 0 THEN 0 ELSE (CASE WHEN ri = 1 THEN 1 ELSE -1 END) * abs(s / 2) * (sx / (6 * (s / 2))) END) AS nx,
        sum(CASE WHEN s = 0 THEN 0 ELSE (CASE WHEN ri = 1 THEN 1 ELSE -1 END) * abs(s / 2) * (sy / (6 * (s / 2))) END) AS ny,
        sum((CASE WHEN ri = 1 THEN 1 ELSE -1 END) * abs(s / 2)) AS d
      FROM s GROUP BY 1),
b AS (SELECT codigo_ibge, min(v[1]) AS lon_min, min(v[2]) AS lat_min, max(v[1]) AS lon_max,
             max(v[2]) AS lat_max
      FROM (SELECT codigo_ibge, unnest(flatten(flatten(geom))) AS v FROM municipios WHERE geom IS NOT NULL)
      GROUP BY 1)
SELECT b.codigo_ibge, CASE WHEN c.d <> 0 THEN c.nx / c.d END AS centroide_lon,
       CASE WHEN c.d <> 0 THEN c.ny / c.d END AS centroide_lat, lon_min, lat_min, lon_max, lat_max
FROM b LEFT JOIN c ON b.codigo_ibge = c.codigo_ibge
"""

BBOX_FILTER_SQL = """
WITH b AS (SELECT codigo_ibge, nome, min(v[1]) AS lon_min, min(v[2]) AS lat_min, max(v[1]) AS lon_max,
             max(v[2]) AS lat_max
      FROM (SELECT codigo_ibge, nome, unnest(flatten(flatten(geom))) AS v FROM municipios
            WHERE geom IS NOT NULL) GROUP BY 1, 2)
SELECT codigo_ibge, nome FROM b
WHERE lon_min <= -72.0 AND lon_max >= -73.0 AND lat_min <= -32.0 AND lat_max >= -33.0
"""

POINT_IN_POLYGON_SQL = _RINGS_SQL + """,
pts AS (SELECT id_obra_externo, codigo_ibge, CAST(longitude AS DOUBLE) AS lon,
               CAST(latitude AS DOUBLE) AS lat
        FROM (SELECT *, row_number() OVER (PARTITION BY id_obra_externo ORDER BY data_carga DESC) AS rn
              FROM obras) WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
hits AS (SELECT pts.id_obra_externo, w.codigo_ibge AS m, count(*) AS n
         FROM pts JOIN w ON (w.y0 > pts.lat) <> (w.y1 > pts.lat)
           AND pts.lon < w.x0 + (pts.lat - w.y0) * (w.x1 - w.x0) / (w.y1 - w.y0)
         GROUP BY 1, 2),
inside AS (SELECT id_obra_externo, min(m) AS loc FROM hits WHERE n % 2 = 1 GROUP BY 1)
SELECT pts.id_obra_externo, pts.codigo_ibge, inside.loc AS codigo_ibge_localizado,
       coalesce(inside.loc = pts.codigo_ibge, false) AS coincide
FROM pts LEFT JOIN inside ON pts.id_obra_externo = inside.id_obra_externo
"""
