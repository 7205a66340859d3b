"""Municipalities beside those that they border.

Shared borders need not share vertices, so neighbours are found by distance:
every edge of a boundary is listed in the grid cells that it passes, and edges
of different municipalities are only compared within a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.geo import boundary_edges, cells_of_edge, edges_within
from civitas.plans.marts import MUNICIPALITY_PROFILE_SQL, municipality_profile
from civitas.sources.raw import Tables

#: Boundaries at most so many degrees apart touch.
TOUCHING_DEGREES = 0.00001
#: Grid cell size (degrees): a few kilometres, so that a cell holds few edges of a detailed boundary.
CELL_DEGREES = 0.05


def bordering_pairs(boundaries: DataFrame, tolerance: float = TOUCHING_DEGREES, cell: float = CELL_DEGREES) -> DataFrame:
    """Pairs of municipalities whose boundaries come within ``tolerance`` degrees.

    ``boundaries`` has ``codigo_ibge`` and ``geom``.  Returns ``codigo_ibge`` and
    ``vizinho``, each pair in both directions.  Null boundaries have no neighbours.
    """
    edges = boundaries.where(F.col("geom").isNotNull()).select("codigo_ibge", F.explode(boundary_edges("geom")).alias("edge"))
    near = edges.select("codigo_ibge", "edge", F.explode(cells_of_edge("edge", cell, tolerance)).alias("cell"))
    a, b = near.alias("a"), near.alias("b")
    pairs = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.codigo_ibge") < F.col("b.codigo_ibge"))
                   & edges_within("a.edge", "b.edge", tolerance)).select(
        F.col("a.codigo_ibge").alias("codigo_ibge"), F.col("b.codigo_ibge").alias("vizinho")).distinct()
    both = F.array(F.struct("codigo_ibge", "vizinho"), F.struct(F.col("vizinho").alias("codigo_ibge"), F.col("codigo_ibge").alias("vizinho")))
    return pairs.select(F.inline(both))


def neighbour_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per head and human development of each municipality with a boundary,
    beside the plain means of the municipalities that it borders."""
    boundaries = Tables(spark, tables_dir).municipios.where(F.col("geom").isNotNull()).select("codigo_ibge", "geom")
    profile = municipality_profile(spark, tables_dir).select("codigo_ibge", "pib_per_capita", "idhm").join(
        boundaries.select("codigo_ibge"), "codigo_ibge", "left_semi")
    # A quotient of decimals keeps enough places to round only once, unlike avg.
    mean = lambda c, scale: F.round(F.sum(c) / F.when(F.count(c) > 0, F.count(c)).cast("decimal(10,0)"), scale)
    around = (bordering_pairs(boundaries).join(profile.withColumnRenamed("codigo_ibge", "vizinho"), "vizinho")
              .groupBy("codigo_ibge").agg(F.count("*").alias("vizinhos"),
                                          mean("pib_per_capita", 2).cast("decimal(12,2)").alias("pib_per_capita_vizinhos"),
                                          mean("idhm", 4).cast("decimal(5,4)").alias("idhm_vizinhos")))
    return profile.join(around, "codigo_ibge", "left").select(
        "codigo_ibge", F.coalesce("vizinhos", F.lit(0)).cast("long").alias("vizinhos"), "pib_per_capita",
        "pib_per_capita_vizinhos", "idhm", "idhm_vizinhos")


#: Compares every vertex with every edge, and every two edges that may cross.
NEIGHBOUR_COMPARISON_SQL = f"""
WITH profile AS ({MUNICIPALITY_PROFILE_SQL}),
rings AS (SELECT codigo_ibge, unnest(flatten(geom)) AS ring FROM municipios WHERE geom IS NOT NULL),
places AS (SELECT codigo_ibge, ring, unnest(range(1, len(ring))) AS i FROM rings),
edges AS (SELECT codigo_ibge, ring[i][1] AS x0, ring[i][2] AS y0, ring[i + 1][1] AS x1, ring[i + 1][2] AS y1 FROM places),
feet AS (
  SELECT p.codigo_ibge AS a, e.codigo_ibge AS b, p.x0 AS px, p.y0 AS py, e.x0, e.y0, e.x1, e.y1,
         CASE WHEN e.x0 = e.x1 AND e.y0 = e.y1 THEN 0 ELSE greatest(0, least(1,
           ((p.x0 - e.x0) * (e.x1 - e.x0) + (p.y0 - e.y0) * (e.y1 - e.y0)) / ((e.x1 - e.x0) ** 2 + (e.y1 - e.y0) ** 2))) END AS t
  FROM edges p JOIN edges e ON p.codigo_ibge <> e.codigo_ibge),
crossing AS (
  SELECT p.codigo_ibge AS a, q.codigo_ibge AS b FROM edges p JOIN edges q ON p.codigo_ibge <> q.codigo_ibge
  WHERE ((p.x1 - p.x0) * (q.y0 - p.y0) - (p.y1 - p.y0) * (q.x0 - p.x0) > 0) <> ((p.x1 - p.x0) * (q.y1 - p.y0) - (p.y1 - p.y0) * (q.x1 - p.x0) > 0)
    AND ((q.x1 - q.x0) * (p.y0 - q.y0) - (q.y1 - q.y0) * (p.x0 - q.x0) > 0) <> ((q.x1 - q.x0) * (p.y1 - q.y0) - (q.y1 - q.y0) * (p.x1 - q.x0) > 0)),
close AS (SELECT a, b FROM feet WHERE sqrt((x0 + t * (x1 - x0) - px) ** 2 + (y0 + t * (y1 - y0) - py) ** 2) <= {TOUCHING_DEGREES:f}
          UNION SELECT a, b FROM crossing),
pairs AS (SELECT a, b FROM close UNION SELECT b, a FROM close),
around AS (SELECT a, count(*) AS n, sum(pib_per_capita) AS pib, count(pib_per_capita) AS n_pib, sum(idhm) AS idhm, count(idhm) AS n_idhm
           FROM pairs JOIN profile ON b = codigo_ibge GROUP BY a)
SELECT p.codigo_ibge, coalesce(n, 0) AS vizinhos, p.pib_per_capita,
       -- Whole units of the last place, halves rounded up.
       CAST((2 * CAST(pib * 100 AS HUGEINT) + n_pib) // nullif(2 * n_pib, 0) AS DECIMAL(18, 0)) * 0.01 AS pib_per_capita_vizinhos,
       p.idhm, CAST((2 * CAST(around.idhm * 10000 AS HUGEINT) + n_idhm) // nullif(2 * n_idhm, 0) AS DECIMAL(18, 0)) * 0.0001 AS idhm_vizinhos
FROM profile p LEFT JOIN around ON a = p.codigo_ibge
WHERE p.codigo_ibge IN (SELECT codigo_ibge FROM municipios WHERE geom IS NOT NULL)
"""
