"""Boundary files in GeoJSON.

A FeatureCollection with one feature per line is read by several tasks.  Geometries arrive as
Polygon or MultiPolygon; both become MultiPolygon nesting (polygon, ring,
vertex, [lon, lat]), a Polygon wrapped as a one-polygon MultiPolygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"
# Coordinates are read as their raw JSON text, then parsed by geometry type.
FEATURE_FIELDS = ("properties:struct<codigo_ibge:string,nome:string>,"
                  "geometry:struct<type:string,coordinates:string>")
FEATURE = f"struct<{FEATURE_FIELDS}>"


def _rows(features: DataFrame) -> DataFrame:
    g = F.col("geometry")
    geom = (F.when(g["type"] == "Polygon", F.array(F.from_json(g["coordinates"], POLYGON)))
            .when(g["type"] == "MultiPolygon", F.from_json(g["coordinates"], MULTIPOLYGON)))
    return features.select(F.col("properties.codigo_ibge").alias("codigo_ibge"),
                           F.col("properties.nome").alias("nome"), geom.alias("geom"))


def read_feature_collection(spark: SparkSession, path: str, one_per_line: bool = True) -> DataFrame:
    """One row per feature of FeatureCollection documents.

    With ``one_per_line`` (how most tools write large files) each line is parsed
    by itself, so several tasks share a file; a document on a single line works
    as well.  Any other line than a feature or the collection's frame is an
    error.  Set it to false for documents laid out over lines in other ways.
    """
    if not one_per_line:
        doc = spark.read.schema(f"type string, features array<{FEATURE}>").option("multiLine", "true").json(path)
        return _rows(doc.select(F.inline("features")))
    line = F.rtrim(F.trim("value"), F.lit(","))
    frame = line.rlike(r'^(\{[^{}]*"features"\s*:\s*\[|\][^{]*\}|)$')
    lines = spark.read.text(path).where(~frame).select(
        line.alias("line"), F.from_json(line, f"struct<type:string,features:array<{FEATURE}>,{FEATURE_FIELDS}>").alias("doc"))
    single = F.array(F.struct(F.col("doc.properties"), F.col("doc.geometry")))
    features = (F.when(F.col("doc.type") == "Feature", single).when(F.col("doc.features").isNotNull(), F.col("doc.features"))
                .otherwise(F.raise_error(F.concat(F.lit("not a GeoJSON feature: "), F.substring("line", 1, 200)))))
    return _rows(lines.select(F.inline(features)))
