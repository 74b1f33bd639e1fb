"""Zone outline operators: first record per zone, vertex reprojection,
area-weighted centroids and GeoJSON features.

Zone outlines are a small dimension (one row per shape record); every step is
still a Spark job so that the same code serves any number of outlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import geo


def distinct_zone_shapes(shapes: DataFrame) -> DataFrame:
    """One outline per LocationID: the record with the smallest shape_id."""
    return shapes.groupBy("LocationID").agg(
        F.min("shape_id").alias("shape_id"),
        F.min_by("geometry", "shape_id").alias("geometry"),
    )


def zone_catalog(zones: DataFrame, shapes: DataFrame) -> DataFrame:
    """Inner join of lookup and shape records: one row per record, names from the lookup."""
    return shapes.select("shape_id", "LocationID").join(zones, "LocationID", "inner").select(
        "shape_id", "LocationID", "Borough", "Zone", "service_zone"
    )


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """One row per stored vertex: shape_id, polygon, ring, vertex (0-based), x, y."""
    polys = shapes.select("shape_id", F.posexplode("geometry").alias("polygon", "_poly"))
    rings = polys.select("shape_id", "polygon", F.posexplode("_poly").alias("ring", "_ring"))
    verts = rings.select("shape_id", "polygon", "ring", F.posexplode("_ring").alias("vertex", "_v"))
    return verts.select(
        "shape_id", "polygon", "ring", "vertex", F.col("_v")[0].alias("x"), F.col("_v")[1].alias("y")
    )


def reproject_vertices(shapes: DataFrame, proj: geo.LambertConic = geo.NY_LONG_ISLAND_FEET) -> DataFrame:
    """Every vertex converted to longitude and latitude in degrees."""
    v = shape_vertices(shapes)
    lon, lat = geo.inverse_lambert(F.col("x"), F.col("y"), proj)
    return v.select("shape_id", "polygon", "ring", "vertex", lon.alias("lon"), lat.alias("lat"))


def centroids(shapes: DataFrame, proj: geo.LambertConic | None = geo.NY_LONG_ISLAND_FEET) -> DataFrame:
    """Area-weighted planar centroid of each shape, as (lat, lon).

    With ``proj`` the vertices are first converted to degrees and lon, lat are
    treated as planar x, y; with ``proj=None`` the stored coordinates are used.
    The first ring of a polygon counts positive and later rings (holes)
    negative, whatever their winding. Zero total area gives nulls.
    """
    geometry = geo.reproject_geometry(F.col("geometry"), proj) if proj is not None else F.col("geometry")
    placed = shapes.select("shape_id", "LocationID", geometry.alias("_geometry"))
    placed = placed.withColumn("_origin", F.get(F.get(F.get("_geometry", F.lit(0)), F.lit(0)), F.lit(0)))
    polys = placed.select("shape_id", "LocationID", "_origin", F.posexplode("_geometry").alias("polygon", "_poly"))
    rings = polys.select("shape_id", "LocationID", "_origin", F.posexplode("_poly").alias("ring", "_ring"))
    moments = geo.ring_moments(F.col("_ring"), F.col("_origin")).alias("_m")
    m = rings.select("shape_id", "LocationID", "_origin", "ring", moments)
    outer = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    factor = F.when(F.col("_m.area") > 0, outer).when(F.col("_m.area") < 0, -outer).otherwise(F.lit(0.0))
    sums = m.groupBy("shape_id", "LocationID", "_origin").agg(
        F.sum(F.col("_m.area") * factor).alias("_a"),
        F.sum(F.col("_m.mx") * factor).alias("_mx"),
        F.sum(F.col("_m.my") * factor).alias("_my"),
    )
    return sums.select(
        "shape_id",
        "LocationID",
        (F.col("_origin")[1] + F.try_divide(F.col("_my"), F.col("_a"))).alias("lat"),
        (F.col("_origin")[0] + F.try_divide(F.col("_mx"), F.col("_a"))).alias("lon"),
    )


def geojson_features(shapes: DataFrame, proj: geo.LambertConic | None = geo.NY_LONG_ISLAND_FEET, properties=None) -> DataFrame:
    """``LocationID`` and ``feature``: a GeoJSON Feature per outline, MultiPolygon in [lon, lat].

    ``properties`` optionally adds columns of ``shapes`` to the feature's
    properties (e.g. a map layer's value and class).
    """
    geometry = geo.reproject_geometry(F.col("geometry"), proj) if proj is not None else F.col("geometry")
    props = [F.col("LocationID")] + [F.col(p) for p in (properties or [])]
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(*props).alias("properties"),
            F.struct(F.lit("MultiPolygon").alias("type"), geometry.alias("coordinates")).alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )
    return shapes.select("LocationID", feature.alias("feature"))
