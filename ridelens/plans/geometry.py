"""Zone geometry jobs: lookup joined to outlines, one outline per zone,
reprojected vertices, centroids, airport markers and GeoJSON features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import geometry
from ridelens.plans.sqltext import with_views
from ridelens.session import new_output_folder
from ridelens.sources import sinks, tables

# Text that marks an airport zone name; matched case-sensitively anywhere in the name.
AIRPORT_MARK = "Airport"


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_shapes(spark, tables.table_path(data_dir, "zone_shapes"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_lookup(spark, tables.table_path(data_dir, "taxi_zones"))


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup read with its declared schema, values unchanged."""
    return _zones(spark, data_dir)


def weather_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather rows (repeated days kept): date, temperature, humidity, precipitation."""
    return tables.read_weather(spark, tables.table_path(data_dir, "daily_weather"))


def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outline record whose zone is in the lookup, with the lookup's names."""
    return geometry.zone_catalog(_zones(spark, data_dir), _shapes(spark, data_dir))


def distinct_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first outline record (smallest shape_id) of each zone."""
    return geometry.distinct_zone_shapes(_shapes(spark, data_dir))


def reproject_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outline vertex in longitude and latitude degrees."""
    return geometry.reproject_vertices(_shapes(spark, data_dir))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid of each outline record after reprojection, as (lat, lon)."""
    return geometry.centroids(_shapes(spark, data_dir))


def airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline records of zones named as airports, with their centroids for map markers."""
    catalog = zone_catalog(spark, data_dir).where(F.col("Zone").contains(AIRPORT_MARK))
    cents = geometry.centroids(_shapes(spark, data_dir)).select("shape_id", "lat", "lon")
    return catalog.join(cents, "shape_id", "left").select("shape_id", "LocationID", "Zone", "lat", "lon")


def zone_shapes_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON Feature per zone (its first outline, in degrees), also written as text lines."""
    features = geometry.geojson_features(geometry.distinct_zone_shapes(_shapes(spark, data_dir)))
    out = new_output_folder(spark, "zone_shapes_geojson")
    sinks.write_text_lines(features, out, "feature")
    return features


# ---------------------------------------------------------------------------
# Reference SQL (the vertex arithmetic has no SQL form here; it is checked
# against known control points and hand-computed centroids in the tests)

ZONE_LOOKUP_LOAD_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"
WEATHER_DAILY_LOAD_SQL = "SELECT datetime, temp, humidity, precip FROM daily_weather"
ZONE_CATALOG_SQL = """
SELECT s.shape_id, s.LocationID, z.Borough, z.Zone, z.service_zone
FROM zone_shapes s JOIN taxi_zones z ON z.LocationID = s.LocationID
"""
DISTINCT_ZONE_SHAPES_SQL = """
SELECT LocationID, shape_id, geometry FROM (
  SELECT LocationID, shape_id, geometry,
    row_number() OVER (PARTITION BY LocationID ORDER BY shape_id) AS rn
  FROM zone_shapes
) s WHERE rn = 1
"""
AIRPORT_SHAPES_SQL = with_views(
    {"c": ZONE_CATALOG_SQL},
    "SELECT shape_id, LocationID, Zone FROM c WHERE position('Airport' IN Zone) > 0",
)
