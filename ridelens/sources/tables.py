"""Readers for the landing trip files and the three dimensions.

Every reader declares its schema. Parquet, CSV and JSON inputs are accepted;
the format follows the path's extension unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.feeds import Feed
from ridelens.sources import reconcile, schemas

# The month of a landing file: the last path segment that ends in a four-digit year and two-digit
# month plus file extensions, e.g. …/2023-06.parquet, …/yellow_2023-06.parquet/part-0.parquet.
MONTH_IN_FILE_PATH = r".*/[^/]*?(\d{4}-\d{2})(?:\.[A-Za-z0-9]+)*(?:/|$)"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _format_of(path: str, file_format: str | None) -> str:
    if file_format:
        return file_format
    ext = os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")
    return {"csv": "csv", "json": "json", "geojson": "json", "orc": "orc"}.get(ext, "parquet")


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Read a file or folder in any Spark format, with a declared schema when given."""
    fmt = _format_of(path, file_format)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
        if schema is None:
            reader = reader.option("inferSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_landing(spark: SparkSession, path: str, feed: Feed, file_format: str | None = None) -> DataFrame:
    """Landing trips of every month under ``path`` with the feed's declared schema.

    One scan covers all monthly files. When neither the files nor ``month=``
    folders carry a ``month`` column, every file below ``path`` is read and
    the month is taken from its path (``…/2023-06.parquet``, a file or a
    folder of part files). Monthly Parquet files may store a column in
    different types or spell its name in different case; one scan then covers
    the files of each set of types.
    """
    fmt = _format_of(path, file_format)
    if fmt != "parquet":
        df = read_table(spark, path, feed.landing_schema, fmt)
        return df.select(*[f.name for f in feed.landing_schema.fields])
    found = reconcile.merged_schema(spark, [path])
    if found is not None and "month" not in found.fieldNames():
        found = reconcile.merged_schema(spark, [path], any_depth=True)
    if found is None or not _stored_as(found, feed.landing_schema):
        return reconcile.read_reconciled(spark, path, feed.landing_schema, MONTH_IN_FILE_PATH)
    if "month" in found.fieldNames():
        df = read_table(spark, path, feed.landing_schema, fmt)
    else:
        # Month folders or files named YYYY-MM: read every file below the path.
        df = spark.read.format(fmt).schema(feed.landing_schema).option("recursiveFileLookup", True).load(path)
        df = df.withColumn("month", F.regexp_extract(F.col("_metadata.file_path"), MONTH_IN_FILE_PATH, 1))
    return df.select(*[f.name for f in feed.landing_schema.fields])


def _stored_as(found: T.StructType, declared: T.StructType) -> bool:
    """Whether every declared column that the files have is stored in its declared type.

    A ``month=2023-06`` folder name may be taken for a date, which the declared schema sets right.
    """
    types = {f.name.lower(): f.dataType for f in found.fields if f.name != "month"}
    return all(types.get(f.name.lower(), f.dataType) == f.dataType for f in declared.fields)


def read_zone_lookup(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Zone lookup: LocationID, Borough, Zone, service_zone; text kept exactly as stored."""
    return read_table(spark, path, schemas.ZONE_LOOKUP, file_format).select(
        *[f.name for f in schemas.ZONE_LOOKUP.fields]
    )


def read_weather(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Daily weather: the date and the three values used to enrich trips."""
    return read_table(spark, path, schemas.DAILY_WEATHER, file_format).select(
        "datetime", "temp", "humidity", "precip"
    )


def read_zone_shapes(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Zone outlines as nested arrays: polygons, rings, vertices ``[x, y]``.

    GeoJSON feature files are accepted too: each feature's ``properties``
    supply ``shape_id`` and ``LocationID``, and a Polygon is wrapped into a
    one-polygon MultiPolygon so both geometry types share one column type.
    """
    fmt = _format_of(path, file_format)
    if fmt != "json":
        return read_table(spark, path, schemas.ZONE_SHAPES, fmt).select(
            *[f.name for f in schemas.ZONE_SHAPES.fields]
        )
    feature = T.StructType(
        [
            T.StructField(
                "properties",
                T.StructType(
                    [
                        T.StructField("shape_id", T.IntegerType()),
                        T.StructField("LocationID", T.IntegerType()),
                        T.StructField("zone", T.StringType()),
                        T.StructField("borough", T.StringType()),
                    ]
                ),
            ),
            T.StructField(
                "geometry",
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("coordinates", T.StringType()),
                    ]
                ),
            ),
        ]
    )
    raw = spark.read.schema(feature).json(path)
    polygon = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
    coords = F.col("geometry.coordinates")
    geometry = F.when(
        F.col("geometry.type") == "Polygon", F.array(F.from_json(coords, polygon))
    ).otherwise(F.from_json(coords, schemas.GEOMETRY))
    return raw.select(
        F.col("properties.shape_id").alias("shape_id"),
        F.col("properties.LocationID").alias("LocationID"),
        F.col("properties.zone").alias("zone"),
        F.col("properties.borough").alias("borough"),
        geometry.alias("geometry"),
    )
