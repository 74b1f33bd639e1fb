import json
import math

import pytest
from frames import assert_same_rows, run_sql
from pyspark.sql import functions as F

from ridelens.functions import geo
from ridelens.operators import geometry as G
from ridelens.plans import geometry


def test_projection_origin_maps_to_its_latitude_and_meridian(spark):
    df = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    lon, lat = geo.inverse_lambert(F.col("x"), F.col("y"))
    row = df.select(lon.alias("lon"), lat.alias("lat")).collect()[0]
    assert row["lat"] == pytest.approx(40 + 10 / 60, abs=1e-9)
    assert row["lon"] == pytest.approx(-74.0, abs=1e-9)


def test_inverse_projection_reproduces_the_published_worked_example(spark):
    # Clarke 1866, parallels 33 and 45 N, origin 23 N 96 W, metres (Snyder 1987, p. 296).
    proj = geo.LambertConic(
        a=6378206.4,
        e2=0.00676866,
        lat1=math.radians(33),
        lat2=math.radians(45),
        lat0=math.radians(23),
        lon0=math.radians(-96),
        false_easting=0.0,
        false_northing=0.0,
        unit=1.0,
    )
    df = spark.createDataFrame([(1894410.9, 1564649.5)], "x double, y double")
    lon, lat = geo.inverse_lambert(F.col("x"), F.col("y"), proj)
    row = df.select(lon.alias("lon"), lat.alias("lat")).collect()[0]
    assert row["lat"] == pytest.approx(35.0, abs=1e-6)
    assert row["lon"] == pytest.approx(-75.0, abs=1e-6)


def _shape(spark, rows):
    return spark.createDataFrame(
        rows, "shape_id int, LocationID int, geometry array<array<array<array<double>>>>"
    )


@pytest.mark.parametrize("reverse", [False, True])
def test_centroid_of_an_l_shape_in_either_winding(spark, reverse):
    ring = [[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    if reverse:
        ring = ring[::-1]
    out = G.centroids(_shape(spark, [(1, 1, [[ring]])]), proj=None).collect()[0]
    assert (out["lon"], out["lat"]) == (pytest.approx(5 / 6), pytest.approx(5 / 6))


def test_centroid_subtracts_holes_and_adds_polygons(spark):
    outer = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    sq1 = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    sq2 = [[2.0, 0.0], [3.0, 0.0], [3.0, 1.0], [2.0, 1.0], [2.0, 0.0]]
    flat = [[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [0.0, 0.0]]
    rows = [(1, 1, [[outer, hole]]), (2, 2, [[sq1], [sq2]]), (3, 3, [[flat]])]
    got = {r["shape_id"]: r for r in G.centroids(_shape(spark, rows), proj=None).collect()}
    assert (got[1]["lon"], got[1]["lat"]) == (pytest.approx(61 / 30), pytest.approx(61 / 30))
    assert (got[2]["lon"], got[2]["lat"]) == (pytest.approx(1.5), pytest.approx(0.5))
    assert got[3]["lon"] is None and got[3]["lat"] is None


@pytest.mark.parametrize(
    "job, sql",
    [
        (geometry.zone_lookup_load, geometry.ZONE_LOOKUP_LOAD_SQL),
        (geometry.weather_daily_load, geometry.WEATHER_DAILY_LOAD_SQL),
        (geometry.zone_catalog, geometry.ZONE_CATALOG_SQL),
        (geometry.distinct_zone_shapes, geometry.DISTINCT_ZONE_SHAPES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_dimension_jobs_match_reference_sql(spark, odd_dir, job, sql):
    got = job(spark, odd_dir)
    expected = run_sql(odd_dir, sql)
    if "geometry" in expected.columns:
        source = spark.read.parquet(f"{odd_dir}/zone_shapes.parquet").select("shape_id", F.col("geometry").alias("g"))
        same = got.join(source, "shape_id").where(F.col("geometry") != F.col("g")).count()
        assert same == 0
        got = got.select("LocationID", "shape_id")
        expected = expected[["LocationID", "shape_id"]]
    assert_same_rows(got, expected)


def test_geojson_features_hold_the_reprojected_first_outline(spark, small_dir):
    features = {r["LocationID"]: json.loads(r["feature"]) for r in geometry.zone_shapes_geojson(spark, small_dir).collect()}
    first = {r["LocationID"]: r["shape_id"] for r in geometry.distinct_zone_shapes(spark, small_dir).collect()}
    assert set(features) == set(first)
    verts = geometry.reproject_zone_shapes(spark, small_dir)
    some = sorted(first)[:5]
    for loc in some:
        f = features[loc]
        assert f["type"] == "Feature" and f["properties"] == {"LocationID": loc}
        assert f["geometry"]["type"] == "MultiPolygon"
        rows = verts.where(F.col("shape_id") == first[loc]).orderBy("polygon", "ring", "vertex").collect()
        flat = [v for poly in f["geometry"]["coordinates"] for ring in poly for v in ring]
        assert len(flat) == len(rows)
        for v, r in zip(flat, rows):
            assert v == [pytest.approx(r["lon"], rel=1e-12), pytest.approx(r["lat"], rel=1e-12)]


def test_airports_match_by_case_sensitive_name(spark, small_dir):
    got = geometry.airport_zones(spark, small_dir)
    expected = run_sql(small_dir, geometry.AIRPORT_SHAPES_SQL)
    assert_same_rows(got.select("shape_id", "LocationID", "Zone"), expected)
    assert all(r["lat"] is None or 40 < r["lat"] < 41.5 for r in got.collect())
