"""Zone metrics, rankings, fleet ratios and map layers of cleaned trips.

Cleaned trips are reduced to one row per pickup zone before any zone data is
attached: trips of zones without an outline are dropped at that level, and
outlines never travel with trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.feeds import Feed
from ridelens.operators import geometry, zones
from ridelens.plans.cleaning import (
    RIDESHARE_CLEAN_SQL,
    TAXI_CLEAN_SQL,
    Published,
    cleaned_trips,
)
from ridelens.plans.sqltext import with_views
from ridelens.session import new_output_folder
from ridelens.sources import sinks, tables

TIP_NAMES = {"taxi": "tip_amount", "rideshare": "tips"}


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_shapes(spark, tables.table_path(data_dir, "zone_shapes"))


def shaped_zone_sums(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    """Per pickup zone sums of cleaned trips, for zones that have an outline."""
    per_zone = zones.zone_sums(cleaned_trips(spark, data_dir, feed, cleaned=cleaned), feed.tip_column, feed is feeds.RIDESHARE)
    return zones.keep_shaped_zones(per_zone, _shapes(spark, data_dir))


def zone_metrics(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    per_zone = shaped_zone_sums(spark, data_dir, feed, cleaned=cleaned)
    return zones.weighted_zone_metrics(per_zone, TIP_NAMES[feed.name], feed is feeds.RIDESHARE)


def taxi_zone_metrics(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per pickup zone: taxi trips, earnings, tips, trip share and trip-weighted figures."""
    return zone_metrics(spark, data_dir, feeds.TAXI, cleaned=cleaned)


def rideshare_zone_metrics(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per pickup zone: rideshare trips, earnings, tips, shares, weighted figures and mean wait."""
    return zone_metrics(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned)


TAXI_TOP_METRICS = ("proportion_of_total_amount", "proportion_of_tip_amount", "total_trips")
RIDESHARE_TOP_METRICS = ("proportion_of_total_amount", "proportion_of_tips", "total_trips", "avg_waiting_time")


def taxi_top_zones(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Five leading taxi pickup zones by weighted earnings, weighted tips and trips."""
    return zones.top_k_per_metric(taxi_zone_metrics(spark, data_dir, cleaned=cleaned), TAXI_TOP_METRICS, 5)


def rideshare_top_zones(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Five leading rideshare pickup zones by weighted earnings, weighted tips, trips and wait."""
    return zones.top_k_per_metric(rideshare_zone_metrics(spark, data_dir, cleaned=cleaned), RIDESHARE_TOP_METRICS, 5)


def taxi_top_earning_zones(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """The five pickup zones with the highest trip-weighted taxi earnings after cleaning, named."""
    metrics = taxi_zone_metrics(spark, data_dir, cleaned=cleaned)
    top = zones.top_k_rows(metrics, "proportion_of_total_amount", 5)
    lookup = tables.read_zone_lookup(spark, tables.table_path(data_dir, "taxi_zones")).select(
        F.col("LocationID").alias("PULocationID"), "Zone"
    )
    out = top.join(F.broadcast(lookup), "PULocationID", "left").select(
        "rank", "PULocationID", "Zone", "total_trips", "total_amount", "proportion_of_total_amount"
    )
    return out.orderBy("rank")


def taxi_fleet_ratios(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Fleet-wide taxi ratios of sums over trips of zones with an outline."""
    return zones.fleet_ratios(shaped_zone_sums(spark, data_dir, feeds.TAXI, cleaned=cleaned), with_waiting=False)


def rideshare_fleet_ratios(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Fleet-wide rideshare ratios of sums, plus the mean waiting time."""
    return zones.fleet_ratios(shaped_zone_sums(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), with_waiting=True)


def fleet_comparison(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Taxi and rideshare fleet ratios side by side on all cleaned, unsampled trips."""
    taxi = taxi_fleet_ratios(spark, data_dir, cleaned=cleaned).select(
        F.lit("taxi").alias("feed"), "*", F.lit(None).cast("double").alias("avg_waiting_time")
    )
    ride = rideshare_fleet_ratios(spark, data_dir, cleaned=cleaned).select(F.lit("rideshare").alias("feed"), "*")
    return taxi.unionByName(ride)


def monthly_fleet_comparison(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per feed and month: volumes, revenue and ratio-of-sums efficiency figures."""
    parts = []
    for feed in (feeds.TAXI, feeds.RIDESHARE):
        agg = cleaned_trips(spark, data_dir, feed, cleaned=cleaned).groupBy("month").agg(
            F.count(F.lit(1)).alias("_trips"),
            F.sum("total_amount").alias("_amount"),
            F.sum("trip_distance").alias("_miles"),
            F.sum(feed.tip_column).alias("_tips"),
        )
        ratios = zones.ratio_columns(F.col("_trips"), with_waiting=False)
        parts.append(
            agg.select(
                F.lit(feed.name).alias("feed"),
                "month",
                F.col("_trips").alias("trips"),
                F.col("_amount").alias("total_amount"),
                F.col("_miles").alias("trip_distance"),
                F.col("_tips").alias("tips"),
                *ratios[1:],
            )
        )
    return parts[0].unionByName(parts[1])


def _map_layers(spark: SparkSession, data_dir: str, feed: Feed, layers: dict[str, str], cleaned: Published | None = None) -> DataFrame:
    """Every outlined zone with its metrics and a six-class shade per metric; GeoJSON per layer."""
    # One row per zone: computed once, then shared by the returned table and every layer.
    metrics = zones.kept_table(zone_metrics(spark, data_dir, feed, cleaned=cleaned))
    first = geometry.distinct_zone_shapes(_shapes(spark, data_dir))
    bound = first.select("LocationID").join(
        metrics.withColumnRenamed("PULocationID", "LocationID"), "LocationID", "left"
    )
    classed = bound.select(
        "LocationID",
        *layers.keys(),
        *[zones.equal_width_class(metric).alias(cls) for metric, cls in layers.items()],
    )
    classed = zones.kept_table(classed)
    out_dir = new_output_folder(spark, f"{feed.name}_zone_map_layers")
    layer_rows = first.join(classed, "LocationID", "inner")
    for metric, cls in layers.items():
        features = geometry.geojson_features(layer_rows, properties=[metric, cls])
        sinks.write_text_lines(features, f"{out_dir}/{metric}", "feature")
    return classed


def taxi_zone_map_layers(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Taxi trips, earnings and tips bound to every zone outline with six-class shading."""
    layers = {
        "total_trips": "trips_class",
        "proportion_of_total_amount": "earnings_class",
        "proportion_of_tip_amount": "tips_class",
    }
    return _map_layers(spark, data_dir, feeds.TAXI, layers, cleaned=cleaned)


def rideshare_zone_map_layers(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Rideshare trips, earnings, tips and waiting bound to every zone outline, six classes each."""
    layers = {
        "total_trips": "trips_class",
        "proportion_of_total_amount": "earnings_class",
        "proportion_of_tips": "tips_class",
        "avg_waiting_time": "waiting_class",
    }
    return _map_layers(spark, data_dir, feeds.RIDESHARE, layers, cleaned=cleaned)


# ---------------------------------------------------------------------------
# Reference SQL

_ZONE_SUMS_BODY = """
SELECT PULocationID, count(*) AS total_trips, sum(total_amount) AS total_amount,
  sum({tip}) AS tips, sum(trip_distance) AS trip_distance, {wait} AS waiting_time
FROM clean WHERE PULocationID IN (SELECT LocationID FROM zone_shapes)
GROUP BY PULocationID
"""
_TAXI_ZONE_SUMS = _ZONE_SUMS_BODY.format(tip="tip_amount", wait="NULL")
_RIDESHARE_ZONE_SUMS = _ZONE_SUMS_BODY.format(tip="tips", wait="sum(waiting_time)")

TAXI_ZONE_METRICS_SQL = with_views(
    {"clean": TAXI_CLEAN_SQL, "z": _TAXI_ZONE_SUMS},
    """
SELECT PULocationID, total_trips, total_amount, tips AS tip_amount,
  total_trips / (SELECT sum(total_trips) FROM z) AS trip_share,
  total_amount * (total_trips / (SELECT sum(total_trips) FROM z)) AS proportion_of_total_amount,
  tips * (total_trips / (SELECT sum(total_trips) FROM z)) AS proportion_of_tip_amount
FROM z
""",
)

RIDESHARE_ZONE_METRICS_SQL = with_views(
    {"clean": RIDESHARE_CLEAN_SQL, "z": _RIDESHARE_ZONE_SUMS},
    """
SELECT PULocationID, total_trips, total_amount, tips,
  total_trips / (SELECT sum(total_trips) FROM z) AS trip_share,
  total_amount * (total_trips / (SELECT sum(total_trips) FROM z)) AS proportion_of_total_amount,
  tips * (total_trips / (SELECT sum(total_trips) FROM z)) AS proportion_of_tips,
  waiting_time / total_trips AS avg_waiting_time
FROM z
""",
)


def _top_sql(metrics_sql: str, metric_names: tuple[str, ...]) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, PULocationID, CAST({m} AS DOUBLE) AS value FROM m" for m in metric_names
    )
    return with_views(
        {"m": metrics_sql, "u": unions},
        """
SELECT metric, CAST(rank AS INTEGER) AS rank, PULocationID, value FROM (
  SELECT metric, PULocationID, value,
    row_number() OVER (PARTITION BY metric ORDER BY value DESC, PULocationID) AS rank
  FROM u WHERE value IS NOT NULL
) r WHERE rank <= 5
""",
    )


TAXI_TOP_ZONES_SQL = _top_sql(TAXI_ZONE_METRICS_SQL, TAXI_TOP_METRICS)
RIDESHARE_TOP_ZONES_SQL = _top_sql(RIDESHARE_ZONE_METRICS_SQL, RIDESHARE_TOP_METRICS)

TAXI_TOP_EARNING_ZONES_SQL = with_views(
    {"m": TAXI_ZONE_METRICS_SQL},
    """
SELECT CAST(rank AS INTEGER) AS rank, PULocationID, Zone, total_trips, total_amount, proportion_of_total_amount
FROM (
  SELECT m.*, z.Zone,
    row_number() OVER (ORDER BY proportion_of_total_amount DESC, PULocationID) AS rank
  FROM m LEFT JOIN taxi_zones z ON z.LocationID = m.PULocationID
) r WHERE rank <= 5
""",
)

_RATIOS_SELECT = """
  CAST(sum(total_trips) AS BIGINT) AS trips,
  sum(total_amount) / nullif(sum(trip_distance), 0) AS fare_per_miles,
  sum(total_amount) / nullif(sum(total_trips), 0) AS fare_per_trips,
  sum(tips) / nullif(sum(total_trips), 0) AS tips_per_trips,
  sum(tips) / nullif(sum(trip_distance), 0) AS tips_per_miles,
  sum(trip_distance) / nullif(sum(total_trips), 0) AS miles_per_trips
"""
TAXI_FLEET_RATIOS_SQL = with_views(
    {"clean": TAXI_CLEAN_SQL, "z": _TAXI_ZONE_SUMS}, f"SELECT {_RATIOS_SELECT} FROM z"
)
RIDESHARE_FLEET_RATIOS_SQL = with_views(
    {"clean": RIDESHARE_CLEAN_SQL, "z": _RIDESHARE_ZONE_SUMS},
    f"SELECT {_RATIOS_SELECT}, sum(waiting_time) / nullif(sum(total_trips), 0) AS avg_waiting_time FROM z",
)
FLEET_COMPARISON_SQL = with_views(
    {"t": TAXI_FLEET_RATIOS_SQL, "r": RIDESHARE_FLEET_RATIOS_SQL},
    """
SELECT 'taxi' AS feed, *, CAST(NULL AS DOUBLE) AS avg_waiting_time FROM t
UNION ALL
SELECT 'rideshare' AS feed, * FROM r
""",
)

_MONTHLY_BODY = """
SELECT '{feed}' AS feed, month, count(*) AS trips, sum(total_amount) AS total_amount,
  sum(trip_distance) AS trip_distance, sum({tip}) AS tips,
  sum(total_amount) / nullif(sum(trip_distance), 0) AS fare_per_miles,
  sum(total_amount) / count(*) AS fare_per_trips,
  sum({tip}) / count(*) AS tips_per_trips,
  sum({tip}) / nullif(sum(trip_distance), 0) AS tips_per_miles,
  sum(trip_distance) / count(*) AS miles_per_trips
FROM {src} GROUP BY month
"""
MONTHLY_FLEET_COMPARISON_SQL = with_views(
    {"tc": TAXI_CLEAN_SQL, "rc": RIDESHARE_CLEAN_SQL},
    _MONTHLY_BODY.format(feed="taxi", tip="tip_amount", src="tc")
    + " UNION ALL "
    + _MONTHLY_BODY.format(feed="rideshare", tip="tips", src="rc"),
)


def _layers_sql(metrics_sql: str, layers: dict[str, str]) -> str:
    metric_cols = ", ".join(layers)
    classes = ", ".join(
        f"""CAST(CASE WHEN {m} IS NULL THEN NULL
          WHEN max({m}) OVER () = min({m}) OVER () THEN 0
          ELSE least(floor((CAST({m} AS DOUBLE) - min({m}) OVER ()) * 6
            / (max({m}) OVER () - min({m}) OVER ())), 5) END AS INTEGER) AS {c}"""
        for m, c in layers.items()
    )
    return with_views(
        {"m": metrics_sql, "s": "SELECT DISTINCT LocationID FROM zone_shapes"},
        f"""
SELECT s.LocationID, {metric_cols}, {classes}
FROM s LEFT JOIN m ON m.PULocationID = s.LocationID
""",
    )


TAXI_ZONE_MAP_LAYERS_SQL = _layers_sql(
    TAXI_ZONE_METRICS_SQL,
    {"total_trips": "trips_class", "proportion_of_total_amount": "earnings_class", "proportion_of_tip_amount": "tips_class"},
)
RIDESHARE_ZONE_MAP_LAYERS_SQL = _layers_sql(
    RIDESHARE_ZONE_METRICS_SQL,
    {
        "total_trips": "trips_class",
        "proportion_of_total_amount": "earnings_class",
        "proportion_of_tips": "tips_class",
        "avg_waiting_time": "waiting_class",
    },
)
