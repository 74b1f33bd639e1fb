"""Hourly demand per zone and a forecast of it a week ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.operators import regression
from ridelens.operators.filters import zone_ids
from ridelens.operators.sets import union_all
from ridelens.plans.cleaning import Published, cleaned_trips
from ridelens.session import kept
from ridelens.sources import tables

# The hours counted, the first one with four earlier weeks, and the first one to forecast.
FIRST_HOUR, END_HOUR = "2023-06-01 00:00:00", "2023-12-01 00:00:00"
FIT_START, TEST_START = "2023-06-29 00:00:00", feeds.MODEL_TEST_START
# Hours back to the same hour one to four weeks before.
LAGS = (168, 336, 504, 672)


def _instant(text: str) -> F.Column:
    return F.lit(text).cast("timestamp_ntz")


def hourly_demand(trips: DataFrame, zones: DataFrame, first: str = FIRST_HOUR, end: str = END_HOUR) -> DataFrame:
    """Pickups per lookup zone and hour (LocationID, pickup_hour, trips), with 0 for hours without any."""
    hours = F.sequence(_instant(first), _instant(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = zone_ids(zones).select(F.col("_zone_id").alias("LocationID"), F.explode(hours).alias("pickup_hour"))
    counts = trips.groupBy(F.col("PULocationID").alias("LocationID"), F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return grid.join(counts, ["LocationID", "pickup_hour"], "left").fillna(0, ["trips"])


def forecasts(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Every feed, zone and hour of the test period with its demand, the forecast and the demand a week before.

    The forecast is a least-squares fit, one per feed over all zones, on the same hour of the four weeks before.
    """
    zones = tables.read_zone_lookup(spark, tables.table_path(data_dir, "taxi_zones"))
    demand = union_all(
        [
            hourly_demand(cleaned_trips(spark, data_dir, feed, cleaned=cleaned), zones).select(F.lit(feed.name).alias("feed"), "*")
            for feed in (feeds.TAXI, feeds.RIDESHARE)
        ]
    )
    # No hour is missing, so rows back are hours back.
    by_hour = Window.partitionBy("feed", "LocationID").orderBy("pickup_hour")
    lagged = kept(demand.withColumns({f"trips_{k}": F.lag("trips", k).over(by_hour) for k in LAGS}), "zone_demand")
    names = [f"trips_{k}" for k in LAGS]
    hour = F.col("pickup_hour")
    sums = regression.moments(lagged.where((hour >= _instant(FIT_START)) & (hour < _instant(TEST_START))), names, [], "trips", split="feed")
    fitted = {feed: regression.solve(own, names, [], "trips") for feed, own in sums.items()}
    return regression.predict_by(fitted, lagged.where(hour >= _instant(TEST_START)), "feed", "forecast")


def zone_demand_forecast(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Hourly pickups per zone of both feeds in November, forecast a week ahead from June to October."""
    found = forecasts(spark, data_dir, cleaned=cleaned)
    return found.select("feed", "LocationID", "pickup_hour", "trips", "forecast", F.col("trips_168").alias("last_week"))


def zone_demand_accuracy(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per feed: hours forecast, RMSE and R² of the zone demand forecast on November."""
    return regression.evaluate(forecasts(spark, data_dir, cleaned=cleaned), "trips", "forecast", keys=["feed"])
