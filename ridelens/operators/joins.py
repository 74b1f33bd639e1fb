"""Joins of trips to the small dimensions.

Dimensions are broadcast only after their size has been checked; a side that
turns out larger than the bound is joined by an ordinary shuffle join instead,
and adaptive execution may still pick a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def join_weather(trips: DataFrame, weather: DataFrame, pickup: str = "pickup_datetime") -> DataFrame:
    """Inner join of each trip to the weather rows of its pickup date.

    Adds ``temp``, ``humidity`` and ``precip``. A trip on a day without
    weather is dropped; a day listed k times yields k copies of its trips.
    """
    day = weather.select(
        F.col("datetime").alias("_weather_day"), "temp", "humidity", "precip"
    ).where(F.col("_weather_day").isNotNull())
    day = sized_broadcast(day)
    joined = trips.join(day, F.to_date(F.col(pickup)) == F.col("_weather_day"), "inner")
    return joined.drop("_weather_day")


def join_zone_shapes(zones: DataFrame, shapes: DataFrame) -> DataFrame:
    """Zone lookup joined to every shape record of its LocationID (inner)."""
    return shapes.join(zones, "LocationID", "inner")
