"""Per-zone trip metrics, rankings, fleet ratios and map classes.

Trips are aggregated per pickup zone first (map-side combined, so a zone
holding a large share of all trips costs no more than any other); zone
filters, shares and rankings then work on at most one row per zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import new_output_folder

# Number of shading classes of a map layer.
MAP_CLASSES = 6


def zone_sums(trips: DataFrame, tip_column: str, with_waiting: bool) -> DataFrame:
    """Per pickup zone: trips and sums of total_amount, tips, distance (and waiting time)."""
    aggs = [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum(tip_column).alias("tips"),
        F.sum("trip_distance").alias("trip_distance"),
    ]
    if with_waiting:
        aggs.append(F.sum("waiting_time").alias("waiting_time"))
    return trips.groupBy("PULocationID").agg(*aggs)


def keep_shaped_zones(per_zone: DataFrame, shapes: DataFrame) -> DataFrame:
    """Zones that have at least one outline record (each zone counted once)."""
    shaped = shapes.select(F.col("LocationID").alias("_shaped")).distinct()
    return per_zone.join(F.broadcast(shaped), F.col("PULocationID") == F.col("_shaped"), "left_semi")


def _overall(column: str) -> Column:
    # The frame holds one row per zone, so an unpartitioned window is a few hundred rows.
    return F.sum(column).over(Window.partitionBy())


def weighted_zone_metrics(per_zone: DataFrame, tip_name: str, with_waiting: bool) -> DataFrame:
    """Trip share and trip-weighted earnings and tips per zone.

    trip_share = zone trips / all trips; proportion_of_total_amount = zone
    total_amount × trip_share; the tip figure likewise. These are dollars
    weighted by share and do not add up to 1.
    """
    share = F.col("total_trips") / _overall("total_trips")
    cols = [
        "PULocationID",
        "total_trips",
        "total_amount",
        F.col("tips").alias(tip_name),
        share.alias("trip_share"),
        (F.col("total_amount") * share).alias("proportion_of_total_amount"),
        (F.col("tips") * share).alias(f"proportion_of_{tip_name}"),
    ]
    if with_waiting:
        cols.append(F.try_divide(F.col("waiting_time"), F.col("total_trips")).alias("avg_waiting_time"))
    return per_zone.select(*cols)


def top_k_per_metric(metrics: DataFrame, metric_names: Sequence[str], k: int = 5, key: str = "PULocationID") -> DataFrame:
    """For each metric, the k largest values, ties to the smaller key; rank 1..k."""
    long = metrics.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_names])
        ).alias("_m"),
    ).select("_m.metric", key, "_m.value")
    w = Window.partitionBy("metric").orderBy(F.desc_nulls_last("value"), F.asc(key))
    ranked = long.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("metric", "rank", key, "value")


def top_k_rows(metrics: DataFrame, metric: str, k: int = 5, key: str = "PULocationID") -> DataFrame:
    """The k rows with the largest metric (ties to the smaller key), all columns kept, with rank 1..k."""
    w = Window.orderBy(F.desc_nulls_last(metric), F.asc(key))
    ranked = metrics.where(F.col(metric).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def kept_table(df: DataFrame) -> DataFrame:
    """Compute a per-zone result once and keep it in the shared folder, so that several outputs
    built from it do not recompute the trips behind it."""
    folder = new_output_folder(df.sparkSession, "zone_table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fleet_ratios(per_zone: DataFrame, with_waiting: bool) -> DataFrame:
    """One row of ratios of sums over all zones: per mile, per trip, miles per trip."""
    aggs = [
        F.coalesce(F.sum("total_trips"), F.lit(0)).alias("trips"),
        F.sum("total_amount").alias("_amount"),
        F.sum("tips").alias("_tips"),
        F.sum("trip_distance").alias("_miles"),
    ]
    if with_waiting:
        aggs.append(F.sum("waiting_time").alias("_wait"))
    totals = per_zone.agg(*aggs)
    return totals.select(*ratio_columns(F.col("trips").cast("long"), with_waiting))


def ratio_columns(trips: Column, with_waiting: bool) -> list[Column]:
    """Ratio-of-sums columns from ``_amount``, ``_tips``, ``_miles`` (and ``_wait``) sums."""
    cols = [
        trips.alias("trips"),
        F.try_divide(F.col("_amount"), F.col("_miles")).alias("fare_per_miles"),
        F.try_divide(F.col("_amount"), trips).alias("fare_per_trips"),
        F.try_divide(F.col("_tips"), trips).alias("tips_per_trips"),
        F.try_divide(F.col("_tips"), F.col("_miles")).alias("tips_per_miles"),
        F.try_divide(F.col("_miles"), trips).alias("miles_per_trips"),
    ]
    if with_waiting:
        cols.append(F.try_divide(F.col("_wait"), trips).alias("avg_waiting_time"))
    return cols


def equal_width_class(value: str, classes: int = MAP_CLASSES) -> Column:
    """Class 0..classes-1 of a value between the column's min and max over non-null rows.

    The frame must be small (one row per zone): min and max come from an
    unpartitioned window. Equal min and max give class 0; null stays null.
    """
    lo = F.min(value).over(Window.partitionBy())
    hi = F.max(value).over(Window.partitionBy())
    v = F.col(value).cast("double")
    raw = F.floor((v - lo) * F.lit(float(classes)) / (hi - lo))
    return (
        F.when(F.col(value).isNull(), F.lit(None))
        .when(hi == lo, F.lit(0))
        .otherwise(F.least(raw, F.lit(classes - 1)))
        .cast("int")
    )
