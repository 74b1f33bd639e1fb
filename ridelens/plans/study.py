"""The whole study in stages, each reading the tables that the stage before published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.operators.joins import join_weather
from ridelens.operators.sets import union_all
from ridelens.plans import cleaning, models, zones
from ridelens.plans.analysis import enriched_schema
from ridelens.session import new_output_folder
from ridelens.sources import sinks, tables

STAGES = ("cleaning", "weather", "report")


def refresh(spark: SparkSession, data_dir: str, out_dir: str, first: str = "cleaning") -> DataFrame:
    """Run the stages from ``first`` on and return one row of figures per feed.

    ``cleaning`` publishes both cleaned tables under ``out_dir``, ``weather`` joins them with the weather and
    publishes the result, ``report`` computes fleet ratios from the former and tests the fare models on the
    latter. Tables of earlier stages are taken as published. Running a stage again leaves the same tables.
    """
    todo = STAGES[STAGES.index(first) :]
    both = (feeds.TAXI, feeds.RIDESHARE)
    paths = {feed.name: cleaning.published_paths(f"{out_dir}/{feed.name}") for feed in both}
    cleaned = {name: p.cleaned_path for name, p in paths.items()}
    if "cleaning" in todo:
        for feed in both:
            cleaning.publish(cleaning.open_cleaning(spark, data_dir, feed), f"{out_dir}/{feed.name}")
    if "weather" in todo:
        weather = tables.read_weather(spark, tables.table_path(data_dir, "daily_weather"))
        for feed in both:
            rows = join_weather(cleaning.read_cleaned(spark, cleaned[feed.name], feed), weather)
            rows.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/{feed.name}/with_weather")

    ratios = zones.fleet_comparison(spark, data_dir, cleaned=cleaned)
    parts = []
    for feed in both:
        audit = spark.read.parquet(paths[feed.name].audit_path)
        joined = sinks.read_months(spark, f"{out_dir}/{feed.name}/with_weather", enriched_schema(feed))
        figures = [
            audit.agg(F.sum("before").alias("landing_rows"), F.sum("after").alias("cleaned_rows")),
            joined.agg(F.count(F.lit(1)).alias("weather_rows")),
            models.tested_fare_model(models.usable_rows(joined, feed), feed),
        ]
        own = [f.withColumn("feed", F.lit(feed.name)) for f in figures]
        parts.append(own[0].join(own[1], "feed").join(own[2], "feed"))
    figures = union_all(parts).join(ratios, "feed", "left")
    first_columns = ["feed", "landing_rows", "cleaned_rows", "weather_rows"]
    ratio_columns = ["fare_per_miles", "fare_per_trips", "tips_per_trips", "tips_per_miles", "miles_per_trips", "avg_waiting_time"]
    return figures.select(*first_columns, *ratio_columns, "train_rows", "test_rows", "rmse", "r2")


def study_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages from the landing rows on, into a fresh folder."""
    return refresh(spark, data_dir, new_output_folder(spark, "study"))
