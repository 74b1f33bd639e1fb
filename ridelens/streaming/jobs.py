"""Streaming jobs over a folder of landing tables: cleaning and daily means kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens import feeds
from ridelens.feeds import Feed
from ridelens.session import new_output_folder
from ridelens.sources import tables
from ridelens.streaming import clean_stream


def landing_source(data_dir: str, feed: Feed) -> str:
    """Stream source for a feed's landing file in ``data_dir`` (a one-file glob)."""
    return f"{data_dir.rstrip('/')}/{{{feed.landing_table}.parquet}}"


def _run(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    out = new_output_folder(spark, f"{feed.name}_clean_stream")
    zones = tables.table_path(data_dir, "taxi_zones")
    clean_stream.start_cleaning_stream(spark, landing_source(data_dir, feed), zones, feed, out).awaitTermination()
    return out


def taxi_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the taxi landing rows as a stream; returns the published cleaned table once consumed."""
    out = _run(spark, data_dir, feeds.TAXI)
    return clean_stream.published_cleaned(spark, out, feeds.TAXI)


def rideshare_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the rideshare landing rows as a stream; returns the published cleaned table once consumed."""
    out = _run(spark, data_dir, feeds.RIDESHARE)
    return clean_stream.published_cleaned(spark, out, feeds.RIDESHARE)


def rideshare_stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rideshare daily means maintained as landing rows stream in; the final table once consumed."""
    out = _run(spark, data_dir, feeds.RIDESHARE)
    return clean_stream.published_daily_means(spark, out, feeds.RIDESHARE)
