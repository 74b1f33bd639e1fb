"""Analysis of cleaned trips: time series, ranges, distributions,
correlations, weather enrichment and the curated samples.

Every job starts from the cleaned rows of a feed, computed from its landing
table or read where ``cleaned`` says they are published, and keeps them in Spark; only per-measure summaries are small enough
to be gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens import feeds
from ridelens.feeds import Feed
from ridelens.operators import joins, sampling, stats
from ridelens.operators.sets import union_all
from ridelens.plans.cleaning import RIDESHARE_CLEAN_SQL, TAXI_CLEAN_SQL, Published, cleaned_trips, read_cleaned
from ridelens.plans.sqltext import with_views
from ridelens.session import kept, new_output_folder
from ridelens.sources import sinks, tables

WEATHER_COLUMNS = ("temp", "humidity", "precip")
HISTOGRAM_BINS = 50
FIXED_SAMPLE_SIZE = 10_000


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_weather(spark, tables.table_path(data_dir, "daily_weather"))


def _kept_measures(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    return kept(cleaned_trips(spark, data_dir, feed, cleaned=cleaned), f"{feed.name}_measures", ["month", *feed.measures])


# ---- time series -----------------------------------------------------------


def daily_means(trips: DataFrame, feed: Feed) -> DataFrame:
    """Mean of every measure per pickup date; days without trips are absent."""
    return stats.group_means(trips, [F.to_date("pickup_datetime").alias("pickup_date")], feed.measures)


def hourly_means(trips: DataFrame, feed: Feed) -> DataFrame:
    """Mean of every measure per pickup hour of day, pooled over all days and months."""
    return stats.group_means(trips, [F.hour("pickup_datetime").cast("int").alias("hour")], feed.measures)


def taxi_daily_means(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Daily means of the 13 taxi measures over all cleaned trips."""
    return daily_means(cleaned_trips(spark, data_dir, feeds.TAXI, cleaned=cleaned), feeds.TAXI)


def rideshare_daily_means(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Daily means of the 13 rideshare measures over all cleaned trips."""
    return daily_means(cleaned_trips(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), feeds.RIDESHARE)


def taxi_hourly_means(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Hour-of-day means of the 13 taxi measures, all cleaned months pooled."""
    return hourly_means(cleaned_trips(spark, data_dir, feeds.TAXI, cleaned=cleaned), feeds.TAXI)


def rideshare_hourly_means(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Hour-of-day means of the 13 rideshare measures, all cleaned months pooled."""
    return hourly_means(cleaned_trips(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), feeds.RIDESHARE)


def feed_points(trips: DataFrame, feed: Feed) -> DataFrame:
    """Daily and hourly means of every measure as (feed, axis, x, measure, value), from one pass over the trips.

    Sums per date and hour are kept; both axes are added up from them.
    """
    date, hour = F.to_date("pickup_datetime").alias("pickup_date"), F.hour("pickup_datetime").alias("hour")
    sums = [F.sum(F.col(m).cast("double")).alias(m) for m in feed.measures]
    counts = [F.count(m).alias(f"{m}_rows") for m in feed.measures]
    cells = kept(trips.groupBy(date, hour).agg(*sums, *counts), f"{feed.name}_hour_sums")
    parts = []
    for axis, x in (("pickup_date", F.date_format("pickup_date", "yyyy-MM-dd")), ("hour", F.col("hour").cast("string"))):
        means = cells.groupBy(x.alias("x")).agg(*[F.try_divide(F.sum(m), F.sum(f"{m}_rows")).alias(m) for m in feed.measures])
        parts.append(stats.unpivot(means, ["x"], feed.measures, "measure", "value").withColumn("axis", F.lit(axis)))
    return union_all(parts).select(F.lit(feed.name).alias("feed"), "axis", "x", "measure", "value")


def mean_points(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Chart points (feed, axis, x, measure, value) of daily and hourly means of both feeds."""
    return union_all([feed_points(cleaned_trips(spark, data_dir, feed, cleaned=cleaned), feed) for feed in (feeds.TAXI, feeds.RIDESHARE)])


def taxi_vendor_averages(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Mean of each taxi measure per vendor, named average_<measure>."""
    return stats.group_means(cleaned_trips(spark, data_dir, feeds.TAXI, cleaned=cleaned), ["VendorID"], feeds.TAXI.measures, "average_")


def rideshare_base_averages(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Mean of each rideshare measure per dispatching base (exact text), named average_<measure>."""
    trips = cleaned_trips(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned)
    return stats.group_means(trips, ["dispatching_base_num"], feeds.RIDESHARE.measures, "average_")


# ---- ranges and distributions ------------------------------------------------


def cleaned_ranges(trips: DataFrame, feed: Feed) -> DataFrame:
    """Min and max of each measure per cleaned month and over all months ('all')."""
    per_month = stats.column_ranges(trips, ["month"], feed.measures)
    overall = per_month.groupBy("column_name").agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")
    )
    return per_month.unionByName(overall.select(F.lit("all").alias("month"), "column_name", "min_value", "max_value"))


def taxi_cleaned_ranges(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    return cleaned_ranges(cleaned_trips(spark, data_dir, feeds.TAXI, cleaned=cleaned), feeds.TAXI)


def rideshare_cleaned_ranges(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    return cleaned_ranges(cleaned_trips(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), feeds.RIDESHARE)


def taxi_measure_histograms(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Fifty-bin equal-width histograms of every taxi measure over all cleaned trips."""
    return stats.histograms(_kept_measures(spark, data_dir, feeds.TAXI, cleaned=cleaned), feeds.TAXI.measures, HISTOGRAM_BINS)


def rideshare_measure_histograms(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Fifty-bin equal-width histograms of every rideshare measure over all cleaned trips."""
    return stats.histograms(_kept_measures(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), feeds.RIDESHARE.measures, HISTOGRAM_BINS)


def taxi_box_summaries(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Box-plot statistics of every taxi measure over all cleaned trips."""
    return stats.box_summaries(_kept_measures(spark, data_dir, feeds.TAXI, cleaned=cleaned), feeds.TAXI.measures)


def rideshare_box_summaries(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Box-plot statistics of every rideshare measure over all cleaned trips."""
    return stats.box_summaries(_kept_measures(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), feeds.RIDESHARE.measures)


# ---- correlations --------------------------------------------------------------


def taxi_monthly_correlations(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per month, correlations of the 13 taxi measures in long form."""
    m = feeds.TAXI.measures
    return stats.correlations(_kept_measures(spark, data_dir, feeds.TAXI, cleaned=cleaned), ["month"], m, complete=m)


def rideshare_monthly_correlations(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Per month, correlations of the 13 rideshare measures in long form."""
    m = feeds.RIDESHARE.measures
    return stats.correlations(_kept_measures(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), ["month"], m, complete=m)


def trips_with_weather(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    """Cleaned trips joined to the weather of their pickup day (inner join)."""
    return joins.join_weather(cleaned_trips(spark, data_dir, feed, cleaned=cleaned), _weather(spark, data_dir))


def taxi_weather_correlations(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Correlations of the taxi measures and daily weather, all months pooled."""
    m = feeds.TAXI.measures
    columns = [*m, *WEATHER_COLUMNS]
    rows = kept(trips_with_weather(spark, data_dir, feeds.TAXI, cleaned=cleaned), "taxi_weather_measures", columns)
    return stats.correlations(rows, [], columns, complete=m)


def rideshare_weather_correlations(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Correlations of the rideshare measures and daily weather, all months pooled."""
    m = feeds.RIDESHARE.measures
    columns = [*m, *WEATHER_COLUMNS]
    rows = kept(trips_with_weather(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned), "rideshare_weather_measures", columns)
    return stats.correlations(rows, [], columns, complete=m)


# ---- enrichment and curated layers ----------------------------------------------


def enriched_schema(feed: Feed) -> T.StructType:
    return T.StructType(
        list(feed.clean_schema.fields) + [T.StructField(c, T.DoubleType(), True) for c in WEATHER_COLUMNS]
    )


def _publish_with_weather(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    out = new_output_folder(spark, f"{feed.name}_trips_with_weather")
    rows = trips_with_weather(spark, data_dir, feed, cleaned=cleaned)
    rows.write.mode("overwrite").partitionBy("month").parquet(out)
    return sinks.read_months(spark, out, enriched_schema(feed))


def taxi_trips_with_weather(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Write every cleaned taxi trip with its pickup day's weather; returns the written table."""
    return _publish_with_weather(spark, data_dir, feeds.TAXI, cleaned=cleaned)


def rideshare_trips_with_weather(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Write every cleaned rideshare trip with its pickup day's weather; returns the written table."""
    return _publish_with_weather(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned)


def curate_sample(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    """Write the repeatable stratified sample of cleaned trips and a weather-joined copy."""
    trips = cleaned_trips(spark, data_dir, feed, cleaned=cleaned)
    sample = sampling.stratified_sample(trips, feed.strata_column, feed.sample_fraction, feeds.SAMPLE_SEED)
    out = new_output_folder(spark, f"{feed.name}_curated")
    sample.write.mode("overwrite").partitionBy("month").parquet(f"{out}/sample")
    curated = read_cleaned(spark, f"{out}/sample", feed)
    enriched = joins.join_weather(curated, _weather(spark, data_dir))
    enriched.write.mode("overwrite").partitionBy("month").parquet(f"{out}/sample_with_weather")
    return curated


def taxi_curate_sample(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """The repeatable 10% vendor-stratified taxi sample, written as the curated layer."""
    return curate_sample(spark, data_dir, feeds.TAXI, cleaned=cleaned)


def rideshare_curate_sample(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """The repeatable 5% base-stratified rideshare sample, written as the curated layer."""
    return curate_sample(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned)


def fixed_size_sample(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    """Exactly FIXED_SAMPLE_SIZE cleaned trips, or all if there are fewer; see ``sampling.fixed_size_sample``."""
    return sampling.fixed_size_sample(cleaned_trips(spark, data_dir, feed, cleaned=cleaned), FIXED_SAMPLE_SIZE, feeds.SAMPLE_SEED)


def taxi_fixed_size_sample(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Exactly 10,000 cleaned taxi trips (or all, if fewer), drawn repeatably without replacement."""
    return fixed_size_sample(spark, data_dir, feeds.TAXI, cleaned=cleaned)


def rideshare_fixed_size_sample(spark: SparkSession, data_dir: str, cleaned: Published | None = None) -> DataFrame:
    """Exactly 10,000 cleaned rideshare trips (or all, if fewer), drawn repeatably without replacement."""
    return fixed_size_sample(spark, data_dir, feeds.RIDESHARE, cleaned=cleaned)


# ---------------------------------------------------------------------------
# Reference SQL


def _means_sql(clean_sql: str, feed: Feed, key_sql: str, key_name: str) -> str:
    cols = ", ".join(f"avg(CAST({m} AS DOUBLE)) AS {m}" for m in feed.measures)
    return with_views({"clean": clean_sql}, f"SELECT {key_sql} AS {key_name}, {cols} FROM clean GROUP BY 1")


TAXI_DAILY_MEANS_SQL = _means_sql(TAXI_CLEAN_SQL, feeds.TAXI, "CAST(pickup_datetime AS DATE)", "pickup_date")
RIDESHARE_DAILY_MEANS_SQL = _means_sql(
    RIDESHARE_CLEAN_SQL, feeds.RIDESHARE, "CAST(pickup_datetime AS DATE)", "pickup_date"
)
TAXI_HOURLY_MEANS_SQL = _means_sql(TAXI_CLEAN_SQL, feeds.TAXI, "CAST(hour(pickup_datetime) AS INTEGER)", "hour")
RIDESHARE_HOURLY_MEANS_SQL = _means_sql(
    RIDESHARE_CLEAN_SQL, feeds.RIDESHARE, "CAST(hour(pickup_datetime) AS INTEGER)", "hour"
)


def _points_sql() -> str:
    parts = []
    views = {}
    for feed, daily, hourly in (
        (feeds.TAXI, TAXI_DAILY_MEANS_SQL, TAXI_HOURLY_MEANS_SQL),
        (feeds.RIDESHARE, RIDESHARE_DAILY_MEANS_SQL, RIDESHARE_HOURLY_MEANS_SQL),
    ):
        views[f"{feed.name}_d"] = daily
        views[f"{feed.name}_h"] = hourly
        for m in feed.measures:
            parts.append(
                f"SELECT '{feed.name}' AS feed, 'pickup_date' AS axis, strftime(pickup_date, '%Y-%m-%d') AS x, "
                f"'{m}' AS measure, {m} AS value FROM {feed.name}_d"
            )
            parts.append(
                f"SELECT '{feed.name}' AS feed, 'hour' AS axis, CAST(hour AS VARCHAR) AS x, "
                f"'{m}' AS measure, {m} AS value FROM {feed.name}_h"
            )
    return with_views(views, "\nUNION ALL\n".join(parts))


MEAN_POINTS_SQL = _points_sql()

TAXI_VENDOR_AVERAGES_SQL = with_views(
    {"clean": TAXI_CLEAN_SQL},
    "SELECT VendorID, "
    + ", ".join(f"avg(CAST({m} AS DOUBLE)) AS average_{m}" for m in feeds.TAXI.measures)
    + " FROM clean GROUP BY VendorID",
)


RIDESHARE_BASE_AVERAGES_SQL = with_views(
    {"clean": RIDESHARE_CLEAN_SQL},
    "SELECT dispatching_base_num, "
    + ", ".join(f"avg(CAST({m} AS DOUBLE)) AS average_{m}" for m in feeds.RIDESHARE.measures)
    + " FROM clean GROUP BY dispatching_base_num",
)


def _ranges_sql(clean_sql: str, feed: Feed) -> str:
    per = " UNION ALL ".join(
        f"SELECT month, '{m}' AS column_name, min(CAST({m} AS DOUBLE)) AS min_value, "
        f"max(CAST({m} AS DOUBLE)) AS max_value FROM clean GROUP BY month"
        for m in feed.measures
    )
    return with_views(
        {"clean": clean_sql, "per": per},
        "SELECT * FROM per UNION ALL SELECT 'all' AS month, column_name, min(min_value), max(max_value) "
        "FROM per GROUP BY column_name",
    )


TAXI_CLEANED_RANGES_SQL = _ranges_sql(TAXI_CLEAN_SQL, feeds.TAXI)
RIDESHARE_CLEANED_RANGES_SQL = _ranges_sql(RIDESHARE_CLEAN_SQL, feeds.RIDESHARE)


def _histogram_sql(clean_sql: str, feed: Feed) -> str:
    parts = []
    for m in feed.measures:
        parts.append(
            f"""SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v,
              CASE WHEN min({m}) OVER () = max({m}) OVER () THEN min({m}) OVER () - 0.5e0 ELSE min({m}) OVER () END AS lo,
              CASE WHEN min({m}) OVER () = max({m}) OVER () THEN max({m}) OVER () + 0.5e0 ELSE max({m}) OVER () END AS hi
            FROM clean"""
        )
    return with_views(
        {"clean": clean_sql, "vals": " UNION ALL ".join(parts)},
        """
SELECT g.measure, CAST(g.b AS INTEGER) AS bin,
  g.lo + g.b * (g.hi - g.lo) / 50e0 AS bin_lo, g.lo + (g.b + 1) * (g.hi - g.lo) / 50e0 AS bin_hi,
  CAST(coalesce(c.frequency, 0) AS BIGINT) AS frequency
FROM (SELECT DISTINCT measure, lo, hi, b FROM vals, range(50) t(b)) g
LEFT JOIN (
  SELECT measure, CAST(least(floor((v - lo) * 50e0 / (hi - lo)), 49) AS BIGINT) AS b, count(*) AS frequency
  FROM vals GROUP BY 1, 2
) c ON c.measure = g.measure AND c.b = g.b
""",
    )


TAXI_MEASURE_HISTOGRAMS_SQL = _histogram_sql(TAXI_CLEAN_SQL, feeds.TAXI)
RIDESHARE_MEASURE_HISTOGRAMS_SQL = _histogram_sql(RIDESHARE_CLEAN_SQL, feeds.RIDESHARE)


def _box_sql(clean_sql: str, feed: Feed) -> str:
    vals = " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM clean" for m in feed.measures)
    return with_views(
        {
            "clean": clean_sql,
            "vals": vals,
            "q": """
SELECT measure, count(*) AS n,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM vals GROUP BY measure
""",
        },
        """
SELECT q.measure, q.n AS rows, q.q1, q.median, q.q3,
  min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM vals JOIN q USING (measure)
GROUP BY q.measure, q.n, q.q1, q.median, q.q3
""",
    )


TAXI_BOX_SUMMARIES_SQL = _box_sql(TAXI_CLEAN_SQL, feeds.TAXI)
RIDESHARE_BOX_SUMMARIES_SQL = _box_sql(RIDESHARE_CLEAN_SQL, feeds.RIDESHARE)


def _corr_sql(source_sql: str, columns, keys: list[str]) -> str:
    key_sel = "".join(f"{k}, " for k in keys)
    group = f"GROUP BY {', '.join(keys)}" if keys else ""
    parts = []
    for a in columns:
        for b in columns:
            guard = (
                f"min({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < "
                f"max({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AND "
                f"min({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < "
                f"max({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
            )
            value = "1e0" if a == b else f"corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))"
            parts.append(
                f"SELECT {key_sel}'{a}' AS x, '{b}' AS y, CASE WHEN {guard} THEN {value} END AS r FROM src {group}"
            )
    return with_views({"src": source_sql}, "\nUNION ALL\n".join(parts))


TAXI_MONTHLY_CORRELATIONS_SQL = _corr_sql(TAXI_CLEAN_SQL, feeds.TAXI.measures, ["month"])
RIDESHARE_MONTHLY_CORRELATIONS_SQL = _corr_sql(RIDESHARE_CLEAN_SQL, feeds.RIDESHARE.measures, ["month"])


def _with_weather_sql(clean_sql: str) -> str:
    return with_views(
        {"clean": clean_sql},
        "SELECT c.*, w.temp, w.humidity, w.precip FROM clean c "
        "JOIN daily_weather w ON w.datetime = CAST(c.pickup_datetime AS DATE)",
    )


TAXI_TRIPS_WITH_WEATHER_SQL = _with_weather_sql(TAXI_CLEAN_SQL)
RIDESHARE_TRIPS_WITH_WEATHER_SQL = _with_weather_sql(RIDESHARE_CLEAN_SQL)
TAXI_WEATHER_CORRELATIONS_SQL = _corr_sql(
    TAXI_TRIPS_WITH_WEATHER_SQL, list(feeds.TAXI.measures) + list(WEATHER_COLUMNS), []
)
RIDESHARE_WEATHER_CORRELATIONS_SQL = _corr_sql(
    RIDESHARE_TRIPS_WITH_WEATHER_SQL, list(feeds.RIDESHARE.measures) + list(WEATHER_COLUMNS), []
)
