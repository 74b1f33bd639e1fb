"""Profiles of the landing files before cleaning.

For every landing month: row counts, the vendor or licensee mix, null and
non-null counts per column, rows with any null, min and max of the measures,
and outlier fences with counts for fare per mile, distance and duration.
Derived columns (duration, fare per mile and, for rideshare, total amount and
waiting time) are profiled with the landing columns. Nothing is filtered.

All months are profiled together: month is a grouping column, so the number
of scans does not grow with the number of months or columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.feeds import Feed
from ridelens.functions import derive
from ridelens.operators import quantiles, stats
from ridelens.operators.filters import any_true
from ridelens.operators.sets import union_all
from ridelens.plans.sqltext import with_views
from ridelens.session import kept
from ridelens.sources import tables

OUTLIER_COLUMNS = ("fare_per_miles", "trip_distance", "trip_time")


def landing(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return tables.read_landing(spark, tables.table_path(data_dir, feed.landing_table), feed)


def profile_frame(feed: Feed, rows: DataFrame) -> DataFrame:
    """Landing rows with the derived columns profiling looks at.

    Taxi keeps its landing names and adds trip_time and fare_per_miles;
    rideshare names trip_miles trip_distance, turns trip_time into minutes and
    adds total_amount, waiting_time and fare_per_miles.
    """
    if feed is feeds.TAXI:
        with_time = rows.withColumn(
            "trip_time", derive.elapsed_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
        )
        return with_time.withColumn("fare_per_miles", derive.ratio("total_amount", "trip_distance"))
    return feeds.working_frame(feed, rows)


def profiled_columns(frame: DataFrame) -> list[str]:
    return [c for c in frame.columns if c not in ("trip_id", "month")]


def _group_text(feed: Feed) -> F.Column:
    return F.col(feed.group_column).cast("string")


# ---- sections -----------------------------------------------------------------


def row_counts(frame: DataFrame) -> DataFrame:
    return frame.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def group_counts(frame: DataFrame, feed: Feed) -> DataFrame:
    """Rows per month and group value (vendor code as text, or licensee); null is a group."""
    return frame.groupBy("month", _group_text(feed).alias("group_value")).agg(F.count(F.lit(1)).alias("rows"))


def null_counts(frame: DataFrame) -> DataFrame:
    """Per month and column: null and non-null counts (NaN is a value)."""
    cols = profiled_columns(frame)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)]
    wide = frame.groupBy("month").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select("month", F.inline(rows))


def null_rows(frame: DataFrame, feed: Feed) -> DataFrame:
    """Per month and group: rows with a null in any profiled column."""
    cols = profiled_columns(frame)
    has_null = any_true([F.col(c).isNull() for c in cols])
    return frame.groupBy("month", feed.group_column).agg(F.count_if(has_null).alias("rows_with_nulls"))


def measure_ranges(frame: DataFrame, feed: Feed) -> DataFrame:
    """Per month, min and max of each measure, names matched to columns ignoring case."""
    matched = stats.match_columns(frame.columns, feed.profile_measures)
    names = [w for w, _ in matched]
    cols = [c for _, c in matched]
    if not cols:
        return frame.sparkSession.createDataFrame(
            [], "month string, column_name string, min_value double, max_value double"
        )
    return stats.column_ranges(frame, ["month"], cols, names)


def outlier_counts(frame: DataFrame) -> DataFrame:
    """Per month and column: exact 0.1 / 0.9 fences and the count of values strictly outside.

    The landing rows are read once; the passes for the quantiles and the count read a table of the
    three columns.
    """
    values = kept(frame, "outlier_values", ["month", *OUTLIER_COLUMNS])
    requests = [quantiles.RankRequest("a", feeds.FENCE_LOW_P), quantiles.RankRequest("b", feeds.FENCE_HIGH_P)]
    lower, upper = quantiles.fences(F.col("a"), F.col("b"), feeds.FENCE_WIDTH)
    ranks = quantiles.exact_ranks_of(values, ["month"], OUTLIER_COLUMNS, requests)

    def of(column: str, bound: F.Column) -> F.Column:
        return F.max(F.when(F.col("column_name") == column, bound))

    bounds = ranks.groupBy("month").agg(
        *[x for c in OUTLIER_COLUMNS for x in (of(c, lower).alias(f"_low_{c}"), of(c, upper).alias(f"_high_{c}"))]
    )
    outside = [F.count_if((F.col(c) < F.col(f"_low_{c}")) | (F.col(c) > F.col(f"_high_{c}"))).alias(c) for c in OUTLIER_COLUMNS]
    fences = [F.first(f"_{side}_{c}").alias(f"_{side}_{c}") for c in OUTLIER_COLUMNS for side in ("low", "high")]
    counted = values.join(bounds, "month", "left").groupBy("month").agg(*outside, *fences)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_low_{c}").alias("lower_fence"),
            F.col(f"_high_{c}").alias("upper_fence"),
            F.col(c).alias("outliers"),
        )
        for c in OUTLIER_COLUMNS
    ]
    return counted.select("month", F.inline(F.array(*rows)))


def group_summary(frame: DataFrame, feed: Feed) -> DataFrame:
    """One row per month and vendor or licensee with every count, minimum and maximum that a profile shows.

    One pass over the landing rows fills it. ``nn_<i>`` counts the non-null values of the i-th profiled
    column, ``min_<i>`` and ``max_<i>`` are the range of the i-th matched measure.
    """
    cols = profiled_columns(frame)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(any_true([F.col(c).isNull() for c in cols])).alias("rows_with_nulls")]
    aggs += [F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)]
    for i, (_, c) in enumerate(stats.match_columns(frame.columns, feed.profile_measures)):
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{i}"), F.max(F.col(c).cast("double")).alias(f"max_{i}")]
    return kept(frame.groupBy("month", _group_text(feed).alias("group_value")).agg(*aggs), f"{feed.name}_profile")


def long_profile(frame: DataFrame, feed: Feed) -> DataFrame:
    """Every section in one long table ``(month, section, subject, metric, value)``.

    The landing rows are read twice: once for ``group_summary``, which all sections but the outliers come
    from, and once for the values that outliers are found in.
    """

    def entry(section: str, subject: F.Column | str, metric: str, value: F.Column | str) -> F.Column:
        subject = F.lit(subject) if isinstance(subject, str) else subject
        value = F.col(value) if isinstance(value, str) else value
        return F.struct(
            F.lit(section).alias("section"), subject.alias("subject"), F.lit(metric).alias("metric"), value.cast("double").alias("value")
        )

    cols = profiled_columns(frame)
    measures = [name for name, _ in stats.match_columns(frame.columns, feed.profile_measures)]
    groups = group_summary(frame, feed)
    months = groups.groupBy("month").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"nn_{i}").alias(f"nn_{i}") for i in range(len(cols))],
        *[x for i in range(len(measures)) for x in (F.min(f"min_{i}").alias(f"min_{i}"), F.max(f"max_{i}").alias(f"max_{i}"))],
    )
    of_month = [entry("rows", "all", "count", "rows")]
    for i, c in enumerate(cols):
        of_month += [entry("nulls", c, "null_count", F.col("rows") - F.col(f"nn_{i}")), entry("nulls", c, "non_null_count", f"nn_{i}")]
    for i, m in enumerate(measures):
        of_month += [entry("range", m, "min", f"min_{i}"), entry("range", m, "max", f"max_{i}")]
    group = F.col("group_value")
    of_group = [entry("group", group, "count", "rows"), entry("null_rows", group, "count", "rows_with_nulls")]
    column = F.col("column_name")
    of_column = [entry("outliers", column, m, c) for m, c in (("lower_fence", "lower_fence"), ("upper_fence", "upper_fence"), ("count", "outliers"))]
    parts = ((months, of_month), (groups, of_group), (outlier_counts(frame), of_column))
    return union_all([table.select("month", F.inline(F.array(*entries))) for table, entries in parts])


# ---- jobs ------------------------------------------------------------------------


def _frame(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return profile_frame(feed, landing(spark, data_dir, feed))


def landing_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per feed and month, plus each feed's total as month 'all'."""
    parts = []
    for feed in (feeds.TAXI, feeds.RIDESHARE):
        per_month = row_counts(landing(spark, data_dir, feed))
        total = per_month.agg(F.sum("rows").cast("long").alias("rows")).select(F.lit("all").alias("month"), "rows")
        parts.append(per_month.unionByName(total).select(F.lit(feed.name).alias("feed"), "month", "rows"))
    return parts[0].unionByName(parts[1])


def landing_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per month by taxi vendor code and by rideshare licensee."""
    parts = [
        group_counts(landing(spark, data_dir, feed), feed).select(F.lit(feed.name).alias("feed"), "month", "group_value", "rows")
        for feed in (feeds.TAXI, feeds.RIDESHARE)
    ]
    return parts[0].unionByName(parts[1])


def taxi_landing_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_frame(spark, data_dir, feeds.TAXI))


def rideshare_landing_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_frame(spark, data_dir, feeds.RIDESHARE))


def taxi_null_rows_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_rows(_frame(spark, data_dir, feeds.TAXI), feeds.TAXI)


def rideshare_null_rows_by_licensee(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_rows(_frame(spark, data_dir, feeds.RIDESHARE), feeds.RIDESHARE)


def taxi_landing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_ranges(_frame(spark, data_dir, feeds.TAXI), feeds.TAXI)


def rideshare_landing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_ranges(_frame(spark, data_dir, feeds.RIDESHARE), feeds.RIDESHARE)


def taxi_landing_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_counts(_frame(spark, data_dir, feeds.TAXI))


def rideshare_landing_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_counts(_frame(spark, data_dir, feeds.RIDESHARE))


def taxi_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole taxi landing profile in one long table."""
    return long_profile(_frame(spark, data_dir, feeds.TAXI), feeds.TAXI)


def rideshare_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rideshare landing profile (all licensees) in one long table."""
    return long_profile(_frame(spark, data_dir, feeds.RIDESHARE), feeds.RIDESHARE)


# ---------------------------------------------------------------------------
# Reference SQL

_TAXI_FRAME_SQL = """
SELECT *, CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60 AS trip_time,
  CASE WHEN trip_distance = 0 THEN NULL ELSE total_amount / trip_distance END AS fare_per_miles
FROM taxi_trips
"""
_RIDESHARE_FRAME_SQL = """
SELECT trip_id, month, hvfhs_license_num, dispatching_base_num, originating_base_num,
  request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
  trip_miles AS trip_distance, CAST(trip_time AS DOUBLE) / 60 AS trip_time,
  base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
  shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag,
  base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS total_amount,
  CAST(date_diff('second', request_datetime, on_scene_datetime) AS DOUBLE) / 60 AS waiting_time,
  CASE WHEN trip_miles = 0 THEN NULL
    ELSE (base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips) / trip_miles
  END AS fare_per_miles
FROM rideshare_trips
"""
_TAXI_COLS = [f.name for f in feeds.TAXI.landing_schema.fields if f.name not in ("trip_id", "month")] + [
    "trip_time",
    "fare_per_miles",
]
_RIDESHARE_COLS = [
    "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
    "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_distance", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag",
    "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag",
    "total_amount", "waiting_time", "fare_per_miles",
]

LANDING_ROW_COUNTS_SQL = """
SELECT 'taxi' AS feed, month, count(*) AS rows FROM taxi_trips GROUP BY month
UNION ALL SELECT 'taxi', 'all', count(*) FROM taxi_trips
UNION ALL SELECT 'rideshare', month, count(*) FROM rideshare_trips GROUP BY month
UNION ALL SELECT 'rideshare', 'all', count(*) FROM rideshare_trips
"""
LANDING_GROUP_COUNTS_SQL = """
SELECT 'taxi' AS feed, month, CAST(VendorID AS VARCHAR) AS group_value, count(*) AS rows
FROM taxi_trips GROUP BY month, VendorID
UNION ALL
SELECT 'rideshare', month, hvfhs_license_num, count(*) FROM rideshare_trips GROUP BY month, hvfhs_license_num
"""


def _null_counts_sql(frame_sql: str, cols: list[str]) -> str:
    body = " UNION ALL ".join(
        f"SELECT month, '{c}' AS column_name, count(*) - count({c}) AS null_count, count({c}) AS non_null_count "
        f"FROM f GROUP BY month"
        for c in cols
    )
    return with_views({"f": frame_sql}, body)


TAXI_LANDING_NULL_COUNTS_SQL = _null_counts_sql(_TAXI_FRAME_SQL, _TAXI_COLS)
RIDESHARE_LANDING_NULL_COUNTS_SQL = _null_counts_sql(_RIDESHARE_FRAME_SQL, _RIDESHARE_COLS)


def _null_rows_sql(frame_sql: str, cols: list[str], group: str) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return with_views(
        {"f": frame_sql},
        f"SELECT month, {group}, count(*) FILTER (WHERE {any_null}) AS rows_with_nulls FROM f GROUP BY month, {group}",
    )


TAXI_NULL_ROWS_BY_VENDOR_SQL = _null_rows_sql(_TAXI_FRAME_SQL, _TAXI_COLS, "VendorID")
RIDESHARE_NULL_ROWS_BY_LICENSEE_SQL = _null_rows_sql(_RIDESHARE_FRAME_SQL, _RIDESHARE_COLS, "hvfhs_license_num")

_TAXI_MEASURE_COLUMNS = {m: ("Airport_fee" if m == "airport_fee" else m) for m in feeds.TAXI.measures}


def _ranges_sql(frame_sql: str, measure_columns: dict[str, str]) -> str:
    body = " UNION ALL ".join(
        f"SELECT month, '{m}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
        f"CAST(max({c}) AS DOUBLE) AS max_value FROM f GROUP BY month"
        for m, c in measure_columns.items()
    )
    return with_views({"f": frame_sql}, body)


TAXI_LANDING_RANGES_SQL = _ranges_sql(_TAXI_FRAME_SQL, _TAXI_MEASURE_COLUMNS)
RIDESHARE_LANDING_RANGES_SQL = _ranges_sql(_RIDESHARE_FRAME_SQL, {m: m for m in feeds.RIDESHARE.measures})


def _outliers_sql(frame_sql: str) -> str:
    vals = " UNION ALL ".join(
        f"SELECT month, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM f" for c in OUTLIER_COLUMNS
    )
    return with_views(
        {
            "f": frame_sql,
            "vals": vals,
            "ranked": """
SELECT month, column_name, v, row_number() OVER (PARTITION BY month, column_name ORDER BY v) AS rn,
  count(*) OVER (PARTITION BY month, column_name) AS n
FROM vals WHERE v IS NOT NULL
""",
            "q": """
SELECT month, column_name,
  max(CASE WHEN rn = CAST(ceil(n * 0.1) AS BIGINT) THEN v END) AS a,
  max(CASE WHEN rn = CAST(ceil(n * 0.9) AS BIGINT) THEN v END) AS b
FROM ranked GROUP BY month, column_name
""",
            "fences": "SELECT month, column_name, a - 1.5 * (b - a) AS lower_fence, b + 1.5 * (b - a) AS upper_fence FROM q",
        },
        """
SELECT g.month, g.column_name, fences.lower_fence, fences.upper_fence,
  count(*) FILTER (WHERE vals.v < fences.lower_fence OR vals.v > fences.upper_fence) AS outliers
FROM (SELECT DISTINCT month, column_name FROM vals) g
LEFT JOIN fences USING (month, column_name)
JOIN vals ON vals.month = g.month AND vals.column_name = g.column_name
GROUP BY g.month, g.column_name, fences.lower_fence, fences.upper_fence
""",
    )


TAXI_LANDING_OUTLIER_COUNTS_SQL = _outliers_sql(_TAXI_FRAME_SQL)
RIDESHARE_LANDING_OUTLIER_COUNTS_SQL = _outliers_sql(_RIDESHARE_FRAME_SQL)


def _profile_sql(feed: Feed, nulls: str, rows_nulls: str, ranges: str, outliers: str, group: str, table: str) -> str:
    return with_views(
        {"nc": nulls, "nr": rows_nulls, "rg": ranges, "oc": outliers},
        f"""
SELECT month, 'rows' AS section, 'all' AS subject, 'count' AS metric, CAST(count(*) AS DOUBLE) AS value
FROM {table} GROUP BY month
UNION ALL SELECT month, 'group', CAST({group} AS VARCHAR), 'count', CAST(count(*) AS DOUBLE) FROM {table} GROUP BY month, {group}
UNION ALL SELECT month, 'range', column_name, 'min', min_value FROM rg
UNION ALL SELECT month, 'range', column_name, 'max', max_value FROM rg
UNION ALL SELECT month, 'outliers', column_name, 'lower_fence', lower_fence FROM oc
UNION ALL SELECT month, 'outliers', column_name, 'upper_fence', upper_fence FROM oc
UNION ALL SELECT month, 'outliers', column_name, 'count', CAST(outliers AS DOUBLE) FROM oc
UNION ALL SELECT month, 'nulls', column_name, 'null_count', CAST(null_count AS DOUBLE) FROM nc
UNION ALL SELECT month, 'nulls', column_name, 'non_null_count', CAST(non_null_count AS DOUBLE) FROM nc
UNION ALL SELECT month, 'null_rows', CAST({group} AS VARCHAR), 'count', CAST(rows_with_nulls AS DOUBLE) FROM nr
""",
    )


TAXI_LANDING_PROFILE_SQL = _profile_sql(
    feeds.TAXI,
    TAXI_LANDING_NULL_COUNTS_SQL,
    TAXI_NULL_ROWS_BY_VENDOR_SQL,
    TAXI_LANDING_RANGES_SQL,
    TAXI_LANDING_OUTLIER_COUNTS_SQL,
    "VendorID",
    "taxi_trips",
)
RIDESHARE_LANDING_PROFILE_SQL = _profile_sql(
    feeds.RIDESHARE,
    RIDESHARE_LANDING_NULL_COUNTS_SQL,
    RIDESHARE_NULL_ROWS_BY_LICENSEE_SQL,
    RIDESHARE_LANDING_RANGES_SQL,
    RIDESHARE_LANDING_OUTLIER_COUNTS_SQL,
    "hvfhs_license_num",
    "rideshare_trips",
)
