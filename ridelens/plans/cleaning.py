"""Cleaning of the landing trip files.

For all months at once: rename and derive columns, tag every landing row
with the first rule it fails, fence fare per mile per month with exact 0.1 and
0.9 quantiles of the rows that pass every other rule, then publish the
survivors as a month-partitioned table, the rejected rows with their rule
beside it, and per-month audit counts.

The rule chain, in order (rideshare starts with the licensee rule and has no
code rules): ``licensee``, ``null``, ``zone``, ``time``, ``negative``,
``non_positive``, ``vendor``, ``rate_code``, ``payment_type``,
``distance_cap``, ``time_cap``, ``fence``.

Scans of the landing files: one to evaluate the rules and write the fence
input (month and fare per mile of the rows that reach the fence) as a small
table, whose two quantile passes then read that table, and one to publish
cleaned and rejected rows together. Only per-month fences and audit counts ever reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens import feeds as feeds_mod
from ridelens.feeds import Feed
from ridelens.operators import filters, quantiles
from ridelens.plans.sqltext import with_views
from ridelens.session import new_output_folder
from ridelens.sources import schemas, sinks, tables, versions

FENCE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("q10", T.DoubleType()),
        T.StructField("q90", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
    ]
)

AUDIT_COLUMNS = ["month", "before", "after_null", "outliers", "after", "lower_fence", "upper_fence"]


def tag_rules(feed: Feed, landing: DataFrame, zones: DataFrame) -> DataFrame:
    """Working rows of the feed with ``_pre_rule``: the first failed rule before the fence.

    Every landing row appears once, with the cleaned columns and its rule
    (null when it reaches the fence).
    """
    work = feeds_mod.working_frame(feed, landing)
    null_ok = filters.no_missing_ok(work, exclude=feed.drop_before_nulls)
    work, zone_ok = filters.known_zones(work, zones, ["PULocationID", "DOLocationID"])
    work = filters.with_month_bounds(work)

    rules = []
    if feed.licensee is not None:
        rules.append(("licensee", F.col("hvfhs_license_num") == F.lit(feed.licensee)))
    rules += [
        ("null", null_ok),
        ("zone", zone_ok),
        ("time", filters.time_range_ok(feed.timestamps)),
        ("negative", filters.non_negative_ok(feed.measures)),
        ("non_positive", filters.positive_ok(feed.positive)),
    ]
    rules += [(name, filters.allowed_codes_ok(col, codes)) for name, col, codes in feed.allowed_codes]
    rules += [
        ("distance_cap", filters.below_cap_ok("trip_distance", feeds_mod.DISTANCE_CAP)),
        ("time_cap", filters.below_cap_ok("trip_time", feeds_mod.TIME_CAP)),
    ]
    return work.select(*feed.clean_columns, filters.first_failed_rule(rules).alias("_pre_rule"))


def exact_fences(fence_input: DataFrame) -> DataFrame:
    """Per month: rows, exact 0.1 / 0.9 quantiles of fare_per_miles and the fences."""
    q = quantiles.exact_ranks(
        fence_input,
        ["month"],
        "fare_per_miles",
        [
            quantiles.RankRequest("q10", feeds_mod.FENCE_LOW_P),
            quantiles.RankRequest("q90", feeds_mod.FENCE_HIGH_P),
        ],
    )
    lower, upper = quantiles.fences(F.col("q10"), F.col("q90"), feeds_mod.FENCE_WIDTH)
    return q.select(
        "month",
        F.col("n").alias("rows"),
        "q10",
        "q90",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )


def approximate_fences(fence_input: DataFrame, accuracy: int = quantiles.DEFAULT_ACCURACY) -> DataFrame:
    """Per month: rows, sketch 0.1 / 0.9 quantiles of fare_per_miles and the fences from them."""
    q = quantiles.approx_quantiles(
        fence_input,
        ["month"],
        "fare_per_miles",
        [feeds_mod.FENCE_LOW_P, feeds_mod.FENCE_HIGH_P],
        ["q10", "q90"],
        accuracy,
    )
    lower, upper = quantiles.fences(F.col("q10"), F.col("q90"), feeds_mod.FENCE_WIDTH)
    return q.select(
        "month", F.col("n").alias("rows"), "q10", "q90", lower.alias("lower_fence"), upper.alias("upper_fence")
    )


@dataclass
class Cleaning:
    """One cleaning of a feed's landing rows; outputs are built lazily and shared."""

    feed: Feed
    landing: DataFrame
    zones: DataFrame
    months: list[str] | None = None

    @cached_property
    def tagged(self) -> DataFrame:
        landing = self.landing
        if self.months is not None:
            landing = landing.where(F.col("month").isin(list(self.months)))
        return tag_rules(self.feed, landing, self.zones)

    @cached_property
    def fences(self) -> DataFrame:
        """Exact fences, computed once and kept as a small local table (one row per month).

        The fence input (month and fare per mile of the rows that pass every
        other rule) is written once as a two-column table below the shared
        checkpoint folder, so the landing rows are scanned once for both
        quantile passes and the passes survive lost executors.
        """
        spark = self.landing.sparkSession
        reached = self.tagged.where(F.col("_pre_rule").isNull()).select("month", "fare_per_miles")
        folder = new_output_folder(spark, f"{self.feed.name}_fence_input")
        reached.write.parquet(folder)
        fence_rows = exact_fences(spark.read.parquet(folder)).collect()
        return F.broadcast(spark.createDataFrame(fence_rows, FENCE_SCHEMA))

    @cached_property
    def flagged(self) -> DataFrame:
        """Every landing row with ``rule``: the first rule it fails, or null when cleaned."""
        f = self.fences.select("month", "lower_fence", "upper_fence")
        joined = self.tagged.join(f, "month", "left")
        outside = ~F.coalesce(
            F.col("fare_per_miles").between(F.col("lower_fence"), F.col("upper_fence")), F.lit(False)
        )
        rule = F.coalesce(F.col("_pre_rule"), F.when(outside, F.lit("fence")))
        return joined.select(*self.feed.clean_columns, rule.alias("rule"))

    @property
    def cleaned(self) -> DataFrame:
        return self.flagged.where(F.col("rule").isNull()).select(*self.feed.clean_columns)

    @property
    def rejected(self) -> DataFrame:
        return self.flagged.where(F.col("rule").isNotNull()).select("trip_id", "month", "rule")

    @property
    def audit(self) -> DataFrame:
        """Per month: before, after_null, outliers, after, and the month's fences."""
        before_null = ["licensee", "null"]
        r = F.col("rule")
        counts = self.flagged.groupBy("month").agg(
            F.count(F.lit(1)).alias("before"),
            F.count_if(r.isNull() | ~r.isin(before_null)).alias("after_null"),
            F.count_if(r == F.lit("fence")).alias("outliers"),
            F.count_if(r.isNull()).alias("after"),
        )
        return counts.join(self.fences.select("month", "lower_fence", "upper_fence"), "month", "left").select(
            *AUDIT_COLUMNS
        )


def open_cleaning(spark: SparkSession, data_dir: str, feed: Feed, months: Iterable[str] | None = None) -> Cleaning:
    landing = tables.read_landing(spark, tables.table_path(data_dir, feed.landing_table), feed)
    zones = tables.read_zone_lookup(spark, tables.table_path(data_dir, "taxi_zones"))
    return Cleaning(feed, landing, zones, list(months) if months is not None else None)


@dataclass(frozen=True)
class PublishedCleaning:
    trips_path: str
    cleaned_path: str
    rejected_path: str
    audit_path: str


def published_paths(out_dir: str) -> PublishedCleaning:
    """Layout of a published cleaning: one trips table partitioned by status and month.

    ``status=cleaned`` holds the cleaned rows and ``status=rejected`` the
    quarantined landing rows with the rule they failed; each folder reads as a
    month-partitioned table of its own.
    """
    trips = f"{out_dir}/trips"
    return PublishedCleaning(trips, f"{trips}/status=cleaned", f"{trips}/status=rejected", f"{out_dir}/audit")


def publish(cleaning: Cleaning, out_dir: str) -> PublishedCleaning:
    """Write cleaned rows, rejected rows and the audit under ``out_dir``.

    Cleaned and rejected rows are written by one job into a table
    partitioned by status and month. Only the months being processed are
    replaced; a processed month left without rows becomes empty; other months
    keep what they held. Re-running the same months after a stop gives the
    same tables.

    Besides the two fence passes, the landing rows are read once in full. The
    audit is then assembled from the rejected rows' month and rule columns and
    a month-only scan of the landing rows.
    """
    spark = cleaning.landing.sparkSession
    paths = published_paths(out_dir)
    status = F.when(F.col("rule").isNull(), F.lit("cleaned")).otherwise(F.lit("rejected"))
    rows = cleaning.flagged.withColumn("status", status)
    stored = T.StructType([f for f in rows.schema.fields if f.name != "status"])

    landing = cleaning.landing
    if cleaning.months is not None:
        landing = landing.where(F.col("month").isin(list(cleaning.months)))
    counts = landing.groupBy("month").agg(F.count(F.lit(1)).alias("before"))
    before = spark.createDataFrame(counts.collect(), counts.schema)
    processed = {row["month"] for row in before.collect()} | set(cleaning.months or [])
    # An earlier run's rejected rows must not count towards this run's audit.
    sinks.empty_months(spark, paths.rejected_path, stored, processed)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("status", "month")
        .parquet(paths.trips_path)
    )

    rejected = sinks.read_months(spark, paths.rejected_path, schemas.REJECTED)
    if cleaning.months is not None:
        rejected = rejected.where(F.col("month").isin(list(cleaning.months)))
    r = F.col("rule")
    by_rule = rejected.groupBy("month").agg(
        F.count(F.lit(1)).alias("_rejected"),
        F.count_if(r.isin(["licensee", "null"])).alias("_early"),
        F.count_if(r == F.lit("fence")).alias("outliers"),
    )
    audit = (
        before.join(by_rule, "month", "left")
        .join(cleaning.fences.select("month", "lower_fence", "upper_fence"), "month", "left")
        .select(
            "month",
            "before",
            (F.col("before") - F.coalesce(F.col("_early"), F.lit(0))).alias("after_null"),
            F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
            (F.col("before") - F.coalesce(F.col("_rejected"), F.lit(0))).alias("after"),
            "lower_fence",
            "upper_fence",
        )
    )
    audit_rows = audit.collect()
    with_clean = {row["month"] for row in audit_rows if row["after"] > 0}
    sinks.empty_months(spark, paths.cleaned_path, stored, processed - with_clean)
    audit_df = spark.createDataFrame(audit_rows, audit.schema)
    audit_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
        paths.audit_path
    )
    return paths


def read_cleaned(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    return sinks.read_months(spark, path, feed.clean_schema)


# ---------------------------------------------------------------------------
# Jobs over a folder of landing tables (taxi_trips, rideshare_trips, taxi_zones)


# Where each feed's published cleaned table lies, by feed name. Jobs that get it read that table instead of
# cleaning the feed's landing rows.
Published = Mapping[str, str]


def cleaned_trips(spark: SparkSession, data_dir: str, feed: Feed, cleaned: Published | None = None) -> DataFrame:
    """The cleaned rows of a feed: those published at ``cleaned[feed.name]``, or else computed from its landing table."""
    if cleaned and feed.name in cleaned:
        return read_cleaned(spark, cleaned[feed.name], feed)
    return open_cleaning(spark, data_dir, feed).cleaned


def publish_version(cleaning: Cleaning, table_dir: str) -> int:
    """Publish the cleaned rows as the next version of the table at ``table_dir``; returns its number.

    Months that the landing rows don't touch keep the rows of the version before. Readers see either
    version as a whole, and a stop before the end leaves the table as it was.
    """
    months = {r["month"] for r in cleaning.landing.select("month").distinct().collect()}
    if cleaning.months is not None:
        months = set(cleaning.months)
    return versions.write_version(cleaning.cleaned, table_dir, months)


def _clean_and_publish(spark: SparkSession, data_dir: str, feed: Feed) -> tuple[PublishedCleaning, Cleaning]:
    cleaning = open_cleaning(spark, data_dir, feed)
    paths = publish(cleaning, new_output_folder(spark, f"{feed.name}_clean"))
    return paths, cleaning


def taxi_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all taxi landing months and publish them; returns the published cleaned table."""
    paths, _ = _clean_and_publish(spark, data_dir, feeds_mod.TAXI)
    return read_cleaned(spark, paths.cleaned_path, feeds_mod.TAXI)


def rideshare_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all rideshare landing months (licensee HV0003) and publish them."""
    paths, _ = _clean_and_publish(spark, data_dir, feeds_mod.RIDESHARE)
    return read_cleaned(spark, paths.cleaned_path, feeds_mod.RIDESHARE)


def clean_months(
    spark: SparkSession, data_dir: str, feed: Feed, table_dir: str, months: Iterable[str] | None = None
) -> PublishedCleaning:
    """(Re)clean the given months (default: every landing month) into an existing table folder.

    Only the processed months are replaced; a processed month without
    survivors is left empty; other months keep what they held. Running it
    again for the same months, for example after a stop, gives the same
    tables, so a partly written or interrupted earlier run is simply redone.
    """
    if months is None:
        landing = tables.read_landing(spark, tables.table_path(data_dir, feed.landing_table), feed)
        months = [r["month"] for r in landing.select("month").distinct().collect()]
    return publish(open_cleaning(spark, data_dir, feed, months), table_dir)


def taxi_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaning and return the quarantined taxi rows with their first failed rule."""
    paths, _ = _clean_and_publish(spark, data_dir, feeds_mod.TAXI)
    return sinks.read_months(spark, paths.rejected_path, schemas.REJECTED)


def rideshare_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    paths, _ = _clean_and_publish(spark, data_dir, feeds_mod.RIDESHARE)
    return sinks.read_months(spark, paths.rejected_path, schemas.REJECTED)


def taxi_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month taxi counts before and after the null rule, outliers, survivors and fences."""
    return open_cleaning(spark, data_dir, feeds_mod.TAXI).audit


def rideshare_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_cleaning(spark, data_dir, feeds_mod.RIDESHARE).audit


def taxi_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, sketch quantiles of taxi fare per mile and the fences derived from them."""
    c = open_cleaning(spark, data_dir, feeds_mod.TAXI)
    return approximate_fences(c.tagged.where(F.col("_pre_rule").isNull()))


def rideshare_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    c = open_cleaning(spark, data_dir, feeds_mod.RIDESHARE)
    return approximate_fences(c.tagged.where(F.col("_pre_rule").isNull()))


def taxi_cleaned_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned taxi rows per month and vendor."""
    return (
        cleaned_trips(spark, data_dir, feeds_mod.TAXI)
        .groupBy("month", "VendorID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rideshare_cleaned_base_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rideshare rows per month and dispatching base (exact text)."""
    return (
        cleaned_trips(spark, data_dir, feeds_mod.RIDESHARE)
        .groupBy("month", "dispatching_base_num")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------------------
# Reference SQL: the cleaned tables, rejected rows and audits written directly
# over the landing tables with window-function quantiles.

_TAXI_TAGGED_SQL = """
SELECT *,
  CASE
    WHEN NOT coalesce(trip_id IS NOT NULL AND month IS NOT NULL AND VendorID IS NOT NULL
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND RatecodeID IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
      AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND extra IS NOT NULL AND NOT isnan(extra)
      AND mta_tax IS NOT NULL AND NOT isnan(mta_tax) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
      AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
      AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
      AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
      AND airport_fee IS NOT NULL AND NOT isnan(airport_fee)
      AND trip_time IS NOT NULL AND NOT isnan(trip_time)
      AND fare_per_miles IS NOT NULL AND NOT isnan(fare_per_miles), false) THEN 'null'
    WHEN NOT coalesce(PULocationID IN (SELECT LocationID FROM taxi_zones)
      AND DOLocationID IN (SELECT LocationID FROM taxi_zones), false) THEN 'zone'
    WHEN NOT coalesce(pickup_datetime >= CAST(month || '-01' AS TIMESTAMP)
      AND pickup_datetime < CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)
      AND dropoff_datetime >= CAST(month || '-01' AS TIMESTAMP)
      AND dropoff_datetime < CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP), false) THEN 'time'
    WHEN NOT (passenger_count >= 0 AND trip_distance >= 0 AND fare_amount >= 0 AND extra >= 0
      AND mta_tax >= 0 AND tip_amount >= 0 AND tolls_amount >= 0 AND improvement_surcharge >= 0
      AND total_amount >= 0 AND congestion_surcharge >= 0 AND airport_fee >= 0 AND trip_time >= 0
      AND fare_per_miles >= 0) THEN 'negative'
    WHEN NOT (passenger_count > 0 AND trip_distance > 0 AND trip_time > 0) THEN 'non_positive'
    WHEN VendorID NOT IN (1, 2) THEN 'vendor'
    WHEN RatecodeID NOT IN (1, 2, 3, 4, 5, 6) THEN 'rate_code'
    WHEN payment_type NOT IN (1, 2, 3, 4, 5, 6) THEN 'payment_type'
    WHEN NOT (trip_distance < 500) THEN 'distance_cap'
    WHEN NOT (trip_time < 750) THEN 'time_cap'
  END AS pre_rule
FROM (
  SELECT trip_id, month, VendorID,
    tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, Airport_fee AS airport_fee,
    CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60 AS trip_time,
    CASE WHEN trip_distance = 0 THEN NULL ELSE total_amount / trip_distance END AS fare_per_miles
  FROM taxi_trips
) w
"""

_RIDESHARE_TAGGED_SQL = """
SELECT *,
  CASE
    WHEN NOT coalesce(hvfhs_license_num = 'HV0003', false) THEN 'licensee'
    WHEN NOT coalesce(trip_id IS NOT NULL AND month IS NOT NULL AND hvfhs_license_num IS NOT NULL
      AND dispatching_base_num IS NOT NULL AND originating_base_num IS NOT NULL
      AND request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND trip_time IS NOT NULL AND NOT isnan(trip_time)
      AND base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare)
      AND tolls IS NOT NULL AND NOT isnan(tolls) AND bcf IS NOT NULL AND NOT isnan(bcf)
      AND sales_tax IS NOT NULL AND NOT isnan(sales_tax)
      AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
      AND airport_fee IS NOT NULL AND NOT isnan(airport_fee) AND tips IS NOT NULL AND NOT isnan(tips)
      AND driver_pay IS NOT NULL AND NOT isnan(driver_pay)
      AND shared_request_flag IS NOT NULL AND shared_match_flag IS NOT NULL
      AND access_a_ride_flag IS NOT NULL AND wav_request_flag IS NOT NULL AND wav_match_flag IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
      AND waiting_time IS NOT NULL AND NOT isnan(waiting_time)
      AND fare_per_miles IS NOT NULL AND NOT isnan(fare_per_miles), false) THEN 'null'
    WHEN NOT coalesce(PULocationID IN (SELECT LocationID FROM taxi_zones)
      AND DOLocationID IN (SELECT LocationID FROM taxi_zones), false) THEN 'zone'
    WHEN NOT coalesce(
      request_datetime >= CAST(month || '-01' AS TIMESTAMP)
      AND request_datetime < CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)
      AND on_scene_datetime >= CAST(month || '-01' AS TIMESTAMP)
      AND on_scene_datetime < CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)
      AND pickup_datetime >= CAST(month || '-01' AS TIMESTAMP)
      AND pickup_datetime < CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)
      AND dropoff_datetime >= CAST(month || '-01' AS TIMESTAMP)
      AND dropoff_datetime < CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP), false)
      THEN 'time'
    WHEN NOT (trip_distance >= 0 AND trip_time >= 0 AND base_passenger_fare >= 0 AND tolls >= 0
      AND bcf >= 0 AND sales_tax >= 0 AND congestion_surcharge >= 0 AND airport_fee >= 0
      AND tips >= 0 AND driver_pay >= 0 AND total_amount >= 0 AND waiting_time >= 0
      AND fare_per_miles >= 0) THEN 'negative'
    WHEN NOT (trip_distance > 0 AND trip_time > 0) THEN 'non_positive'
    WHEN NOT (trip_distance < 500) THEN 'distance_cap'
    WHEN NOT (trip_time < 750) THEN 'time_cap'
  END AS pre_rule
FROM (
  SELECT trip_id, month, hvfhs_license_num, dispatching_base_num, originating_base_num,
    request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
    PULocationID, DOLocationID, trip_miles AS trip_distance,
    CAST(trip_time AS DOUBLE) / 60 AS trip_time,
    base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
    shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag,
    base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS total_amount,
    CAST(date_diff('second', request_datetime, on_scene_datetime) AS DOUBLE) / 60 AS waiting_time,
    CASE WHEN trip_miles = 0 THEN NULL
      ELSE (base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips)
        / trip_miles END AS fare_per_miles
  FROM rideshare_trips
) w
"""

_EXACT_FENCES_SQL = """
SELECT month, max(n) AS rows,
  max(CASE WHEN rn = CAST(ceil(n * 0.1) AS BIGINT) THEN fare_per_miles END) AS q10,
  max(CASE WHEN rn = CAST(ceil(n * 0.9) AS BIGINT) THEN fare_per_miles END) AS q90
FROM (
  SELECT month, fare_per_miles,
    row_number() OVER (PARTITION BY month ORDER BY fare_per_miles) AS rn,
    count(*) OVER (PARTITION BY month) AS n
  FROM tagged WHERE pre_rule IS NULL
) r
GROUP BY month
"""

_FLAGGED_SQL = """
SELECT t.*, coalesce(t.pre_rule,
  CASE WHEN NOT coalesce(t.fare_per_miles BETWEEN f.q10 - 1.5 * (f.q90 - f.q10)
    AND f.q90 + 1.5 * (f.q90 - f.q10), false) THEN 'fence' END) AS rule,
  f.q10 - 1.5 * (f.q90 - f.q10) AS lower_fence, f.q90 + 1.5 * (f.q90 - f.q10) AS upper_fence
FROM tagged t LEFT JOIN fences f ON t.month = f.month
"""

TAXI_CLEAN_COLUMNS_SQL = (
    "trip_id, month, VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, trip_time, "
    "fare_per_miles"
)
RIDESHARE_CLEAN_COLUMNS_SQL = (
    "trip_id, month, dispatching_base_num, request_datetime, on_scene_datetime, pickup_datetime, "
    "dropoff_datetime, PULocationID, DOLocationID, trip_distance, trip_time, base_passenger_fare, tolls, "
    "bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, total_amount, waiting_time, "
    "fare_per_miles"
)


def _flagged_views(tagged_sql: str) -> dict[str, str]:
    return {"tagged": tagged_sql, "fences": _EXACT_FENCES_SQL, "flagged": _FLAGGED_SQL}


TAXI_FLAGGED_VIEWS = _flagged_views(_TAXI_TAGGED_SQL)
RIDESHARE_FLAGGED_VIEWS = _flagged_views(_RIDESHARE_TAGGED_SQL)

TAXI_CLEAN_SQL = with_views(
    TAXI_FLAGGED_VIEWS, f"SELECT {TAXI_CLEAN_COLUMNS_SQL} FROM flagged WHERE rule IS NULL"
)
RIDESHARE_CLEAN_SQL = with_views(
    RIDESHARE_FLAGGED_VIEWS, f"SELECT {RIDESHARE_CLEAN_COLUMNS_SQL} FROM flagged WHERE rule IS NULL"
)
TAXI_REJECTED_SQL = with_views(TAXI_FLAGGED_VIEWS, "SELECT trip_id, month, rule FROM flagged WHERE rule IS NOT NULL")
RIDESHARE_REJECTED_SQL = with_views(
    RIDESHARE_FLAGGED_VIEWS, "SELECT trip_id, month, rule FROM flagged WHERE rule IS NOT NULL"
)

_AUDIT_BODY = """
SELECT month, count(*) AS before,
  count(*) FILTER (WHERE rule IS NULL OR rule NOT IN ('licensee', 'null')) AS after_null,
  count(*) FILTER (WHERE rule = 'fence') AS outliers,
  count(*) FILTER (WHERE rule IS NULL) AS after,
  max(lower_fence) AS lower_fence, max(upper_fence) AS upper_fence
FROM flagged GROUP BY month
"""
TAXI_CLEANING_AUDIT_SQL = with_views(TAXI_FLAGGED_VIEWS, _AUDIT_BODY)
RIDESHARE_CLEANING_AUDIT_SQL = with_views(RIDESHARE_FLAGGED_VIEWS, _AUDIT_BODY)

_VENDOR_COUNTS_BODY = "SELECT month, VendorID, count(*) AS rows FROM clean GROUP BY month, VendorID"
TAXI_CLEANED_VENDOR_COUNTS_SQL = with_views({"clean": TAXI_CLEAN_SQL}, _VENDOR_COUNTS_BODY)
RIDESHARE_CLEANED_BASE_COUNTS_SQL = with_views(
    {"clean": RIDESHARE_CLEAN_SQL},
    "SELECT month, dispatching_base_num, count(*) AS rows FROM clean GROUP BY month, dispatching_base_num",
)
