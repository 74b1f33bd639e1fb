"""The two trip feeds and the values in which they differ.

Both feeds share every operator; a ``Feed`` holds what changes between them:
landing schema, renames, derived columns, the ordered cleaning rules, the
measures analysed downstream and the columns the fare model uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridelens.functions import derive
from ridelens.sources import schemas


@dataclass(frozen=True)
class Feed:
    name: str
    landing_table: str
    landing_schema: T.StructType
    clean_schema: T.StructType
    # landing name -> working name
    renames: tuple[tuple[str, str], ...]
    derive: Callable[[DataFrame], DataFrame]
    # dropped before the null rule, so their nulls do not reject a row
    drop_before_nulls: tuple[str, ...]
    timestamps: tuple[str, ...]
    measures: tuple[str, ...]
    positive: tuple[str, ...]
    # (rule name, column, allowed codes) checked after the sign rules
    allowed_codes: tuple[tuple[str, str, tuple[int, ...]], ...]
    licensee: str | None
    # column that splits the landing profile (vendor or licensee)
    group_column: str
    # column whose values are the strata of the analysis sample
    strata_column: str
    sample_fraction: float
    tip_column: str
    model_categoricals: tuple[str, ...]
    model_timestamps: tuple[str, ...]
    model_numerics: tuple[str, ...]
    # measure names used by landing profiles (landing names for the landing frame)
    profile_measures: tuple[str, ...]

    @property
    def clean_columns(self) -> list[str]:
        return [f.name for f in self.clean_schema.fields]

    def rule_names(self) -> list[str]:
        names = ["licensee"] if self.licensee else []
        names += ["null", "zone", "time", "negative", "non_positive"]
        names += [rule for rule, _, _ in self.allowed_codes]
        names += ["distance_cap", "time_cap", "fence"]
        return names


# Distance and duration caps (exclusive) shared by both feeds: miles and minutes.
DISTANCE_CAP = 500.0
TIME_CAP = 750.0
# Fare-per-mile fence: quantile probabilities and the multiple of their spread.
FENCE_LOW_P = 0.1
FENCE_HIGH_P = 0.9
FENCE_WIDTH = 1.5
# First pickup instant that belongs to the model's test period.
MODEL_TEST_START = "2023-11-01 00:00:00"
SAMPLE_SEED = 42


def _derive_taxi(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "trip_time": derive.elapsed_minutes("pickup_datetime", "dropoff_datetime"),
        }
    ).withColumn("fare_per_miles", derive.ratio("total_amount", "trip_distance"))


RIDESHARE_CHARGES = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)


def _derive_rideshare(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "total_amount": derive.left_to_right_sum(RIDESHARE_CHARGES),
            "waiting_time": derive.elapsed_minutes("request_datetime", "on_scene_datetime"),
            "trip_time": derive.seconds_to_minutes("trip_time"),
        }
    ).withColumn("fare_per_miles", derive.ratio("total_amount", "trip_distance"))


TAXI_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "trip_time",
    "fare_per_miles",
)

RIDESHARE_MEASURES = (
    "trip_distance",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
    "total_amount",
    "waiting_time",
    "fare_per_miles",
)

TAXI = Feed(
    name="taxi",
    landing_table="taxi_trips",
    landing_schema=schemas.TAXI_LANDING,
    clean_schema=schemas.TAXI_CLEAN,
    renames=(
        ("Airport_fee", "airport_fee"),
        ("tpep_pickup_datetime", "pickup_datetime"),
        ("tpep_dropoff_datetime", "dropoff_datetime"),
    ),
    derive=_derive_taxi,
    drop_before_nulls=("store_and_fwd_flag",),
    timestamps=("pickup_datetime", "dropoff_datetime"),
    measures=TAXI_MEASURES,
    positive=("passenger_count", "trip_distance", "trip_time"),
    allowed_codes=(
        ("vendor", "VendorID", (1, 2)),
        ("rate_code", "RatecodeID", (1, 2, 3, 4, 5, 6)),
        ("payment_type", "payment_type", (1, 2, 3, 4, 5, 6)),
    ),
    licensee=None,
    group_column="VendorID",
    strata_column="VendorID",
    sample_fraction=0.10,
    tip_column="tip_amount",
    model_categoricals=("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"),
    model_timestamps=("pickup_datetime", "dropoff_datetime"),
    model_numerics=("trip_distance", "trip_time", "temp", "humidity", "precip"),
    profile_measures=TAXI_MEASURES,
)

RIDESHARE = Feed(
    name="rideshare",
    landing_table="rideshare_trips",
    landing_schema=schemas.RIDESHARE_LANDING,
    clean_schema=schemas.RIDESHARE_CLEAN,
    renames=(("trip_miles", "trip_distance"),),
    derive=_derive_rideshare,
    drop_before_nulls=(),
    timestamps=("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"),
    measures=RIDESHARE_MEASURES,
    positive=("trip_distance", "trip_time"),
    allowed_codes=(),
    licensee="HV0003",
    group_column="hvfhs_license_num",
    strata_column="dispatching_base_num",
    sample_fraction=0.05,
    tip_column="tips",
    model_categoricals=("dispatching_base_num", "PULocationID", "DOLocationID"),
    model_timestamps=("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"),
    model_numerics=("trip_distance", "trip_time", "waiting_time", "temp", "humidity", "precip"),
    profile_measures=RIDESHARE_MEASURES,
)

FEEDS = {"taxi": TAXI, "rideshare": RIDESHARE}


def working_frame(feed: Feed, landing: DataFrame) -> DataFrame:
    """Landing rows renamed and with the feed's derived columns added; no row is removed."""
    renamed = landing.withColumnsRenamed(dict(feed.renames))
    return feed.derive(renamed)
