"""Edge cases of the cleaning rules, on rows built by the tests."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.functions import derive
from ridelens.operators import filters
from ridelens.plans import cleaning
from ridelens.sources import schemas


def _taxi_row(i, **kw):
    base = dict(
        trip_id=i,
        month="2023-06",
        VendorID=1,
        tpep_pickup_datetime=datetime(2023, 6, 10, 8, 0, 0),
        tpep_dropoff_datetime=datetime(2023, 6, 10, 8, 20, 0),
        passenger_count=1,
        trip_distance=4.0,
        RatecodeID=1,
        store_and_fwd_flag="N",
        PULocationID=1,
        DOLocationID=2,
        payment_type=1,
        fare_amount=20.0,
        extra=0.0,
        mta_tax=0.5,
        tip_amount=3.0,
        tolls_amount=0.0,
        improvement_surcharge=1.0,
        total_amount=24.5,
        congestion_surcharge=0.0,
        Airport_fee=0.0,
    )
    base.update(kw)
    return tuple(base[f.name] for f in schemas.TAXI_LANDING.fields)


def _zones(spark):
    return spark.createDataFrame([(1, "B", "Z1", "S"), (2, "B", "Z2", "S")], schemas.ZONE_LOOKUP)


def _rules(spark, rows):
    landing = spark.createDataFrame(rows, schemas.TAXI_LANDING)
    tagged = cleaning.tag_rules(feeds.TAXI, landing, _zones(spark))
    return {r["trip_id"]: r["_pre_rule"] for r in tagged.collect()}


def test_zero_distance_is_a_null_ratio_not_an_error(spark):
    rules = _rules(spark, [_taxi_row(1, trip_distance=0.0)])
    assert rules[1] == "null"


def test_month_window_is_half_open(spark):
    late = datetime(2023, 6, 30, 23, 50, 0)
    rows = [
        _taxi_row(1, tpep_pickup_datetime=late, tpep_dropoff_datetime=datetime(2023, 6, 30, 23, 59, 59, 500000)),
        _taxi_row(2, tpep_pickup_datetime=late, tpep_dropoff_datetime=datetime(2023, 7, 1, 0, 0, 0)),
        _taxi_row(3, tpep_pickup_datetime=datetime(2023, 5, 31, 23, 59, 59)),
    ]
    rules = _rules(spark, rows)
    assert rules == {1: None, 2: "time", 3: "time"}


def test_caps_are_strict(spark):
    rows = [
        _taxi_row(1, trip_distance=499.99, total_amount=600.0),
        _taxi_row(2, trip_distance=500.0, total_amount=600.0),
        _taxi_row(3, tpep_dropoff_datetime=datetime(2023, 6, 10, 20, 30, 0)),
    ]
    rules = _rules(spark, rows)
    assert rules == {1: None, 2: "distance_cap", 3: "time_cap"}


def test_null_in_a_dropped_taxi_column_keeps_the_row(spark):
    rules = _rules(spark, [_taxi_row(1, store_and_fwd_flag=None), _taxi_row(2, passenger_count=None)])
    assert rules == {1: None, 2: "null"}


def test_rule_order_picks_the_first_failure(spark):
    rows = [
        _taxi_row(1, PULocationID=99, VendorID=6),
        _taxi_row(2, VendorID=6, RatecodeID=99),
        _taxi_row(3, fare_amount=-1.0, total_amount=-1.0, passenger_count=0),
        _taxi_row(4, passenger_count=0),
    ]
    rules = _rules(spark, rows)
    assert rules == {1: "zone", 2: "vendor", 3: "negative", 4: "non_positive"}


def test_durations_use_whole_seconds(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 6, 1, 1, 0, 0, 900000), datetime(2023, 6, 1, 1, 0, 1, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(derive.elapsed_minutes("a", "b")).collect()[0][0] == 1 / 60


def test_december_rolls_into_january(spark):
    df = spark.createDataFrame([("2023-12",), ("2024-02",)], "month string")
    ends = [r[0] for r in df.select(derive.next_month_start("month")).collect()]
    assert ends == [datetime(2024, 1, 1), datetime(2024, 3, 1)]


def test_null_filters_are_complements_only_without_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c")], "x double, s string")
    assert {r["s"] for r in filters.drop_nulls(df).collect()} == {"a"}
    assert {r["s"] for r in filters.rows_with_nulls(df).collect()} == {"c"}


def test_rideshare_null_in_a_dropped_column_rejects_the_row(spark):
    fields = schemas.RIDESHARE_LANDING.fields
    good = dict(
        trip_id=1, month="2023-06", hvfhs_license_num="HV0003", dispatching_base_num="B1",
        originating_base_num="B1", request_datetime=datetime(2023, 6, 2, 8, 0),
        on_scene_datetime=datetime(2023, 6, 2, 8, 3), pickup_datetime=datetime(2023, 6, 2, 8, 5),
        dropoff_datetime=datetime(2023, 6, 2, 8, 25), PULocationID=1, DOLocationID=2, trip_miles=3.0,
        trip_time=1200, base_passenger_fare=15.0, tolls=0.0, bcf=0.5, sales_tax=1.0,
        congestion_surcharge=0.0, airport_fee=0.0, tips=2.0, driver_pay=12.0, shared_request_flag="N",
        shared_match_flag="N", access_a_ride_flag="N", wav_request_flag="N", wav_match_flag="N",
    )
    bad = dict(good, trip_id=2, originating_base_num=None)
    other = dict(good, trip_id=3, hvfhs_license_num="HV0005")
    landing = spark.createDataFrame([tuple(r[f.name] for f in fields) for r in (good, bad, other)], schemas.RIDESHARE_LANDING)
    tagged = cleaning.tag_rules(feeds.RIDESHARE, landing, _zones(spark))
    rules = {r["trip_id"]: r["_pre_rule"] for r in tagged.collect()}
    assert rules == {1: None, 2: "null", 3: "licensee"}
    waiting = tagged.where(F.col("trip_id") == 1).select("waiting_time", "trip_time", "total_amount").collect()[0]
    assert tuple(waiting) == (3.0, 20.0, 18.5)


@pytest.mark.parametrize("feed", [feeds.TAXI, feeds.RIDESHARE], ids=lambda f: f.name)
def test_rules_leave_no_method_too_long_to_compile(spark, small_dir, capsys, feed):
    cleaning.open_cleaning(spark, small_dir, feed).tagged.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
