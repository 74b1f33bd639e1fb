"""Declared schemas of the inputs.

Landing files are read with these schemas rather than with inferred types, so
that a month whose file stores a narrower integer type still lines up with the
others and a missing column reads as null instead of failing the scan.
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TAXI_LANDING = _struct(
    ("trip_id", _L),
    ("month", _S),
    ("VendorID", _I),
    ("tpep_pickup_datetime", _NTZ),
    ("tpep_dropoff_datetime", _NTZ),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("Airport_fee", _D),
)

RIDESHARE_LANDING = _struct(
    ("trip_id", _L),
    ("month", _S),
    ("hvfhs_license_num", _S),
    ("dispatching_base_num", _S),
    ("originating_base_num", _S),
    ("request_datetime", _NTZ),
    ("on_scene_datetime", _NTZ),
    ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("trip_miles", _D),
    ("trip_time", _L),
    ("base_passenger_fare", _D),
    ("tolls", _D),
    ("bcf", _D),
    ("sales_tax", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("tips", _D),
    ("driver_pay", _D),
    ("shared_request_flag", _S),
    ("shared_match_flag", _S),
    ("access_a_ride_flag", _S),
    ("wav_request_flag", _S),
    ("wav_match_flag", _S),
)

TAXI_CLEAN = _struct(
    ("trip_id", _L),
    ("month", _S),
    ("VendorID", _I),
    ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("trip_time", _D),
    ("fare_per_miles", _D),
)

RIDESHARE_CLEAN = _struct(
    ("trip_id", _L),
    ("month", _S),
    ("dispatching_base_num", _S),
    ("request_datetime", _NTZ),
    ("on_scene_datetime", _NTZ),
    ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("trip_distance", _D),
    ("trip_time", _D),
    ("base_passenger_fare", _D),
    ("tolls", _D),
    ("bcf", _D),
    ("sales_tax", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("tips", _D),
    ("driver_pay", _D),
    ("total_amount", _D),
    ("waiting_time", _D),
    ("fare_per_miles", _D),
)

ZONE_LOOKUP = _struct(
    ("LocationID", _I),
    ("Borough", _S),
    ("Zone", _S),
    ("service_zone", _S),
)

_POINT = T.ArrayType(_D)
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(_POINT)))

ZONE_SHAPES = T.StructType(
    [
        T.StructField("shape_id", _I, True),
        T.StructField("LocationID", _I, True),
        T.StructField("zone", _S, True),
        T.StructField("borough", _S, True),
        T.StructField("geometry", GEOMETRY, True),
    ]
)

DAILY_WEATHER = _struct(
    ("datetime", T.DateType()),
    ("name", _S),
    ("tempmax", _D),
    ("tempmin", _D),
    ("temp", _D),
    ("feelslike", _D),
    ("humidity", _D),
    ("precip", _D),
    ("precipprob", _D),
    ("preciptype", _S),
    ("windspeed", _D),
    ("conditions", _S),
    ("description", _S),
)

REJECTED = _struct(("trip_id", _L), ("month", _S), ("rule", _S))
