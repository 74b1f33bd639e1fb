import contextlib
import io
import uuid

from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.operators import geometry, sets
from ridelens.plans import cleaning
from ridelens.session import shared_folder
from ridelens.sources import schemas, sinks, tables


def _folder(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_zone_lookup_round_trips_through_csv_with_blanks_kept(spark, odd_dir):
    zones = tables.read_zone_lookup(spark, f"{odd_dir}/taxi_zones.parquet")
    path = _folder(spark, "zones") + "/zones.csv"
    (
        zones.coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = tables.read_zone_lookup(spark, path, "csv")
    assert back.schema == schemas.ZONE_LOOKUP
    assert back.exceptAll(zones).count() == 0 and zones.exceptAll(back).count() == 0


def test_zone_shapes_round_trip_through_geojson(spark, small_dir):
    shapes = tables.read_zone_shapes(spark, f"{small_dir}/zone_shapes.parquet")
    features = geometry.geojson_features(shapes, proj=None, properties=["shape_id", "zone", "borough"])
    path = _folder(spark, "shapes") + "/shapes.geojson"
    sinks.write_text_lines(features, path, "feature")
    back = tables.read_zone_shapes(spark, path, "json")
    assert back.exceptAll(shapes).count() == 0 and shapes.exceptAll(back).count() == 0


def test_landing_month_comes_from_the_file_name_when_absent(spark, small_dir):
    landing = tables.read_landing(spark, f"{small_dir}/taxi_trips.parquet", feeds.TAXI)
    folder = _folder(spark, "monthly")
    june = landing.where(F.col("month") == "2023-06").drop("month")
    june.write.parquet(f"{folder}/2023-06.parquet")
    back = tables.read_landing(spark, f"{folder}/2023-06.parquet", feeds.TAXI)
    assert back.select("month").distinct().collect()[0]["month"] == "2023-06"
    assert back.count() == june.count()


def test_month_writes_replace_only_the_given_months(spark, small_dir):
    landing = tables.read_landing(spark, f"{small_dir}/taxi_trips.parquet", feeds.TAXI).select("trip_id", "month")
    path = _folder(spark, "months")
    sinks.write_months(landing, path, [], [])
    july = landing.where(F.col("month") == "2023-07").limit(3)
    sinks.write_months(july, path, ["2023-07", "2023-08"], ["2023-07"])
    back = sinks.read_months(spark, path, landing.schema)
    counts = {r["month"]: r["count"] for r in back.groupBy("month").count().collect()}
    assert counts["2023-07"] == 3 and "2023-08" not in counts
    assert counts["2023-06"] == landing.where(F.col("month") == "2023-06").count()




def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    assert sets.union_all([a, a, a]).count() == 3


def test_cleaning_plan_has_no_python_and_broadcasts_dimensions(spark, small_dir):
    plan = cleaning.cleaned_trips(spark, small_dir, feeds.TAXI)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SortMergeJoin" not in plan


def test_a_folder_of_monthly_datasets_is_one_scan(spark, small_dir):
    landing = tables.read_landing(spark, f"{small_dir}/taxi_trips.parquet", feeds.TAXI)
    folder = _folder(spark, "layer")
    for month in ("2023-06", "2023-07"):
        landing.where(F.col("month") == month).drop("month").write.parquet(f"{folder}/{month}.parquet")
    back = tables.read_landing(spark, folder, feeds.TAXI)
    got = {r["month"]: r["count"] for r in back.groupBy("month").count().collect()}
    want = {r["month"]: r["count"] for r in landing.where(F.col("month").isin("2023-06", "2023-07")).groupBy("month").count().collect()}
    assert got == want


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_row_counts_read_only_the_month_column(spark, small_dir):
    from ridelens.plans import profiling

    plan = _plan(profiling.landing_row_counts(spark, small_dir))
    assert "ReadSchema: struct<month:string>" in plan


def test_chosen_months_are_filtered_in_the_scan(spark, small_dir):
    run = cleaning.open_cleaning(spark, small_dir, feeds.TAXI, ["2023-07"])
    plan = _plan(run.tagged)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(month,2023-07)" in line or "In(month, [2023-07]" in line for line in pushed), pushed


def test_months_that_store_a_column_in_different_types_read_as_one_table(spark, odd_dir):
    landing = tables.read_landing(spark, f"{odd_dir}/taxi_trips.parquet", feeds.TAXI)
    folder = _folder(spark, "mixed")
    changes = {
        "2023-06": {},
        "2023-07": {"VendorID": "bigint", "passenger_count": "double", "fare_amount": "string"},
        "2023-08": {"VendorID": "double", "RatecodeID": "float", "month": None, "store_and_fwd_flag": None},
        "2023-09": {"VendorID": "bigint", "passenger_count": "double", "fare_amount": "string"},
    }
    for month, types in changes.items():
        part = landing.where(F.col("month") == month)
        for name, kind in types.items():
            part = part.drop(name) if kind is None else part.withColumn(name, F.col(name).cast(kind))
        if month == "2023-07":
            # as exports of nullable whole numbers have it: NaN stands for a missing value
            part = part.withColumn("passenger_count", F.coalesce("passenger_count", F.lit(float("nan"))))
            part = part.withColumnRenamed("Airport_fee", "airport_fee").drop("month")
        part.write.parquet(f"{folder}/{month}.parquet")
    back = tables.read_landing(spark, folder, feeds.TAXI)
    assert back.schema == landing.schema
    august = F.col("month") == "2023-08"
    want = landing.where(F.col("month").isin(list(changes))).withColumn(
        "store_and_fwd_flag", F.when(~august, F.col("store_and_fwd_flag"))
    )
    assert want.count() > 0
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_fractions_are_no_whole_numbers(spark):
    path = _folder(spark, "fractions") + "/2023-06.parquet"
    spark.createDataFrame([(1.0,), (1.5,), (None,), (float("nan"),), (1e30,)], "VendorID double").write.parquet(path)
    back = [r["VendorID"] for r in tables.read_landing(spark, path, feeds.TAXI).collect()]
    assert sorted(back, key=str) == [1, None, None, None, None]
