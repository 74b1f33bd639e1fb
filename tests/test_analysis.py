import pytest
from frames import assert_same_rows, run_sql
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.operators import sampling, stats
from ridelens.plans import analysis, cleaning

JOBS = [
    "taxi_daily_means",
    "rideshare_daily_means",
    "taxi_hourly_means",
    "rideshare_hourly_means",
    "mean_points",
    "taxi_vendor_averages",
    "rideshare_base_averages",
    "taxi_cleaned_ranges",
    "rideshare_cleaned_ranges",
    "taxi_measure_histograms",
    "rideshare_measure_histograms",
    "taxi_box_summaries",
    "rideshare_box_summaries",
    "taxi_monthly_correlations",
    "rideshare_monthly_correlations",
    "taxi_weather_correlations",
    "rideshare_weather_correlations",
    "taxi_trips_with_weather",
    "rideshare_trips_with_weather",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, small_dir, name):
    job = getattr(analysis, name)
    sql = getattr(analysis, name.upper() + "_SQL")
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, sql))


def test_histogram_edges_and_constant_columns(spark):
    df = spark.createDataFrame([(0.0, 3.0), (5.0, 3.0), (10.0, 3.0)], "x double, c double")
    rows = {(r["measure"], r["bin"]): r for r in stats.histograms(df, ["x", "c"], 2).collect()}
    assert [rows[("x", b)]["frequency"] for b in (0, 1)] == [1, 2]
    assert (rows[("c", 0)]["bin_lo"], rows[("c", 1)]["bin_hi"]) == (2.5, 3.5)
    assert rows[("c", 0)]["frequency"] + rows[("c", 1)]["frequency"] == 3


def test_constant_column_has_no_correlation_in_any_partitioning(spark):
    rows = [(2023.0, float(i), 2.0 * i if i != 5 else None) for i in range(40)]
    for parts in (1, 3, 13):
        df = spark.createDataFrame(rows, "k double, x double, y double").repartition(parts)
        got = {(r["x"], r["y"]): r["r"] for r in stats.correlations(df, [], ["k", "x", "y"], complete=["k", "x"]).collect()}
        assert got[("k", "k")] is None and got[("k", "x")] is None
        assert got[("x", "y")] == pytest.approx(1.0) and got[("y", "x")] == got[("x", "y")]
        assert got[("x", "x")] == 1.0


def test_hourly_means_pool_months(spark):
    df = spark.createDataFrame(
        [("2023-06-05 08:10:00", 10.0), ("2023-07-05 08:40:00", 20.0)], "pickup_datetime string, v double"
    ).withColumn("pickup_datetime", F.col("pickup_datetime").cast("timestamp_ntz"))
    out = stats.group_means(df, [F.hour("pickup_datetime").alias("hour")], ["v"]).collect()
    assert [(r["hour"], r["v"]) for r in out] == [(8, 15.0)]


def test_stratified_sample_is_stable_and_keeps_copies_together(spark, medium_dir):
    cleaned = cleaning.cleaned_trips(spark, medium_dir, feeds.TAXI).cache()
    a = sampling.stratified_sample(cleaned.repartition(1), "VendorID", 0.10, 42)
    b = sampling.stratified_sample(cleaned.repartition(7), "VendorID", 0.10, 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {r["VendorID"]: r["count"] for r in cleaned.groupBy("VendorID").count().collect()}
    kept = {r["VendorID"]: r["count"] for r in a.groupBy("VendorID").count().collect()}
    for v, n in per.items():
        assert abs(kept.get(v, 0) - 0.10 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    dup = cleaned.groupBy(*cleaned.columns).count().where("count > 1")
    kept_dups = a.groupBy(*a.columns).count()
    both = dup.join(kept_dups, cleaned.columns, "inner").where(dup["count"] != kept_dups["count"])
    assert both.count() == 0
    cleaned.unpersist()


def test_fixed_size_sample_is_exact_and_stable(spark, small_dir):
    cleaned = cleaning.cleaned_trips(spark, small_dir, feeds.TAXI).cache()
    n = cleaned.count()
    a = sampling.fixed_size_sample(cleaned.repartition(1), 100, 42).collect()
    b = sampling.fixed_size_sample(cleaned.repartition(5), 100, 42).collect()
    assert len(a) == 100 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sampling.fixed_size_sample(cleaned, 10 * n, 42).count() == n
    cleaned.unpersist()


def test_curated_sample_is_written_with_its_weather_copy(spark, small_dir):
    sample = analysis.taxi_curate_sample(spark, small_dir)
    cleaned = cleaning.cleaned_trips(spark, small_dir, feeds.TAXI)
    assert sample.exceptAll(cleaned).count() == 0
    assert sample.columns == feeds.TAXI.clean_columns
    folder = sample.inputFiles()[0].split("/sample/")[0]
    weather = spark.read.parquet(f"{folder}/sample_with_weather")
    assert {"temp", "humidity", "precip"} < set(weather.columns)
    assert 0 < weather.count() <= sample.count()
