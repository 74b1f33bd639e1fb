"""Jobs that start from published tables, and tables in versions."""

import uuid

import numpy as np
import pytest
from frames import assert_same_rows, run_sql
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.plans import analysis, cleaning, comparison, demand, study, zones
from ridelens.session import shared_folder
from ridelens.sources import tables, versions


def _folder(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"


def same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def published(spark, small_dir):
    """A folder without landing tables, and where the cleaned tables are."""
    folder = _folder(spark, "no-landing")
    for table in ("taxi_zones", "zone_shapes", "daily_weather"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    paths = {feed.name: cleaning.clean_months(spark, small_dir, feed, _folder(spark, feed.name)).cleaned_path for feed in (feeds.TAXI, feeds.RIDESHARE)}
    return folder, paths


@pytest.mark.parametrize(
    "module, name",
    [
        (analysis, "taxi_daily_means"),
        (analysis, "rideshare_measure_histograms"),
        (analysis, "mean_points"),
        (zones, "fleet_comparison"),
        (zones, "rideshare_zone_metrics"),
        (comparison, "route_comparison"),
        (comparison, "occupied_vehicles"),
    ],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_jobs_read_published_tables_instead_of_landing_rows(spark, small_dir, published, module, name):
    folder, cleaned = published
    assert_same_rows(getattr(module, name)(spark, folder, cleaned=cleaned), run_sql(small_dir, getattr(module, f"{name.upper()}_SQL")))


def test_study_restarts_at_any_stage(spark, small_dir):
    out = _folder(spark, "study")
    whole = study.refresh(spark, small_dir, out).collect()
    assert [r["feed"] for r in sorted(whole)] == ["rideshare", "taxi"]
    for stage in ("report", "weather"):
        again = study.refresh(spark, small_dir, out, first=stage).collect()
        for a, b in zip(sorted(whole), sorted(again), strict=True):
            assert a.asDict() == {k: v if v is None or isinstance(v, str) else pytest.approx(v, rel=1e-9) for k, v in b.asDict().items()}


def test_forecast_is_the_least_squares_fit_of_earlier_weeks(spark, small_dir, published):
    folder, cleaned = published
    zone_table = tables.read_zone_lookup(spark, f"{folder}/taxi_zones.parquet")
    trips = cleaning.read_cleaned(spark, cleaned["taxi"], feeds.TAXI)
    data = demand.hourly_demand(trips, zone_table).toPandas().pivot(index="pickup_hour", columns="LocationID", values="trips")
    assert data.shape == (183 * 24, zone_table.count()) and data.to_numpy().sum() == trips.count()
    lags = [data.shift(k) for k in demand.LAGS]

    def of(begin, end):
        own = [t[(t.index >= begin) & (t.index < end)].to_numpy().ravel() for t in (data, *lags)]
        return own[0], np.column_stack([np.ones(len(own[0])), *own[1:]])

    y, x = of("2023-06-29", "2023-11-01")
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    expected = of("2023-11-01", "2023-12-01")[1] @ beta
    got = demand.zone_demand_forecast(spark, folder, cleaned=cleaned).where("feed = 'taxi'").orderBy("pickup_hour", "LocationID").toPandas()
    assert np.allclose(got["forecast"], expected, atol=1e-9)


def test_vehicles_in_use_over_midnight_and_at_the_same_instant(spark):
    rows = [
        (1, "2023-06-01 10:00:00", "2023-06-01 11:00:00"),
        (1, "2023-06-01 10:00:00", "2023-06-01 11:00:00"),
        (2, "2023-06-01 11:00:00", "2023-06-01 12:00:00"),
        (3, "2023-06-01 23:00:00", "2023-06-02 00:00:00"),
        (4, "2023-06-02 23:30:00", "2023-06-03 01:00:00"),
        (5, "2023-06-04 10:00:00", "2023-06-04 10:00:00"),
    ]
    trips = spark.createDataFrame(rows, "trip_id long, pickup_datetime string, dropoff_datetime string")
    trips = trips.withColumns({c: F.col(c).cast("timestamp_ntz") for c in trips.columns[1:]})
    got = [(str(r[0]), r[1], str(r[2]), r[3]) for r in comparison.vehicles_in_use(trips).orderBy("date").collect()]
    assert got == [
        ("2023-06-01", 1, "2023-06-01 10:00:00", 3.0),
        ("2023-06-02", 1, "2023-06-02 23:30:00", 0.5),
        ("2023-06-03", 1, "2023-06-03 00:00:00", 1.0),
    ]


def test_versions_switch_as_a_whole_and_stay_readable(spark, monkeypatch):
    table = _folder(spark, "versions")
    rows = spark.createDataFrame([(1, "2023-06"), (1, "2023-06"), (2, "2023-07"), (3, "2023-08")], "v int, month string")
    assert versions.latest_version(spark, table) == 0 and versions.read_version(spark, table, rows.schema).isEmpty()
    assert versions.write_version(rows, table, ["2023-06", "2023-07", "2023-08"]) == 1
    june = spark.createDataFrame([(1, "2023-06"), (9, "2023-06")], rows.schema)

    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if "/versions/" in path:
            raise RuntimeError("stopped for the test")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            versions.write_version(june, table, ["2023-06", "2023-08"])
    assert same(versions.read_version(spark, table, rows.schema), rows)

    assert versions.write_version(june, table, ["2023-06", "2023-08"]) == 2
    assert same(versions.read_version(spark, table, rows.schema), june.union(rows.where("v = 2")))
    assert same(versions.read_version(spark, table, rows.schema, 1), rows)
    changes = sorted(tuple(r) for r in versions.changed_rows(spark, table, rows.schema, 1, 2).collect())
    assert changes == [("added", 9, "2023-06"), ("removed", 1, "2023-06"), ("removed", 3, "2023-08")]
    assert versions.write_version(june, table, ["2023-06", "2023-08"]) == 3
    assert versions.changed_rows(spark, table, rows.schema, 2, 3).isEmpty()
