import pytest
from frames import assert_same_rows, run_sql

from ridelens import session
from ridelens.plans import profiling

JOBS = [
    "landing_row_counts",
    "landing_group_counts",
    "taxi_landing_null_counts",
    "rideshare_landing_null_counts",
    "taxi_null_rows_by_vendor",
    "rideshare_null_rows_by_licensee",
    "taxi_landing_ranges",
    "rideshare_landing_ranges",
    "taxi_landing_outlier_counts",
    "rideshare_landing_outlier_counts",
    "taxi_landing_profile",
    "rideshare_landing_profile",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, odd_dir, name):
    job = getattr(profiling, name)
    sql = getattr(profiling, name.upper() + "_SQL")
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, sql))


@pytest.mark.parametrize("name", ["taxi", "rideshare"])
def test_profile_reads_the_landing_rows_twice(spark, small_dir, monkeypatch, name):
    read = []
    monkeypatch.setattr(profiling, "kept", lambda rows, *args: read.extend(rows.inputFiles()) or session.kept(rows, *args))
    profile = getattr(profiling, f"{name}_landing_profile")(spark, small_dir)
    assert len([f for f in read if f"{name}_trips" in f]) == 2
    assert not [f for f in profile.inputFiles() if f"{name}_trips" in f]
