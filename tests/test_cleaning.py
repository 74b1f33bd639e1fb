import pytest
from frames import assert_same_rows, run_sql
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.plans import cleaning


@pytest.mark.parametrize(
    "job, sql",
    [
        (cleaning.taxi_clean, cleaning.TAXI_CLEAN_SQL),
        (cleaning.rideshare_clean, cleaning.RIDESHARE_CLEAN_SQL),
        (cleaning.taxi_rejected_trips, cleaning.TAXI_REJECTED_SQL),
        (cleaning.rideshare_rejected_trips, cleaning.RIDESHARE_REJECTED_SQL),
        (cleaning.taxi_cleaning_audit, cleaning.TAXI_CLEANING_AUDIT_SQL),
        (cleaning.rideshare_cleaning_audit, cleaning.RIDESHARE_CLEANING_AUDIT_SQL),
        (cleaning.taxi_cleaned_vendor_counts, cleaning.TAXI_CLEANED_VENDOR_COUNTS_SQL),
        (cleaning.rideshare_cleaned_base_counts, cleaning.RIDESHARE_CLEANED_BASE_COUNTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize("feed", [feeds.TAXI, feeds.RIDESHARE], ids=lambda f: f.name)
def test_cleaned_and_rejected_partition_the_landing_rows(spark, small_dir, feed):
    c = cleaning.open_cleaning(spark, small_dir, feed)
    landing = c.landing.count()
    assert c.cleaned.count() + c.rejected.count() == landing
    by_rule = {r["rule"]: r["count"] for r in c.rejected.groupBy("rule").count().collect()}
    assert set(by_rule) <= set(feed.rule_names())


def test_approximate_fences_are_within_rank_error(spark, medium_dir):
    c = cleaning.open_cleaning(spark, medium_dir, feeds.TAXI)
    reached = c.tagged.where(F.col("_pre_rule").isNull())
    fences = {r["month"]: r for r in cleaning.taxi_outlier_fences(spark, medium_dir).collect()}
    for month, row in fences.items():
        values = sorted(
            r[0] for r in reached.where(F.col("month") == month).select("fare_per_miles").collect()
        )
        n = len(values)
        assert row["rows"] == n
        for p, q in ((0.1, row["q10"]), (0.9, row["q90"])):
            exact = -(-int(p * 10) * n // 10)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, "a sketch quantile is a present value"
            assert min(abs(r - exact) for r in ranks) <= 0.05 * n
        spread = row["q90"] - row["q10"]
        assert row["lower_fence"] == row["q10"] - 1.5 * spread
        assert row["upper_fence"] == row["q90"] + 1.5 * spread
