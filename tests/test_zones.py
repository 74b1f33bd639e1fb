import pytest
from frames import assert_same_rows, run_sql

from ridelens.plans import zones

JOBS = [
    (zones.taxi_zone_metrics, zones.TAXI_ZONE_METRICS_SQL),
    (zones.rideshare_zone_metrics, zones.RIDESHARE_ZONE_METRICS_SQL),
    (zones.taxi_top_zones, zones.TAXI_TOP_ZONES_SQL),
    (zones.rideshare_top_zones, zones.RIDESHARE_TOP_ZONES_SQL),
    (zones.taxi_top_earning_zones, zones.TAXI_TOP_EARNING_ZONES_SQL),
    (zones.taxi_fleet_ratios, zones.TAXI_FLEET_RATIOS_SQL),
    (zones.rideshare_fleet_ratios, zones.RIDESHARE_FLEET_RATIOS_SQL),
    (zones.fleet_comparison, zones.FLEET_COMPARISON_SQL),
    (zones.monthly_fleet_comparison, zones.MONTHLY_FLEET_COMPARISON_SQL),
    (zones.taxi_zone_map_layers, zones.TAXI_ZONE_MAP_LAYERS_SQL),
    (zones.rideshare_zone_map_layers, zones.RIDESHARE_ZONE_MAP_LAYERS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, sql))


def test_trip_shares_add_up_to_one(spark, small_dir):
    rows = zones.taxi_zone_metrics(spark, small_dir).collect()
    assert sum(r["trip_share"] for r in rows) == pytest.approx(1.0)
    assert all(r["proportion_of_total_amount"] == pytest.approx(r["total_amount"] * r["trip_share"]) for r in rows)
