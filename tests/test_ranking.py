"""Tests for row numbering, zone ranking and zone ID assignment."""

import pytest
from pyspark.sql.functions import col

from tests.made_up_tables import EDGE_CASE_NAMES
from tests.support import to_sorted_tuples
from zonecast.operators.ranking import rank_zones, top_zones
from zonecast.operators.zones import build_zone_dictionary
from zonecast.plans.baselines import ranked_booking_zones, top_trip_zones

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_zone_ids_are_consecutive_in_code_point_order(spark):
    df = spark.createDataFrame(
        [(name,) for name in EDGE_CASE_NAMES * 3], "zone_name string"
    )
    names = sorted(name for name in EDGE_CASE_NAMES if name is not None)
    assert to_sorted_tuples(build_zone_dictionary(df), "zone_id", "zone_name") == list(
        enumerate(names)
    )


def test_ranks_are_unique_with_ties_broken_by_lowest_zone_id(spark):
    zones = spark.range(500).select(col("id").alias("zone_id"))
    forecast = zones.withColumn("predicted_demand", col("zone_id") % 7 - 2.0)
    expected = list(
        enumerate(sorted(range(500), key=lambda zone: (-(zone % 7), zone)), start=1)
    )
    assert (
        to_sorted_tuples(rank_zones(forecast, "zone_id"), "rank", "zone_id") == expected
    )
    assert (
        to_sorted_tuples(top_zones(forecast, "zone_id"), "rank", "zone_id")
        == expected[:20]
    )


@pytest.mark.parametrize("query", [top_trip_zones, ranked_booking_zones])
def test_chart_contains_top_15_zones_in_rank_order(spark, odd_dir, tmp_path, query):
    top_rows = to_sorted_tuples(
        query(spark, odd_dir, str(tmp_path)), "rank", "zone_name", "predicted_demand"
    )
    assert len(top_rows) > 15
    assert spark.read.parquet(str(tmp_path / "chart")).collect() == [
        row[1:] for row in top_rows[:15]
    ]
