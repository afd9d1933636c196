"""Test sketch-based approximate aggregations against exact results."""

import pytest
from pyspark.sql.functions import col, concat, localtimestamp, when

from tests.support import connect, to_sorted_tuples
from zonecast.operators.patterns import distinct_customers
from zonecast.plans.demand import approx_distinct_customers
from zonecast.plans.messages import DELAY_QUANTILES, approx_message_delay_quantiles
from zonecast.plans.tables_sql import BOOKING_PICKUPS, decoded


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT dataset, received_at::DATE, list((epoch_us(received_at) - epoch_us(ts)) / 1e6)
        FROM (SELECT 'trips' AS dataset, * FROM {decoded("trip_messages")}
              UNION ALL SELECT 'bookings', * FROM {decoded("booking_messages")})
        WHERE ts IS NOT NULL GROUP BY ALL"""
    delays_by_key = {row[:2]: row[2] for row in connect(data_dir).sql(sql).fetchall()}
    estimates = approx_message_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(delays_by_key)
    for row in estimates:
        delays = delays_by_key[row[:2]]
        assert row.message_count == len(delays)
        for name, quantile in DELAY_QUANTILES.items():
            assert sum(delay < row[name] for delay in delays) <= (
                quantile + 0.002
            ) * len(delays)
            assert sum(delay <= row[name] for delay in delays) >= (
                quantile - 0.002
            ) * len(delays)


def test_customer_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {BOOKING_PICKUPS} SELECT zone, count(*), count(DISTINCT customer_id) FROM pickups
        WHERE zone IS NOT NULL AND ts IS NOT NULL GROUP BY zone ORDER BY zone"""
    exact = connect(data_dir).sql(sql).fetchall()
    estimated = to_sorted_tuples(approx_distinct_customers(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    expected_counts = {"large": 200_000, "medium": 3_000, "nobody": 0}
    zone = when(col("id") < 200_000, "large").when(col("id") < 203_000, "medium")
    pickups_df = spark.range(203_010, numPartitions=1).select(
        zone.otherwise("nobody").alias("zone_name"),
        concat(zone, "id").alias("customer_id"),
        localtimestamp().alias("pickup_ts"),
    )
    baseline = to_sorted_tuples(
        distinct_customers(pickups_df), "zone_name", "customers"
    )
    assert dict(baseline) == pytest.approx(expected_counts, rel=0.05)
    shuffled_df = pickups_df.union(pickups_df).repartition(7)
    assert (
        to_sorted_tuples(distinct_customers(shuffled_df), "zone_name", "customers")
        == baseline
    )
