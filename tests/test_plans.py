"""Tests for behavior that matters at scale: physical plan shape and recovery from executor loss."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.made_up_tables import make_booking, write_table
from tests.support import assert_matches_sql, physical_plan
from zonecast.operators import sizing
from zonecast.operators.events import decode_zoned_pickups
from zonecast.operators.zones import encode_records
from zonecast.plans import (
    baselines,
    demand,
    demand_sql,
    features,
    features_sql,
    zones,
    zones_sql,
)
from zonecast.plans.tables import Tables
from zonecast.profiles import BOOKINGS, TRIPS, WINDOW
from zonecast.schemas import BOOKING
from zonecast.session import session_settings
from zonecast.sources.booking_exports import classify_lines, valid_export_records
from zonecast.streaming.counts import live_counts


def test_trip_demand_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, sample_dir
):
    plan = physical_plan(demand.trip_demand(spark, sample_dir))
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,pulocationid:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-01-15T00:00)" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_text_is_parsed_once_per_row(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    lines = spark.read.parquet(tables.path("booking_export_lines"))
    messages = tables.messages(BOOKINGS).read()
    assert physical_plan(demand.booking_demand(spark, sample_dir)).count("RLIKE") == 1
    assert (
        physical_plan(valid_export_records(classify_lines(lines))).count("split(") == 1
    )
    # Extra from_json calls are fallbacks: after a parse error, or to get a number's raw text.
    from_json_pattern = re.compile(r"(OR isnull\(|THEN regexp_replace\()?from_json")
    for df in (
        live_counts(messages, TRIPS),
        decode_zoned_pickups(messages, BOOKINGS).dropna(),
    ):
        assert from_json_pattern.findall(physical_plan(df)).count("") == 1


def test_booking_asof_features_push_down_date_filter(spark, sample_dir):
    plan = physical_plan(features.booking_asof_features(spark, sample_dir))
    assert (
        plan.count("RLIKE") == 1 and "LessThanOrEqual(booking_date,2025-01-20)" in plan
    )


def test_outlier_timestamp_does_not_expand_ranking_history(spark, tmp_path):
    times = [datetime(2025, 1, 1) + step * WINDOW for step in range(5)]
    records = [make_booking(ts, f"zone {n}") for ts in times for n in range(200)]
    records.append(make_booking(datetime(9205, 1, 1), "zone 0"))
    write_table(tmp_path / "bookings.parquet", BOOKING, records)
    history = baselines.booking_top_zones_history(spark, str(tmp_path))
    assert not re.search(r"sequence\([^)]*INTERVAL", physical_plan(history))
    assert history.count() == 3 * 20


def test_dense_series_is_not_shuffled_or_joined(spark, sample_dir):
    plan = physical_plan(features.trip_lag_features(spark, sample_dir))
    assert plan.count("Exchange") == 1 and plan.rindex("Generate") < plan.index(
        "Exchange"
    )
    assert not re.search("Join|Cartesian|FileScan|Python", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(features.trip_asof_features(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 4, Partial", plan)
    assert "LessThan(tpep_pickup_datetime,2024-01-10T18:15)" in plan


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            features.request_asof_features, features_sql.DEMAND_ON_ARRIVAL, id="as-of"
        ),
        pytest.param(
            zones.encode_booking_zones, zones_sql.ENCODED_BOOKINGS, id="dictionary"
        ),
        pytest.param(
            zones.unknown_zone_requests, zones_sql.UNKNOWN_ZONES, id="unknown"
        ),
    ],
)
def test_joins_do_not_broadcast_above_threshold(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        result = query(spark, odd_dir)
        assert "Broadcast" not in physical_plan(result)
        assert_matches_sql(result, statement, odd_dir)


def test_encoding_spreads_skewed_key_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    records = spark.range(8000).withColumn("zone_name", lit("Hub"))
    dictionary = spark.createDataFrame([("Hub", 7)], "zone_name string, zone_id long")
    encoded = encode_records(records, dictionary, "id").withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        n for _, n in encoded.groupBy("task").agg(count("zone_id")).collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500


def test_intermediate_results_survive_executor_loss(spark, odd_dir):
    results_by_statement = {
        demand_sql.DENSE_BOOKING_DEMAND: demand.dense_booking_demand(spark, odd_dir),
        zones_sql.CODE_DRIFT: zones.zone_code_drift(spark, odd_dir),
    }
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    for statement, result in results_by_statement.items():
        assert_matches_sql(result, statement, odd_dir)


def test_partition_count_scales_with_row_count(spark):
    assert sizing.choose_partition_count(spark, 0) == 1
    assert (
        sizing.choose_partition_count(spark, 10**11) * sizing.MAX_ROWS_PER_TASK
        >= 10**11
    )
