"""Compare each query that has an exact result with an independent DuckDB reference query.

Queries run on sample tables, edge-case rows in a daylight saving time zone, and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up_tables import DAYLIGHT_SAVING_ZONE
from tests.support import assert_matches_sql
from zonecast.plans import (
    baselines,
    baselines_sql,
    demand,
    demand_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    messages,
    messages_sql,
    zones,
    zones_sql,
)

STATEMENTS = {
    ingest.repair_booking_export: ingest_sql.REPAIRED_EXPORT_LINES,
    ingest.load_booking_export: ingest_sql.EXPORTED_BOOKINGS,
    ingest.quarantined_export_lines: ingest_sql.QUARANTINED_EXPORT_LINES,
    ingest.load_zone_lookup: ingest_sql.LOADED_ZONES,
    ingest.roll_out_zone_lookup: ingest_sql.TRIPS_PER_DATED_ZONE,
    ingest.trips_in_range: ingest_sql.PICKUPS_IN_PERIOD,
    ingest.validate_trip_requests: ingest_sql.VALIDATED_TRIP_REQUESTS,
    ingest.validate_booking_requests: ingest_sql.VALIDATED_BOOKING_REQUESTS,
    ingest.audit_trip_quality: ingest_sql.TRIP_AUDIT,
    ingest.audit_booking_quality: ingest_sql.BOOKING_AUDIT,
    messages.publish_trip_events: messages_sql.PUBLISHED_TRIPS,
    messages.publish_booking_events: messages_sql.PUBLISHED_BOOKINGS,
    messages.decode_trip_messages: messages_sql.DECODED_TRIPS,
    messages.decode_booking_messages: messages_sql.DECODED_BOOKINGS,
    demand.trip_demand: demand_sql.TRIP_DEMAND,
    demand.booking_demand: demand_sql.BOOKING_DEMAND,
    demand.dense_trip_demand: demand_sql.DENSE_TRIP_DEMAND,
    demand.dense_booking_demand: demand_sql.DENSE_BOOKING_DEMAND,
    demand.available_windows: demand_sql.SELECTABLE_WINDOWS,
    demand.merge_trip_deliveries: demand_sql.DELIVERED_DEMAND,
    demand.zone_demand_gaps: demand_sql.DEMAND_GAPS,
    demand.requested_vs_completed_demand: demand_sql.DAILY_COMPLETION,
    demand.borough_hourly_demand: demand_sql.BOROUGH_HOURS,
    demand.zone_weekly_profile: demand_sql.WEEKLY_PROFILE,
    demand.demand_autocorrelation: demand_sql.AUTOCORRELATION,
    demand.approx_demand_quantiles: demand_sql.DEMAND_QUANTILES,
    zones.list_known_zones: zones_sql.KNOWN_ZONES,
    zones.encode_booking_zones: zones_sql.ENCODED_BOOKINGS,
    zones.unknown_zone_requests: zones_sql.UNKNOWN_ZONES,
    zones.zone_code_drift: zones_sql.CODE_DRIFT,
    features.trip_lag_features: features_sql.TRIP_LAG_FEATURES,
    features.trip_training_table: features_sql.TRIP_TRAINING_ROWS,
    features.booking_training_table: features_sql.BOOKING_TRAINING_ROWS,
    features.trip_time_split: features_sql.TRIP_SPLIT_SUMMARY,
    features.refresh_trip_training_table: features_sql.CHANGED_TRAINING_ROWS,
    features.trip_asof_features: features_sql.TRIP_FORECAST_INPUTS,
    features.booking_asof_features: features_sql.BOOKING_FORECAST_INPUTS,
    features.trip_asof_backfill: features_sql.TRIP_FORECAST_INPUT_HISTORY,
    features.request_asof_features: features_sql.DEMAND_ON_ARRIVAL,
    features.feature_skew_by_zone: features_sql.LAG_SKEW,
    baselines.top_trip_zones: baselines_sql.TOP_TRIP_ZONES,
    baselines.top_trip_zone_series: baselines_sql.TOP_TRIP_ZONE_SERIES,
    baselines.ranked_booking_zones: baselines_sql.TOP_BOOKING_ZONES,
    baselines.booking_top_zones_history: baselines_sql.BOOKING_RANKING_HISTORY,
    baselines.top_zone_hit_rate: baselines_sql.TOP_LIST_HIT_RATE,
    baselines.trip_baseline_errors: baselines_sql.TRIP_BASELINE_ERRORS,
    baselines.booking_baseline_errors: baselines_sql.BOOKING_BASELINE_ERRORS,
    baselines.recursive_mean_forecast: baselines_sql.ROLLED_MEAN_FORECAST,
    live.stream_trip_demand: live_sql.LIVE_TRIP_COUNTS,
    live.stream_booking_demand: live_sql.LIVE_BOOKING_COUNTS,
    live.replay_trips_to_live_demand: live_sql.REPLAYED_TRIP_COUNTS,
    live.export_to_live_demand: live_sql.EXPORTED_BOOKING_COUNTS,
    live.stream_trip_updates: live_sql.TRIP_COUNT_CHANGES,
    live.stream_trip_late_report: live_sql.TRIP_LATENESS_REPORT,
    live.stream_booking_demand_restart: live_sql.BOOKING_COUNTS_OF_DAILY_RUNS,
    live.stream_closed_trip_windows: live_sql.CLOSED_TRIP_WINDOWS,
    live.reconcile_live_counts: live_sql.BOOKING_SHORTFALLS,
    live.stream_message_archive: live_sql.ARCHIVE_SUMMARY,
    live.stream_zone_features: live_sql.LIVE_ZONE_FEATURES,
    live.stream_surge_alerts: live_sql.SURGE_ALERTS,
}


def check_sample(session, query, data_dir):
    assert_matches_sql(query(session, data_dir), STATEMENTS[query], data_dir)


def check_odd(session, query, data_dir):
    session.conf.set("spark.sql.session.timeZone", DAYLIGHT_SAVING_ZONE)
    assert_matches_sql(query(session, data_dir), STATEMENTS[query], data_dir)


def check_empty(session, query, data_dir):
    assert query(session, data_dir).collect() == []


CHECKS = {"sample": check_sample, "odd": check_odd, "empty": check_empty}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases in a thread pool, since serial runs would leave most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in selected:
        query = item.callspec.params["query"]
        tables = item.callspec.params["tables"]
        data_dir = request.getfixturevalue(f"{tables}_dir")
        futures[query, tables] = pool.submit(
            CHECKS[tables], spark.newSession(), query, data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CHECKS)
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query(outcomes, query, tables):
    outcomes[query, tables].result()
