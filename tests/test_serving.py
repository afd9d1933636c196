"""Compare scores and forecasts row by row with direct model predictions, using synthetic data."""

import json
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests.made_up_tables import (
    make_booking,
    export_line,
    messages,
    make_request_body,
    requests,
    write_table,
)
from tests.support import assert_matches_sql, to_sorted_tuples
from zonecast.jobs import end_to_end, forecast
from zonecast.jobs.live import score_live
from zonecast.jobs.training import train_bookings
from zonecast.models.store import ModelStore
from zonecast.plans import forecasts, live
from zonecast.plans.tables import Tables
from zonecast.plans.tables_sql import (
    BOOKING_COUNTS,
    COUNTS,
    HISTORY,
    LABELS,
    LATEST_PER_ZONE,
    RECENT,
    TRIP_COUNTS,
    decoded,
    json_int,
)
from zonecast.profiles import BOOKINGS, TRIPS, WINDOW
from zonecast.schemas import BOOKING, MESSAGE, REQUEST
from zonecast.sources import storage
from zonecast.sources.topics import FolderTopic
from zonecast.streaming.service import ForecastService

pytestmark = pytest.mark.usefixtures("few_trees")

CODES = {"QX 10": 0, "Quay": 1, "dock": 2}
LATEST_SQL = (
    "(SELECT max(w) FROM counts) AS as_of, lag_1, lag_2, rolling_mean_4 FROM recent"
)
LABELLED_LATEST_SQL = f"""{RECENT}, {LABELS}
    SELECT zone::BIGINT AS zone_id, zone_name, borough, {LATEST_SQL}
    LEFT JOIN labelled USING (zone) {LATEST_PER_ZONE}"""


@pytest.fixture
def tables(spark, seasonal_dir):
    return Tables(spark, seasonal_dir)


def predict_one(model, features, ts=None):
    features = features | ({"hour": ts.hour, "day_of_week": ts.weekday()} if ts else {})
    features["is_weekend"] = features["day_of_week"] >= 5
    return model.trees.predict(
        Vectors.dense([float(features[name]) for name in model.features])
    )


def read_message_bodies(topic):
    return {row.request_id: json.loads(row.body) for row in topic.read().collect()}


def test_trip_request_scores_match_in_batch_and_streaming(spark, tables):
    model = tables.saved_model(TRIPS).load()
    bodies = read_message_bodies(tables.requests(TRIPS))

    def build_response(body):
        return (
            ("scored", predict_one(model, body))
            if body["zone_id"]
            else ("invalid", None)
        )

    expected = [
        (request_id, *build_response(body))
        for request_id, body in sorted(bodies.items())
    ]
    assert (
        to_sorted_tuples(forecasts.score_trip_requests(spark, tables.data_dir))
        == expected
    )
    assert (
        to_sorted_tuples(live.stream_score_requests(spark, tables.data_dir)) == expected
    )


def test_booking_requests_are_scored_or_marked_invalid_or_unknown_zone(spark, tables):
    model = tables.saved_model(BOOKINGS).load()
    bodies = read_message_bodies(tables.requests(BOOKINGS))

    def build_response(body):
        name = body["zone_name"]
        if not isinstance(name, str):
            return "invalid", None, None, None
        if name not in CODES:
            return "unknown_zone", name, f"Unknown zone: {name}", None
        return "scored", name, None, predict_one(model, body | {"zone_id": CODES[name]})

    expected = [
        (request_id, *build_response(body))
        for request_id, body in sorted(bodies.items())
    ]
    assert (
        to_sorted_tuples(forecasts.score_booking_requests(spark, tables.data_dir))
        == expected
    )
    known_zones = forecast.list_zones(spark, tables.model_store(BOOKINGS).path)
    assert known_zones.collect() == list(CODES.items())


def test_streaming_scorer_resumes_without_duplicate_responses(spark, tables, tmp_path):
    paths = [str(tmp_path / name) for name in ("source", "sink", "checkpoint")]
    arrival = datetime(2024, 1, 1)
    for request_id, body in enumerate(
        [make_request_body(zone_id=1, hour="noon"), make_request_body(zone_id=1)]
    ):
        write_table(
            tmp_path / "source",
            REQUEST,
            requests([(arrival, body)], first_id=request_id),
        )
        responses = score_live(spark, TRIPS, tables.saved_model(TRIPS).path, *paths)
    assert to_sorted_tuples(responses, "request_id", "outcome", "reason") == [
        (0, "invalid", "Bad fields: hour"),
        (1, "scored", None),
    ]


def test_trip_forecast(spark, tables):
    ranked = forecasts.forecast_trip_zones(spark, tables.data_dir)
    inputs = ranked.drop("predicted_demand", "rank")
    assert_matches_sql(
        inputs, f"WITH {TRIP_COUNTS}, {LABELLED_LATEST_SQL}", tables.data_dir
    )
    model = tables.saved_model(TRIPS).load()
    zones = sorted(
        ranked.collect(), key=lambda row: (-row.predicted_demand, row.zone_id)
    )
    assert [row.rank for row in zones] == [1, 2, 3]
    assert all(
        row.predicted_demand == predict_one(model, row.asDict(), row.as_of)
        for row in zones
    )


def test_booking_forecast(spark, tables):
    ranked = forecasts.forecast_booking_zones(spark, tables.data_dir)
    statement = f"""
        WITH {BOOKING_COUNTS}, {RECENT} SELECT zone AS zone_name, {LATEST_SQL} {LATEST_PER_ZONE}"""
    assert_matches_sql(
        ranked.drop("predicted_demand", "rank"), statement, tables.data_dir
    )
    model = tables.saved_model(BOOKINGS).load()
    for row in ranked.collect():
        features = row.asDict() | {"zone_id": CODES[row.zone_name]}
        assert row.predicted_demand == predict_one(model, features, row.as_of)


def test_outputs_are_cleared_when_no_zone_is_eligible(spark, tables, tmp_path):
    paths = (
        tables.path("trips"),
        tables.path("taxi_zones"),
        tables.saved_model(TRIPS).path,
    )
    for minute, expected_count in ((45, 3), (30, 0)):
        as_of = datetime(2024, 1, 1, 0, minute)
        ranked = forecast.forecast_trips(spark, *paths, str(tmp_path), as_of)
        assert to_sorted_tuples(ranked, "as_of") == [(as_of,)] * expected_count
        for name in ("top_zones", "chart"):
            assert spark.read.parquet(str(tmp_path / name)).count() == expected_count


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_trip_zones,
        forecasts.forecast_booking_zones,
        forecasts.forecast_from_new_exports,
    ],
)
def test_empty_history_returns_empty_forecast(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_unknown_zone_is_rejected_with_reason(spark, tables, tmp_path):
    times = [datetime(2025, 3, 1) + step * WINDOW for step in range(4)]
    records = [make_booking(ts, name) for ts in times for name in ("Quay", "Newtown")]
    source = write_table(tmp_path / "bookings", BOOKING, records)
    model_path = tables.saved_model(BOOKINGS).path
    ranked = forecast.forecast_bookings(spark, source, model_path, str(tmp_path))
    assert to_sorted_tuples(ranked, "zone_name", "rank") == [("Quay", 1)]
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert to_sorted_tuples(rejected, "zone_name", "reason") == [
        ("Newtown", "Unknown zone: Newtown")
    ]


@pytest.mark.parametrize(
    ("query", "profile", "as_of"),
    [
        (forecasts.forecast_trip_zones, TRIPS, datetime(2024, 1, 2, 23, 45)),
        (forecasts.forecast_booking_zones, BOOKINGS, datetime(2025, 1, 14, 23, 45)),
    ],
)
def test_forecast_supports_historical_as_of(spark, tables, query, profile, as_of):
    latest_counts = {
        zone: count
        for ts, zone, count in to_sorted_tuples(tables.counts(profile))
        if ts <= as_of
    }
    ranked = query(spark, tables.data_dir, as_of)
    assert (
        len(latest_counts) == 3
        and dict(to_sorted_tuples(ranked, profile.zone, "lag_1")) == latest_counts
    )
    assert to_sorted_tuples(ranked, "as_of") == [(as_of,)] * 3


def test_live_forecast(spark, tables):
    live_forecast = live.stream_live_forecast(spark, tables.data_dir)
    statement = f"""
        WITH pickups AS (
            SELECT ts, {json_int("pickup_zone_id")} AS zone FROM {decoded("trip_messages")}
        ), {COUNTS}, {LABELLED_LATEST_SQL}"""
    assert_matches_sql(
        live_forecast.drop("predicted_demand"), statement, tables.data_dir
    )
    model = tables.saved_model(TRIPS).load()
    for row in live_forecast.collect():
        assert row.predicted_demand == predict_one(model, row.asDict(), row.as_of)


def test_recursive_forecast_uses_previous_predictions_as_lags(spark, tables):
    model = tables.saved_model(TRIPS).load()
    counts = to_sorted_tuples(tables.counts(TRIPS))
    as_of, expected = counts[-1][0], []
    for zone in (1, 2, 3):
        series = [count for _, zone_id, count in counts if zone_id == zone]
        for step in range(1, 9):
            lags = {"lag_1": series[-1], "lag_2": series[-2]}
            lags["rolling_mean_4"] = (
                series[-1] + series[-2] + series[-3] + series[-4]
            ) / 4
            window = as_of + step * WINDOW
            series.append(
                predict_one(model, {"zone_id": zone, **lags}, window - WINDOW)
            )
            expected.append((zone, step, window, *lags.values(), series[-1]))
    assert (
        to_sorted_tuples(forecasts.recursive_model_forecast(spark, tables.data_dir))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "profile", "counts"),
    [
        pytest.param(forecasts.trip_forecast_backtest, TRIPS, TRIP_COUNTS, id="trips"),
        pytest.param(
            forecasts.booking_forecast_backtest, BOOKINGS, BOOKING_COUNTS, id="bookings"
        ),
    ],
)
def test_backtest_starts_after_training_period(
    spark, tables, tmp_path, query, profile, counts
):
    backtest = query(spark, tables.data_dir, str(tmp_path))
    errors = np.array(
        [row.predicted_demand - row.actual_count for row in backtest.collect()]
    )
    (metrics,) = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "errors")), "mae", "rmse"
    )
    assert metrics == pytest.approx((abs(errors).mean(), (errors**2).mean() ** 0.5))
    model = tables.saved_model(profile).load()
    statement = f"""
        WITH {counts}, {HISTORY}
        SELECT as_of, history.zone AS {profile.zone}, lag_1, lag_2, rolling_mean_4,
            coalesce(n, 0) AS actual_count
        FROM history
        LEFT JOIN counts ON counts.zone = history.zone AND w = as_of + INTERVAL 15 MINUTE
        WHERE as_of > '{model.last_train_window}' AND as_of < (SELECT max(w) FROM counts)"""
    assert_matches_sql(backtest.drop("predicted_demand"), statement, tables.data_dir)
    for row in backtest.collect():
        zone_feature = {"zone_id": CODES[row.zone_name]} if profile.named_zones else {}
        assert row.predicted_demand == predict_one(
            model, row.asDict() | zone_feature, row.as_of
        )


def test_forecast_combines_exports_with_history_and_reports_every_zone(
    spark, tables, tmp_path
):
    *times, future_ts = (datetime(2025, 3, 1) + step * WINDOW for step in range(5))
    history_path = write_table(
        tmp_path / "past", BOOKING, [make_booking(ts, "Quay") for ts in times[:3]]
    )
    records = [make_booking(ts, "Quay") for ts in (*times[2:], future_ts)]
    records += [make_booking(ts, "Newtown") for ts in times]
    records += [
        make_booking(times[0], "Hamlet"),
        make_booking(times[1], "dock"),
        make_booking(future_ts, "QX 10"),
    ]
    (tmp_path / "new.csv").write_text(
        "\n".join([*map(export_line, records), '"cut,short"'])
    )
    store = tables.saved_model(BOOKINGS)
    as_of = times[-1]
    original_fingerprint = storage.fingerprint(spark, store.path)
    paths = history_path, str(tmp_path / "new.csv"), store.path, str(tmp_path)
    lags = {"lag_1": 1.0, "lag_2": 2.0, "rolling_mean_4": 1.25}
    expected_demand = predict_one(
        store.load(), {"zone_id": CODES["Quay"], **lags}, as_of
    )
    assert to_sorted_tuples(forecast.forecast_with_exports(spark, *paths, as_of)) == [
        ("Hamlet", as_of, "short_history", None, None, None, None, None),
        ("Newtown", as_of, "unknown_zone", 1.0, 1.0, 1.0, None, None),
        ("Quay", as_of, "forecast", *lags.values(), expected_demand, 1),
        ("dock", as_of, "short_history", None, None, None, None, None),
    ]
    top_zones, rejected, quarantine = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("top_zones", "rejected", "quarantine")
    )
    assert to_sorted_tuples(top_zones) == [(1, "Quay", expected_demand)]
    assert rejected.dropna(subset="reason").count() == 3
    assert to_sorted_tuples(quarantine, "line_no") == [(len(records) + 1,)]
    assert storage.fingerprint(spark, store.path) == original_fingerprint


def test_restarted_export_run_skips_completed_stages(
    spark, tables, tmp_path, fail_once
):
    source = tables.path("booking_export_lines")
    output = str(tmp_path)
    fail_once(end_to_end, "train_bookings")
    with pytest.raises(RuntimeError, match="simulated"):
        end_to_end.forecast_export(spark, source, output)
    completed_stages_glob = f"{output}/{{bookings,model}}"
    original_fingerprint = storage.fingerprint(spark, completed_stages_glob)
    resumed = end_to_end.forecast_export(spark, source, output)
    assert storage.fingerprint(spark, completed_stages_glob) == original_fingerprint
    uninterrupted = forecasts.export_to_forecast(spark, tables.data_dir)
    for actual, expected in zip(
        to_sorted_tuples(resumed, *uninterrupted.columns),
        to_sorted_tuples(uninterrupted),
        strict=True,
    ):
        assert (actual[:6], actual[6:]) == (expected[:6], pytest.approx(expected[6:]))
    assert spark.read.parquet(f"{output}/top_zones").count() == 3
    with pytest.raises(ValueError, match="another export"):
        end_to_end.forecast_export(spark, tables.path("zone_file_lines"), output)


def test_service_learns_new_zone_from_stream_while_serving(spark, tables):
    responses = live.continuous_retrain_and_serve(
        spark, tables.data_dir, retrain_days=2
    )
    requests_df = tables.requests(BOOKINGS).read()
    assert to_sorted_tuples(responses, "request_id") == to_sorted_tuples(
        requests_df, "request_id"
    )
    rows = responses.join(requests_df, "request_id").collect()
    assert all(row.model_version == (row.received_at.day + 1) // 2 for row in rows)
    new_zone_outcomes = {
        (row.model_version, row.outcome) for row in rows if row.zone_name == "Avenue"
    }
    assert new_zone_outcomes == {(1, "unknown_zone"), (2, "scored"), (3, "scored")}
    assert spark.streams.active == []


def test_service_trains_initial_model_and_reuses_it_after_restart(
    spark, tables, tmp_path
):
    topics = (tables.messages(BOOKINGS), tables.requests(BOOKINGS))
    for _ in range(2):
        streams = (topic.subscribe() for topic in topics)
        service = ForecastService(
            spark, tables.bookings(), *streams, str(tmp_path), "1 second"
        )
        with service:
            service.catch_up()
            assert service.retrain(now=datetime(2030, 1, 1)) == 1
    assert to_sorted_tuples(service.answers(), "request_id") == to_sorted_tuples(
        topics[1].read(), "request_id"
    )


def test_retraining_uses_full_history_and_does_not_promote_worse_model(
    spark, tables, tmp_path, monkeypatch
):
    store = tables.saved_model(BOOKINGS)
    now = datetime(2025, 4, 1)
    event = {"pickup_datetime": "2025-03-31 12:00:00", "pickup_zone": "Newtown"}
    topic = FolderTopic(
        spark, write_table(tmp_path / "topic", MESSAGE, messages([(now, event)]))
    )
    streams = topic.subscribe(), tables.requests(BOOKINGS).subscribe()
    service = ForecastService(
        spark, tables.bookings(), *streams, str(tmp_path), "1 second"
    )
    service.models.serve(service.models.save(store.load(), store.errors()))
    with service:
        service.catch_up()
    for incumbent_rmse, expected_version in ((0.0, 1), (1000.0, 3)):
        metrics = replace(store.errors(), rmse=incumbent_rmse)
        monkeypatch.setattr(
            "zonecast.streaming.service.evaluate_by_name", lambda *_: metrics
        )
        assert service.retrain(now) == expected_version
    window_count = (
        datetime(2025, 3, 31) - tables.training_table(BOOKINGS).grid.first
    ) // WINDOW
    assert service.models.describe()["train_rows"] == 4 * window_count
    assert {row.zone_name for row in service.models.dictionary().collect()} == {
        *CODES,
        "Newtown",
    }


def test_training_reports_metrics_to_three_decimals(spark, tables, tmp_path, caplog):
    caplog.set_level("INFO", "zonecast")
    (row,) = train_bookings(spark, tables.path("bookings"), str(tmp_path)).collect()
    expected_summary = (
        f"{row.test_rows} test rows, MAE {row.mae:.3f}, RMSE {row.rmse:.3f}"
    )
    assert expected_summary in caplog.text
    assert expected_summary in ModelStore(spark, str(tmp_path)).describe()["report"]
