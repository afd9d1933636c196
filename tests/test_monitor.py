"""Test the error monitor against recomputed metrics. All requests and messages are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.made_up_tables import messages, make_request_body, requests, write_table
from tests.support import to_sorted_tuples
from zonecast.jobs.live import monitor_predictions
from zonecast.operators.demand import window_end
from zonecast.plans import forecasts, ingest, live
from zonecast.plans.tables import Tables
from zonecast.profiles import BOOKINGS, WINDOW
from zonecast.schemas import MESSAGE, REQUEST
from zonecast.sources.keyed_table import KeyedTable

pytestmark = pytest.mark.usefixtures("few_trees")

MIDNIGHT = datetime(2025, 2, 2)


def compute_expected_metrics(spark, data_dir):
    max_received_at = to_sorted_tuples(
        Tables(spark, data_dir).messages(BOOKINGS).read(), "received_at"
    )[-1][0]
    counts = to_sorted_tuples(live.stream_booking_demand(spark, data_dir))
    counts = Counter({(start, zone): count for start, _, zone, count in counts})
    request_times = dict(
        to_sorted_tuples(Tables(spark, data_dir).requests(BOOKINGS).read().drop("body"))
    )
    validated_df = ingest.validate_booking_requests(spark, data_dir)
    rolling_means = dict(to_sorted_tuples(validated_df, "request_id", "rolling_mean_4"))
    groups = defaultdict(list)
    predictions_df = forecasts.score_booking_requests(spark, data_dir).filter(
        "outcome = 'scored'"
    )
    for request_id, zone, predicted in to_sorted_tuples(
        predictions_df, "request_id", "zone_name", BOOKINGS.answer
    ):
        target_start = window_end(request_times[request_id])
        values = counts[target_start, zone], predicted, rolling_means[request_id]
        groups[request_times[request_id].date(), zone].append(
            values if target_start + WINDOW <= max_received_at else None
        )
    for key, scored in sorted(groups.items()):
        evaluated = [values for values in scored if values]
        metrics = [None] * 5
        if evaluated:
            actual, predicted, baseline = np.array(evaluated).T
            abs_errors = abs(predicted - actual)
            error_metrics = (
                abs_errors.mean(),
                (abs_errors**2).mean() ** 0.5,
                abs(baseline - actual).mean(),
            )
            metrics = [actual.mean(), predicted.mean(), *error_metrics]
        yield key, (len(scored), len(evaluated), *metrics)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_daily_errors_match_recomputed_metrics(spark, request, daylight_saving, tables):
    data_dir = request.getfixturevalue(tables)
    errors = to_sorted_tuples(live.monitor_served_predictions(spark, data_dir))
    assert errors
    for row, (key, metrics) in zip(
        errors, compute_expected_metrics(spark, data_dir), strict=True
    ):
        assert (row[:2], row[2:]) == (key, pytest.approx(metrics))


def test_late_messages_update_metrics_and_restart_does_not_double_count(
    spark, seasonal_dir, tmp_path, fail_once
):
    model_path = Tables(spark, seasonal_dir).saved_model(BOOKINGS).path
    paths = [
        str(tmp_path / name) for name in ("requests", "messages", "sink", "checkpoint")
    ]

    def run_monitor(new_requests=(), new_messages=()):
        write_table(tmp_path / "requests", REQUEST, requests(new_requests))
        write_table(tmp_path / "messages", MESSAGE, messages(new_messages))
        metrics_df = monitor_predictions(spark, BOOKINGS, model_path, *paths)
        return to_sorted_tuples(
            metrics_df,
            "request_day",
            "scored_requests",
            "judged_requests",
            "mean_actual",
        )

    day = date(2025, 2, 1)
    scoring_request = MIDNIGHT - timedelta(minutes=1), make_request_body(
        zone_name="Quay"
    )
    pickup = {"pickup_datetime": str(MIDNIGHT), "pickup_zone": "Quay"}
    assert run_monitor() == []
    assert run_monitor([scoring_request], [(MIDNIGHT, pickup)]) == [(day, 1, 0, None)]
    assert run_monitor(new_messages=[(MIDNIGHT + WINDOW, "unreadable")]) == [
        (day, 1, 1, 1.0)
    ]
    assert run_monitor(new_messages=[(MIDNIGHT + timedelta(days=9), pickup)]) == [
        (day, 1, 1, 2.0)
    ]
    fail_once(KeyedTable, "upsert")
    with pytest.raises(Exception, match="simulated"):
        run_monitor([scoring_request], [(MIDNIGHT, pickup)])
    assert run_monitor() == [(day, 2, 2, 3.0)]
