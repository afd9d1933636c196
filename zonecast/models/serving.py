"""Model inference: request scoring, all-zone forecasts and multi-step forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from zonecast.functions.times import calendar_fields, moment
from zonecast.models.boosting import DemandModel
from zonecast.operators.backtests import next_window_demand
from zonecast.operators.baselines import HORIZON
from zonecast.operators.features import HISTORY, lag_columns
from zonecast.operators.recent import forecast_input_history, forecast_inputs
from zonecast.operators.requests import validate_requests
from zonecast.operators.series import DemandSeries
from zonecast.operators.sizing import with_join_hint
from zonecast.operators.zones import encode_records, encode_zones, unknown_zone_message
from zonecast.profiles import WINDOW, Profile
from zonecast.schemas import RECENT_DEMAND, Fields

SCORED = "scored"
INVALID = "invalid"
UNKNOWN_ZONE = "unknown_zone"


def response_fields(profile: Profile) -> Fields:
    """Return the output schema of :func:`answer_requests`."""
    return {
        "request_id": "bigint",
        profile.zone: profile.zone_type,
        profile.answer: "double",
        "reason": "string",
        "body": "string",
        "outcome": "string",
    }


def answer_requests(
    requests_df: DataFrame, model: DemandModel, profile: Profile, *extra_cols: str
) -> DataFrame:
    """Score requests in one pass. Each gets a prediction, or a rejection reason and its original body.

    ``extra_cols`` names request columns or body fields to pass through; invalid numbers become 0.
    """
    validated_df = validate_requests(requests_df, profile.request_fields)
    if profile.named_zones:
        validated_df = encode_records(validated_df, model.dictionary, "request_id")
    is_valid = col("is_valid")
    is_known = col("zone_id").isNotNull()
    outcome = when(~is_valid, INVALID).when(~is_known, UNKNOWN_ZONE).otherwise(SCORED)
    validation_error = concat(lit("Bad fields: "), "bad_fields")
    reason = when(~is_valid, validation_error).when(
        ~is_known, unknown_zone_message(profile.zone)
    )
    outcomes_df = validated_df.withColumns({"outcome": outcome, "reason": reason})
    # The model does not accept nulls, so zero-fill rejected rows and discard their predictions.
    predictions_df = model.forecast(outcomes_df.fillna(0), profile.answer)
    is_scored = col("outcome") == SCORED
    return predictions_df.withColumns(
        {
            profile.zone: when(is_valid, col(profile.zone)),
            profile.answer: when(is_scored, col(profile.answer)),
            "body": when(~is_scored, col("body")),
        }
    ).select(*response_fields(profile), *extra_cols)


def forecast_zones(inputs_df: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``predicted_demand`` to each zone's forecast inputs.

    The prediction is null for zone names missing from the model's dictionary.
    """
    if model.dictionary is None:
        return model.forecast(inputs_df)
    encoded_df = encode_zones(inputs_df, model.dictionary).withColumn(
        "known", isnotnull("zone_id")
    )
    predictions_df = model.forecast(encoded_df.fillna(0, "zone_id"))
    demand = when(col("known"), col("predicted_demand"))
    return predictions_df.withColumn("predicted_demand", demand).drop(
        "known", "zone_id"
    )


def forecast_recursively(
    counts_df: DataFrame, model: DemandModel, steps: int = HORIZON
) -> DataFrame:
    """Forecast several windows per ``zone_id``, feeding each prediction back as the latest lag."""
    history_cols = [f"before_{offset}" for offset in range(HISTORY)]
    forecast_df = forecast_inputs(counts_df, "zone_id").withColumns(
        {
            name: col("recent_windows")[offset]["trip_count"].cast("double")
            for offset, name in enumerate(history_cols)
        }
    )
    step_structs = []
    for step in range(1, steps + 1):
        lags = lag_columns([col(name) for name in history_cols[:HISTORY]])
        window = col("as_of") + step * WINDOW
        inputs_df = forecast_df.withColumns(
            {**lags, **calendar_fields(window - WINDOW)}
        )
        forecast_df = model.forecast(inputs_df, f"ahead_{step}")
        history_cols.insert(0, f"ahead_{step}")
        step_structs.append(
            struct(
                lit(step).alias("step_no"),
                window.alias("forecast_window"),
                *(lag.alias(name) for name, lag in lags.items()),
                col(f"ahead_{step}").alias("predicted_demand"),
            )
        )
    return forecast_df.select("zone_id", inline(array(*step_structs)))


def backtest_forecasts(series: DemandSeries, model: DemandModel) -> DataFrame:
    """Return all-zone forecasts as of each window after training, joined with ``actual_count``.

    Rows for zone names unknown to the model are kept, with a null ``predicted_demand``.
    """
    as_of = col("as_of")
    inputs_df = forecast_input_history(series).filter(
        (as_of > moment(model.last_train_window)) & (as_of < moment(series.grid.last))
    )
    actuals_df = next_window_demand(series)
    # Zone names have unbounded length, so the row count bounds the data size only for numeric zones.
    if model.dictionary is None:
        actuals_df = with_join_hint(actuals_df, series.grid.row_count)
    joined_df = inputs_df.join(actuals_df, ["as_of", series.zone], "left").fillna(
        0, "actual_count"
    )
    return forecast_zones(joined_df.withColumns(calendar_fields(as_of)), model).select(
        "as_of", series.zone, *RECENT_DEMAND, "actual_count", "predicted_demand"
    )
