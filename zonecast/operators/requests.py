"""Schema validation for prediction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from zonecast.functions.json_values import (
    json_raw_field,
    json_number,
    json_string,
    json_integer,
)
from zonecast.functions.values import expand_struct
from zonecast.operators.events import with_json_object
from zonecast.schemas import Fields


def validate_requests(requests: DataFrame, fields: Fields) -> DataFrame:
    """Parse each JSON ``body`` into typed columns and add ``bad_fields`` and ``is_valid``.

    Missing or wrongly typed fields are set to null and listed in ``bad_fields``. Quoted plain
    decimals are accepted as numbers, extra fields are ignored, and ranges are not checked.
    """
    typed_cols = {
        name: _extract_typed_field(name, sql_type) for name, sql_type in fields.items()
    }
    bad_fields = concat_ws(",", *(when(col(name).isNull(), name) for name in fields))
    return (
        with_json_object(requests, "body", dict.fromkeys(fields, "variant"))
        .withColumns(typed_cols)
        .select(*requests.columns, expand_struct(struct(*fields)))
        .withColumn("bad_fields", bad_fields)
        .withColumn("is_valid", col("bad_fields") == "")
    )


def _extract_typed_field(name: str, sql_type: str) -> Column:
    value = col("json")[name]
    if sql_type == "bigint":
        return json_integer(value, json_raw_field(col("body"), name))
    return json_number(value) if sql_type == "double" else json_string(value)
