"""Parsing for raw booking exports: CSV files with each entire line wrapped in double quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from zonecast.functions.text import parse_decimal, parse_boolean, unwrap_line
from zonecast.functions.values import evaluate_once
from zonecast.schemas import BOOKING
from zonecast.sources.lines import with_csv_fields

RECORD = "record"
MALFORMED = "malformed"
HEADER = "header"
BLANK = "blank"

HEADER_PREFIX = "booking_date"
"""Default first-field value that identifies a header line."""


def repair_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean_line``, the line without its enclosing quotes. No lines are dropped."""
    return lines.withColumn("clean_line", unwrap_line(col("line_text")))


def classify_lines(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Classify each line by ``kind`` and parse its fields. Only malformed lines keep ``line_text``.

    Valid and quarantined records both derive from this result, so every line is accounted for.
    """
    clean_line = unwrap_line(col("line_text")).alias("clean_line")
    parsed = with_csv_fields(
        lines.select("*", evaluate_once(clean_line)), "clean_line", BOOKING
    )
    kind = (
        when(col("clean_line") == "", BLANK)
        .when(col("booking_date") == header_prefix, HEADER)
        .when(col("is_whole"), RECORD)
        .otherwise(MALFORMED)
    )
    typed_cols = (
        _cast_field(col(name), sql_type).alias(name)
        for name, sql_type in BOOKING.items()
    )
    raw_line = when(kind == MALFORMED, col("line_text")).alias("line_text")
    return parsed.select(
        "file_name", "line_no", kind.alias("kind"), raw_line, *typed_cols
    )


def valid_export_records(classified: DataFrame) -> DataFrame:
    """Return the file name, line number and typed fields of each well-formed booking."""
    return classified.filter(col("kind") == RECORD).select(
        "file_name", "line_no", *BOOKING
    )


def malformed_export_lines(classified: DataFrame) -> DataFrame:
    """Return the raw lines that have the wrong number of fields."""
    return classified.filter(col("kind") == MALFORMED).select(
        "file_name", "line_no", "line_text"
    )


def _cast_field(text: Column, sql_type: str) -> Column:
    if sql_type == "double":
        return parse_decimal(text)
    if sql_type == "boolean":
        return parse_boolean(text)
    return text
