"""Lookup table mapping numeric trip zone IDs to zone names and boroughs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, max_by, nullif, regexp_replace, when

from zonecast.schemas import ZONE, ZONE_LABELS, to_ddl
from zonecast.sources import storage
from zonecast.sources.lines import read_lines, with_csv_fields

NOT_AVAILABLE = "N/A"


def read_zone_lookup(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read one row per ``locationid`` from Parquet or CSV, converting ``N/A`` to null."""
    if storage.is_parquet(spark, path, file_format):
        return _nullify_placeholders(spark.read.schema(to_ddl(ZONE)).parquet(path))
    return parse_zone_records(read_lines(spark, path))


def parse_zone_records(lines: DataFrame) -> DataFrame:
    """Parse lookup lines into zones and deduplicate by ID, keeping the last occurrence."""
    valid = _split_fields(lines).filter(col("zone_id").isNotNull())
    deduplicated = valid.groupBy(col("zone_id").alias("locationid")).agg(
        *(max_by(label, "line_no").alias(label) for label in ZONE_LABELS)
    )
    return _nullify_placeholders(deduplicated)


def malformed_zone_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with a rejection reason, ignoring headers and blank lines."""
    malformed = _split_fields(lines).filter(
        col("zone_id").isNull()
        & (col("record") != "")
        & ~lower("locationid").eqNullSafe("locationid")
    )
    reason = when(col("is_whole"), "bad id").otherwise("wrong field count")
    return malformed.select("line_no", "line_text", reason.alias("reason"))


def _split_fields(lines: DataFrame) -> DataFrame:
    """Add the four string fields and ``zone_id``, which is null unless the line is a valid zone."""
    records = lines.withColumn("record", regexp_replace("line_text", r"\r\z", ""))
    parsed = with_csv_fields(records, "record", ZONE)
    is_valid = col("is_whole") & col("locationid").rlike(r"\A[+-]?\d+\z")
    zone_id = when(is_valid, col("locationid").try_cast("int"))
    return parsed.withColumn("zone_id", zone_id.cast("bigint"))


def _nullify_placeholders(zones: DataFrame) -> DataFrame:
    return zones.withColumns(
        {name: nullif(name, lit(NOT_AVAILABLE)) for name in ZONE_LABELS}
    )
