"""Read text files as numbered lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    substring_index,
    url_decode,
)

from zonecast.functions.text import parse_csv_fields
from zonecast.functions.values import evaluate_once
from zonecast.sources import storage
from zonecast.sources.workspace import materialize, new_scratch_folder


def read_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a folder of UTF-8 text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    A Parquet table of already numbered lines is returned unchanged.

    Large files are read in parallel splits. Each split numbers its own lines, and only per-split
    counts are shuffled to one task per file to convert those numbers to file line numbers.
    """
    if storage.is_parquet(spark, path, file_format):
        return spark.read.parquet(path)
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_path", "split_start").agg(
        count("*").alias("line_count"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    # Paths are URIs, so escape literal plus signs to stop url_decode turning them into spaces.
    encoded_name = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    line_offsets = splits.withColumns(
        {
            "file_name": url_decode(encoded_name),
            "shift": last_line_no - col("last_serial"),
        }
    )
    # Write the offsets so Spark knows their size and can broadcast them instead of shuffling lines.
    line_offsets = storage.write_table(line_offsets, new_scratch_folder(spark))
    return lines.join(line_offsets, ["file_path", "split_start"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def with_csv_fields(lines: DataFrame, column: str, names: Collection[str]) -> DataFrame:
    """Parse a CSV column into named string columns, converting empty fields to null.

    Also adds ``is_whole``, which is true when the line has exactly ``len(names)`` fields.
    """
    parsed = lines.select(
        "*", evaluate_once(parse_csv_fields(col(column)).alias("fields"))
    )
    fields = {name: nullif(get("fields", i), lit("")) for i, name in enumerate(names)}
    return parsed.withColumns(
        {**fields, "is_whole": size("fields") == len(names)}
    ).drop("fields")
