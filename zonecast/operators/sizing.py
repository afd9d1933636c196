"""Choose partition counts and join strategies from known or measured sizes.

These choices never affect the results. Spark sizes tasks and picks broadcast joins from input
bytes, but zero-filling and forward-filling can expand a small input into many rows, so those steps
pass their known row count instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
SALT_BUCKETS = 64


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose one partition per core, adjusted to avoid undersized or oversized tasks."""
    preferred = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(1, preferred, math.ceil(row_count / MAX_ROWS_PER_TASK))


def with_join_hint(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is small enough, otherwise a sort-merge hint.

    Assumes fixed-width rows and that ``max_rows`` is a guaranteed upper bound on the row count.
    """
    return rows.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "merge")


def join_lookup(
    records: DataFrame, lookup: DataFrame, match: Column, salt_by: str
) -> DataFrame:
    """Left-join a materialized lookup to records whose join key may be heavily skewed.

    The lookup is measured and broadcast if small enough. Otherwise the records are salted by the
    column ``salt_by`` and the lookup is replicated to every salt bucket. ``records`` may be a
    streaming DataFrame.
    """
    row_bytes = octet_length(to_json(struct("*")))
    num_rows, num_bytes = lookup.select(
        count("*"), coalesce(F.sum(row_bytes), lit(0))
    ).first()
    if num_rows <= MAX_BROADCAST_ROWS and num_bytes <= MAX_BROADCAST_BYTES:
        return records.join(broadcast(lookup), match, "left")
    salted = records.withColumn("salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    replicas = lookup.withColumn(
        "copy", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    joined = salted.join(
        replicas.hint("merge"), match & (col("salt") == col("copy")), "left"
    )
    return joined.drop("salt", "copy")
