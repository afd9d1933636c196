"""Heavy-hitter detection for a stream's zone names, using bounded state.

Uses a Misra-Gries summary, merged per batch as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters, an estimate never exceeds the true count and undercounts by at most 1/(k+1) of the
total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from zonecast.sources.keyed_table import KeyedTable
from zonecast.sources.workspace import materialize

NUM_COUNTERS = 1000
HEAVY_HITTER_SHARE = 0.02


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the counter table. One extra null-key row stores the exact total in ``messages``."""
    fields = {"zone_name": "string", "estimated_count": "bigint", "messages": "bigint"}
    return KeyedTable(spark, path, fields, ["zone_name"], expire=True)


def absorb_names(
    summary: KeyedTable, counters: int, pickups: DataFrame, label: str
) -> None:
    """Merge a batch's counts, then decrement all counters until at most ``counters`` remain."""
    pickup_count = count("pickup_ts")
    batch_counts = (
        pickups.dropna(subset="zone_name")
        .groupBy("zone_name")
        .agg(pickup_count.alias("estimated_count"), pickup_count.alias("messages"))
    )
    merged = materialize(
        batch_counts.unionByName(summary.read())
        .groupBy("zone_name")
        .agg(
            F.sum("estimated_count").alias("estimated_count"),
            F.sum("messages").alias("messages"),
        )
    )
    below_top_k = (
        merged.select("estimated_count")
        .orderBy(desc("estimated_count"))
        .offset(counters)
    )
    (decrement,) = below_top_k.first() or (0,)
    top_counters = merged.filter(col("estimated_count") > decrement).select(
        "zone_name", (col("estimated_count") - decrement).alias("estimated_count")
    )
    total = merged.agg(F.sum("messages").alias("messages"))
    summary.replace(top_counters.unionByName(total, allowMissingColumns=True), label)


def find_heavy_hitters(
    summary: DataFrame, counters: int, min_share: float
) -> DataFrame:
    """Return the zone names that may reach ``min_share`` of all messages, given the error bound."""
    total = summary.select(F.sum("messages")).scalar()
    return summary.select(
        "zone_name", "estimated_count", total.alias("total_messages")
    ).filter(
        col("estimated_count") >= (min_share - 1 / counters) * col("total_messages")
    )
