"""Row indexing and top-k rankings. Ties in demand are broken by zone, in ascending order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from zonecast.sources.workspace import materialize

TABLE_SIZE = 20
"""Number of zones in a published top-k table."""

CHART_SIZE = 15
"""Number of zones in the name/value series for bar charts."""

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def with_row_index(
    df: DataFrame, sort_cols: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index in sort order without moving all rows to a single partition.

    Rows are range-partitioned by the sort and numbered within each partition. Cumulative partition
    sizes provide the offsets that convert these local indices to global ones.
    """
    locally_indexed = materialize(
        df.orderBy(*sort_cols).withColumns(
            {
                "sorted_range": spark_partition_id(),
                index_col: monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    partition_sizes = dict(locally_indexed.groupBy("sorted_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = lit(list(offsets))[col("sorted_range")]
    return locally_indexed.withColumn(
        index_col, col(index_col) + partition_offset
    ).drop("sorted_range")


def rank_zones(forecast: DataFrame, zone_col: str) -> DataFrame:
    """Add a one-based ``rank`` to every zone, by descending ``predicted_demand``."""
    ranked = with_row_index(forecast, [desc("predicted_demand"), zone_col], "rank")
    return ranked.withColumn("rank", (col("rank") + 1).cast("int"))


def top_zones(forecast: DataFrame, zone_col: str, k: int = TABLE_SIZE) -> DataFrame:
    """Return the top ``k`` zones of :func:`rank_zones`, sorting only those in a single task."""
    sort_cols = [desc("predicted_demand"), zone_col]
    top_k = forecast.orderBy(*sort_cols).limit(k)
    return top_k.withColumn("rank", row_number().over(Window.orderBy(*sort_cols)))


def top_zones_per_window(
    df: DataFrame, zone_col: str, demand_col: str, k: int = TABLE_SIZE
) -> DataFrame:
    """Return the top ``k`` zones by ``demand_col`` for each ``as_of``, with their ``rank``."""
    window_spec = Window.partitionBy("as_of").orderBy(desc(demand_col), zone_col)
    return df.withColumn("rank", row_number().over(window_spec)).filter(
        col("rank") <= k
    )


def chart_series(ranked: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return the top ``k`` zones as ``name`` and ``value`` columns, in rank order."""
    return (
        ranked.orderBy("rank")
        .limit(k)
        .select(col("zone_name").alias("name"), col("predicted_demand").alias("value"))
    )
