"""Incrementally update the demand and training tables from weekly trip deliveries.

The tables are partitioned by pickup day, and a delivery reads and writes only affected partitions.
"""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from zonecast.functions.times import Period, moment
from zonecast.operators.demand import count_demand, trip_pickups
from zonecast.operators.features import (
    HISTORY,
    find_changed_rows,
    complete_grid,
    build_training_rows_for_cells,
)
from zonecast.operators.series import DemandSeries, Grid
from zonecast.profiles import TRIP_PERIOD, WINDOW
from zonecast.schemas import DELIVERED_TRIP, RECENT_DEMAND, to_ddl
from zonecast.sources import storage
from zonecast.sources.keyed_table import KeyedTable
from zonecast.sources.records import read_trips
from zonecast.sources.workspace import materialize, new_scratch_folder

logger = logging.getLogger(__name__)

_KEY_FIELDS = {"pickup_window": "timestamp_ntz", "zone_id": "bigint"}


def open_demand_table(
    spark: SparkSession, output: str, name: str = "demand"
) -> KeyedTable:
    """Open the trip counts per window and zone. Commit labels are the applied delivery dates."""
    fields = {
        **_KEY_FIELDS,
        "trip_count": "bigint",
        "first_delivery": "date",
        "last_delivery": "date",
    }
    path = storage.join(output, name)
    return KeyedTable(spark, path, fields, list(_KEY_FIELDS), day_of="pickup_window")


def open_training_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the trip model's features and targets. Commit labels count the deliveries processed."""
    calendar = {"hour": "int", "day_of_week": "int", "is_weekend": "int"}
    fields = {
        **_KEY_FIELDS,
        "trip_count": "bigint",
        **calendar,
        **RECENT_DEMAND,
        "target": "double",
    }
    path = storage.join(output, "training")
    return KeyedTable(spark, path, fields, list(_KEY_FIELDS), day_of="pickup_window")


def merge_deliveries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge unapplied deliveries into the ``demand`` table in date order.

    A delivery's counts and label are committed atomically, so a restart neither loses nor
    double-counts trips. All new deliveries are aggregated in a single scan. A delivery must be
    complete when it appears in ``source``; a warning is logged if rows are added later.
    """
    table = open_demand_table(spark, output)
    _apply_new_deliveries(read_trips(spark, source, DELIVERED_TRIP), table)
    return table.read()


def refresh_training_table(
    spark: SparkSession,
    source: str,
    output: str,
    start: datetime = TRIP_PERIOD.start,
    end: datetime = TRIP_PERIOD.end,
    delivered_before: date | None = None,
) -> DataFrame:
    """Incrementally refresh the ``training`` table and return the changed rows.

    Only unprocessed deliveries are aggregated. One late trip affects six rows, and a new zone or
    window adds many; only those rows are computed, compared and written. Deliveries on or after
    ``delivered_before`` are deferred to a later refresh.
    """
    trips = read_trips(spark, source, DELIVERED_TRIP)
    if delivered_before:
        trips = trips.filter(col("delivered_on") < str(delivered_before))
    storage.pin_settings(
        spark, output, "period", {"start": str(start), "end": str(end)}
    )
    demand = open_demand_table(spark, output, "counts")
    table = open_training_table(spark, output)
    _apply_new_deliveries(trips, demand, Period(start, end))
    num_processed = max(map(int, table.labels()), default=0)
    num_delivered = len(demand.labels())
    if num_processed == num_delivered:
        return find_changed_rows(table.read([]), table.read([]), "zone_id")
    changed_keys = materialize(demand.keys_changed_after(num_processed))
    old_bounds = _read_series_bounds(spark, output, num_processed)
    _write_outline(old_bounds.counts.unionByName(changed_keys), output, num_delivered)
    new_bounds = _read_series_bounds(spark, output, num_delivered)
    affected_keys, new_zone_keys = _find_affected_keys(
        changed_keys, old_bounds, new_bounds
    )
    counts = demand.read(
        _collect_dates(
            _expand_to_nearby_windows(
                affected_keys.unionByName(changed_keys), HISTORY, 1
            )
        )
    )
    rebuilt = build_training_rows_for_cells(
        affected_keys.unionByName(new_zone_keys).distinct(), counts, "zone_id"
    )
    changes = materialize(
        find_changed_rows(table.read(_collect_dates(affected_keys)), rebuilt, "zone_id")
    )
    table.upsert(changes, str(num_delivered))
    return changes


def _apply_new_deliveries(
    trips: DataFrame, table: KeyedTable, period: Period | None = None
) -> None:
    applied_dates = [lit(day).cast("date") for day in table.labels()]
    staging_path = new_scratch_folder(table.spark)
    new_pickups = trip_pickups(
        trips.filter(~col("delivered_on").isin(applied_dates)), period
    )
    counts = storage.write_table(
        count_demand(new_pickups, "zone_id", "delivered_on"),
        staging_path,
        "delivered_on",
    )
    for partition in storage.list_names(table.spark, staging_path):
        day = partition.removeprefix("delivered_on=")
        delivery = counts.filter(col("delivered_on") == day)
        table.upsert(
            _merge_delivery_counts(table.read(_collect_dates(delivery)), delivery), day
        )
    _warn_on_delivery_growth(trips, table)


def _warn_on_delivery_growth(trips: DataFrame, table: KeyedTable) -> None:
    """Warn if an applied delivery exceeds its initial row count. Scans only the date column."""
    row_counts = dict(
        trips.groupBy(col("delivered_on").cast("string")).count().collect()
    )
    for day in sorted(row_counts.keys() & table.labels()):
        metadata_file = f"_delivery-{day}.json"
        if not storage.exists(table.spark, storage.join(table.path, metadata_file)):
            storage.write_json(
                table.spark, table.path, metadata_file, {"rows": row_counts[day]}
            )
        elif (
            num_added := row_counts[day]
            - storage.read_json(table.spark, table.path, metadata_file)["rows"]
        ) > 0:
            logger.warning(
                "%d rows joined the applied delivery of %s and do not count",
                num_added,
                day,
            )


def _read_series_bounds(
    spark: SparkSession, output: str, deliveries: int
) -> DemandSeries:
    """Read each zone's first and last window at the given delivery count; these define the grid."""
    paths = [storage.join(output, "outlines", str(deliveries))] if deliveries else []
    return DemandSeries.measure(
        spark.read.schema(to_ddl(_KEY_FIELDS)).parquet(*paths), "zone_id"
    )


def _write_outline(keys: DataFrame, output: str, deliveries: int) -> None:
    endpoints = array(F.min("pickup_window"), F.max("pickup_window")).alias("ends")
    bounds = (
        keys.groupBy("zone_id")
        .agg(endpoints)
        .withColumn("pickup_window", explode("ends"))
    )
    path = storage.join(output, "outlines", str(deliveries))
    storage.overwrite_writer(bounds.select(*_KEY_FIELDS)).parquet(path)


def _find_affected_keys(
    changed_keys: DataFrame, old_bounds: DemandSeries, new_bounds: DemandSeries
) -> tuple[DataFrame, DataFrame]:
    """Return the training keys near changed counts or in new windows, and all keys of new zones."""
    zones = new_bounds.counts.select("zone_id").distinct()
    grid = complete_grid(new_bounds)
    new_zones = zones.join(old_bounds.counts, "zone_id", "left_anti")
    new_windows = array_except(
        _grid_windows(grid), _grid_windows(complete_grid(old_bounds))
    )
    nearby_keys = _expand_to_nearby_windows(changed_keys, 1, HISTORY).filter(
        grid.contains("pickup_window")
    )
    affected_keys = nearby_keys.unionByName(
        zones.withColumn("pickup_window", explode(new_windows))
    )
    return affected_keys, new_zones.withColumn(
        "pickup_window", explode(_grid_windows(grid))
    )


def _grid_windows(grid: Grid) -> Column:
    padded_windows = sequence(
        moment(grid.first), moment(grid.last + WINDOW), lit(WINDOW)
    )
    return F.slice(padded_windows, 1, grid.window_count)


def _expand_to_nearby_windows(
    keys: DataFrame, preceding: int, following: int
) -> DataFrame:
    window = col("pickup_window")
    window_range = sequence(
        window - preceding * WINDOW, window + following * WINDOW, lit(WINDOW)
    )
    return keys.withColumn("pickup_window", explode(window_range))


def _collect_dates(keys: DataFrame) -> list[date]:
    days = keys.select(col("pickup_window").cast("date")).distinct()
    return [day for (day,) in days.collect()]


def _merge_delivery_counts(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Add a delivery's counts to the stored counts and return the rows to upsert."""
    existing = stored.withColumnRenamed("trip_count", "stored_count")
    return delivery.join(existing, list(_KEY_FIELDS), "left").select(
        *_KEY_FIELDS,
        (col("trip_count") + coalesce("stored_count", lit(0))).alias("trip_count"),
        least("first_delivery", "delivered_on").alias("first_delivery"),
        greatest("last_delivery", "delivered_on").alias("last_delivery"),
    )
