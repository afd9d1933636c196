"""Versioned (SCD Type 2) zone lookup, so that zone changes do not relabel earlier trips.

An entry is valid from 00:00 on ``valid_from`` (inclusive) to 00:00 on ``valid_to`` (exclusive).
A null date is unbounded, and validity ranges for the same id never overlap.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from zonecast.operators.sizing import join_lookup
from zonecast.schemas import ZONE_LABELS

UNCHANGED = "unchanged"
OLD = "old"
NEW = "new"
UNLISTED = "unlisted"


def build_versioned_lookup(
    old_df: DataFrame, new_df: DataFrame, effective_date: date
) -> DataFrame:
    """Merge the old and new lookups, each unique on ``locationid``, into a versioned lookup.

    An id with the same labels in both gets one entry with null dates. Any other id gets an old
    entry ending on ``effective_date``, a new entry starting on it, or both.
    """
    cutover = lit(str(effective_date)).cast("date")
    open_end = lit(None).cast("date")

    def make_entry(
        kind: str, valid_from: Column, valid_to: Column, labels_col: str
    ) -> Column:
        dates = valid_from.alias("valid_from"), valid_to.alias("valid_to")
        fields = struct(lit(kind).alias("entry_kind"), *dates, f"{labels_col}.*")
        return when(isnotnull(labels_col), fields)

    old_labels = old_df.select("locationid", struct(*ZONE_LABELS).alias("before"))
    new_labels = new_df.select("locationid", struct(*ZONE_LABELS).alias("after"))
    unchanged = array(make_entry(UNCHANGED, open_end, open_end, "before"))
    changed = array(
        make_entry(OLD, open_end, cutover, "before"),
        make_entry(NEW, cutover, open_end, "after"),
    )
    entries = when(col("before") == col("after"), unchanged).otherwise(changed)
    joined = old_labels.join(new_labels, "locationid", "full")
    return joined.select("locationid", inline(array_compact(entries)))


def label_at_pickup(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``entry_kind`` and zone labels to trips with a point-in-time join on the pickup date.

    Trips with a null pickup time or zone are dropped. Unmatched trips are marked "unlisted" and
    have null labels.
    """
    pickup_date = col("tpep_pickup_datetime").cast("date")
    join_condition = (
        (col("pulocationid") == col("locationid"))
        & (isnull("valid_from") | (pickup_date >= col("valid_from")))
        & (isnull("valid_to") | (pickup_date < col("valid_to")))
    )
    valid_trips = trips.filter(
        isnotnull("tpep_pickup_datetime") & isnotnull("pulocationid")
    )
    entry_kind = coalesce("entry_kind", lit(UNLISTED)).alias("entry_kind")
    labelled_trips = join_lookup(
        valid_trips, lookup, join_condition, "tpep_pickup_datetime"
    )
    return labelled_trips.select(*trips.columns, entry_kind, *ZONE_LABELS)


def count_trips_per_entry(labelled_trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return every lookup entry with its ``trip_count``, plus a row per id with unlisted trips."""
    counts = labelled_trips.groupBy(
        col("pulocationid").alias("locationid"), "entry_kind"
    ).agg(count("*").alias("trip_count"))
    return lookup.join(counts, ["locationid", "entry_kind"], "full").fillna(
        0, "trip_count"
    )
