"""Zone labelling and dictionary encoding of zone names for model input.

The cardinality of free-text names grows with the data, so a lookup or dictionary is broadcast only
after its size has been checked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from zonecast.operators.ranking import with_row_index
from zonecast.operators.sizing import join_lookup


def build_zone_dictionary(df: DataFrame) -> DataFrame:
    """Map distinct non-null zone names to a sequential ``zone_id`` from 0, in code point order."""
    names = df.select("zone_name").dropna().distinct()
    return with_row_index(names, ["zone_name"], "zone_id")


def encode_zones(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``zone_id``, which is null for names missing from the dictionary."""
    return df.join(dictionary, "zone_name", "left")


def encode_records(records: DataFrame, dictionary: DataFrame, id_col: str) -> DataFrame:
    """Add ``zone_id`` like :func:`encode_zones`, handling key skew in unaggregated records."""
    codes = dictionary.withColumnRenamed("zone_name", "known_name")
    join_condition = col("zone_name") == col("known_name")
    return join_lookup(records, codes, join_condition, id_col).drop("known_name")


def label_zones(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``zone_name`` and ``borough``, which are null for zones missing from the lookup."""
    labels = lookup.select(col("locationid").alias("zone_id"), "zone_name", "borough")
    return df.join(labels, "zone_id", "left")


def unknown_zone_message(zone_col: str = "zone_name") -> Column:
    """Build the error message for a zone name that the model has never seen."""
    return concat(lit("Unknown zone: "), col(zone_col))


def summarize_unknown_zones(requests: DataFrame, known_zones: DataFrame) -> DataFrame:
    """Return request counts and first/last seen times for names missing from ``known_zones``."""
    request_stats = (
        requests.filter(col("zone_name").isNotNull())
        .groupBy("zone_name")
        .agg(
            count("*").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    # An anti join would be pushed below the aggregation and shuffle every request for a hot key.
    known_names = (
        known_zones.select("zone_name").distinct().withColumn("is_known", lit(True))
    )
    unknown = request_stats.join(known_names, "zone_name", "left").filter(
        col("is_known").isNull()
    )
    return unknown.drop("is_known").withColumn("detail", unknown_zone_message())


def code_drift(dictionary: DataFrame, observed: DataFrame) -> DataFrame:
    """Report how zone codes would change if the dictionary also held the names in ``observed``."""
    rebuilt = build_zone_dictionary(
        dictionary.select("zone_name").union(observed.select("zone_name"))
    )
    codes = rebuilt.withColumnRenamed("zone_id", "new_code").join(
        dictionary.withColumnRenamed("zone_id", "old_code"), "zone_name", "left"
    )
    change_kind = (
        when(col("old_code").isNull(), "new")
        .when(col("old_code") == col("new_code"), "same")
        .otherwise("shifted")
    )
    return codes.select(
        "zone_name", "old_code", "new_code", change_kind.alias("change_kind")
    )
