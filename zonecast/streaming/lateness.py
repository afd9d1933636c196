"""Track the late messages that a watermark drops.

Spark's ``numRowsDroppedByWatermark`` metric counts partial aggregates rather than messages, and the
dropped messages are lost. This module applies the same rule per message and stores the late ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from zonecast.functions.times import moment, window_start
from zonecast.operators.events import decode_pickups
from zonecast.profiles import Profile
from zonecast.schemas import MESSAGE, Fields
from zonecast.sources import storage
from zonecast.sources.keyed_table import KeyedTable

REPORT_FIELDS: Fields = {
    "batch_day": "date",
    "messages": "bigint",
    "unreadable": "bigint",
    "late": "bigint",
    "accepted": "bigint",
    "max_pickup_ts": "timestamp_ntz",
}


def report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the per-batch report table. Its latest row holds all state the next batch needs."""
    fields = {
        "batch_no": "bigint",
        **REPORT_FIELDS,
        "earlier_max_pickup_ts": "timestamp_ntz",
    }
    return KeyedTable(spark, path, fields, ["batch_no"], expire=True)


def record_batch(
    report: KeyedTable,
    late_folder: str,
    profile: Profile,
    messages: DataFrame,
    label: str,
) -> None:
    """Upsert a batch's metrics into the report and write its late messages to ``late_folder``.

    Spark filters late rows using the watermark from the start of the previous batch, so the maximum
    pickup time takes effect two batches after it is observed.
    """
    if label in report.labels():
        return
    sorted_report = report.read().orderBy(desc("batch_no"))
    last_row = sorted_report.select(
        "batch_no", "max_pickup_ts", "earlier_max_pickup_ts"
    ).first()
    last_batch_no, max_seen_ts, effective_max_ts = last_row or (0, None, None)
    window_expiry = window_start("pickup_ts", profile.live_window) + (
        profile.live_window + profile.lateness
    )
    flagged_messages = (
        decode_pickups(messages, profile)
        .withColumn("is_late", window_expiry <= moment(effective_max_ts))
        .withColumn("payload", when(col("is_late"), col("payload")))
        .select(*MESSAGE, "pickup_ts", "is_late")
        .persist()
    )
    try:
        late_messages = flagged_messages.filter("is_late").select(*MESSAGE)
        storage.overwrite_writer(late_messages).parquet(
            storage.join(late_folder, f"batch={label}")
        )
        batch_metrics = flagged_messages.agg(
            lit(last_batch_no + 1).cast("bigint").alias("batch_no"),
            F.max("received_at").cast("date").alias("batch_day"),
            count("*").alias("messages"),
            count_if(col("pickup_ts").isNull()).alias("unreadable"),
            count_if("is_late").alias("late"),
            (count("pickup_ts") - count_if("is_late")).alias("accepted"),
            greatest(F.max("pickup_ts"), moment(max_seen_ts)).alias("max_pickup_ts"),
            moment(max_seen_ts).alias("earlier_max_pickup_ts"),
        )
        report.upsert(batch_metrics, label)
    finally:
        flagged_messages.unpersist()
