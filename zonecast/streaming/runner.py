"""Start streaming queries and label their micro-batches for idempotent writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecast.session import session_settings
from zonecast.sources.keyed_table import KeyedTable

Sink = Callable[[DataStreamWriter], DataStreamWriter]

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_MIN_PARTITIONS = 8
_ALL_ROWS = 2**31 - 1


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: str | None = None,
    settle: bool = False,
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``.

    With a trigger ``interval``, such as "30 seconds", the query runs until stopped. Otherwise it
    processes the available data and terminates. Windows that the last batch advanced the watermark
    past are then finalized by the next run, unless ``settle`` enables an extra no-data micro-batch
    to finalize them now.
    """
    writer = sink(stream.writeStream).option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    settings = {
        _NO_DATA_BATCHES_SETTING: bool(interval or settle),
        _SHUFFLE_PARTITIONS_SETTING: _state_partitions(spark),
    }
    with session_settings(spark, settings):
        return writer.start()


def run_stream(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: str | None = None,
    settle: bool = False,
) -> None:
    """Run a query with :func:`start` and await termination, stopping it if interrupted.

    While it runs, file splits may be smaller than Spark's default 4 MB. That much compressed JSON
    takes over a second to parse, which would leave most cores idle in a small batch.
    """
    spark = stream.sparkSession
    with session_settings(
        spark,
        {_FILE_OPEN_COST_SETTING: spark.conf.get(_FILE_OPEN_COST_SETTING, "256k")},
    ):
        query = start(stream, sink, checkpoint, interval, settle)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def foreach_batch_sink(handler: Callable[[DataFrame, str], None]) -> Sink:
    """Return a sink that calls ``handler`` with each batch's new or updated rows and its label.

    Labels increase monotonically, and a batch retried after a crash keeps the same label.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id:010d}")

    return lambda writer: writer.outputMode("update").foreachBatch(process_batch)


def upsert_sink(table: KeyedTable) -> Sink:
    """Return a sink that upserts each batch into ``table``, keeping the latest row per key."""

    def upsert(batch: DataFrame, label: str) -> None:
        if not table.upsert(batch, label):
            # Force evaluation: the state store only advances when the batch is computed.
            batch.write.format("noop").mode("append").save()

    return foreach_batch_sink(upsert)


def parquet_append_sink(path: str, *partition_by: str) -> Sink:
    """Return a sink that appends finalized rows to a Parquet table exactly once."""
    return (
        lambda writer: writer.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )


def console_sink(max_rows: int | None = None) -> Sink:
    """Return a sink that prints updated rows untruncated, up to ``max_rows`` per batch if set."""
    options = {
        "truncate": "false",
        "numRows": _ALL_ROWS if max_rows is None else max_rows,
    }
    return (
        lambda writer: writer.outputMode("update").format("console").options(**options)
    )


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions.

    Use the session's shuffle partitions if set explicitly or if dynamic allocation is enabled.
    Otherwise use one per core, with a minimum of ``_MIN_PARTITIONS``.

    This number cannot change once checkpointed. Spark's default of 200 suits few streams, because
    small state partitions cannot be coalesced and each one writes files in every batch.
    """
    sc = spark.sparkContext
    is_dynamic = (
        sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if is_dynamic or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None):
        return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    return max(_MIN_PARTITIONS, sc.defaultParallelism)
