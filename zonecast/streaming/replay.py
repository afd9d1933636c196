"""Replay a recorded topic through a streaming job in controlled batches, for backfills and audits.

Which rows a watermark drops depends on the batch boundaries, and a file source can only split
batches between files. The recording is therefore regrouped into multi-file segments, and the job
runs once after each segment is published to its topic.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    get,
    lit,
    struct,
    unix_date,
    when,
)

from zonecast.functions.times import EPOCH, moment, seconds_between
from zonecast.operators.ranking import with_row_index
from zonecast.sources.outbox import Outbox
from zonecast.sources.topics import FolderTopic
from zonecast.sources.workspace import new_scratch_folder

Segmenter = Callable[[DataFrame], DataFrame]
Consumer = Callable[[str], DataFrame]

BACKFILL_BATCHES = 3


def by_arrival_day(messages: DataFrame) -> DataFrame:
    """Assign one segment per arrival date, numbered in days since the Unix epoch."""
    return messages.withColumn("segment", unix_date(col("received_at").cast("date")))


def by_arrival_span(spans: int, messages: DataFrame) -> DataFrame:
    """Assign segments by splitting the arrival time range into ``spans`` equal intervals."""
    first, last = map(
        moment, messages.agg(F.min("received_at"), F.max("received_at")).first()
    )
    fraction = seconds_between(first, col("received_at")) / (
        seconds_between(first, last) + 1
    )
    return messages.withColumn("segment", (fraction * spans).cast("int"))


def segment_by_size(max_messages: int, messages: DataFrame) -> DataFrame:
    """Assign segments of at most ``max_messages``, ordered by arrival time and then message ID.

    Only timestamps and IDs are sorted to find the segment boundaries. Each message is then assigned
    to its segment by binary search, which avoids shuffling payloads.
    """
    if max_messages < 1:
        raise ValueError("a batch must hold at least one message")
    micros = (col("received_at") - moment(EPOCH)).cast("decimal(18, 6)") * 1_000_000
    sort_key = struct(micros.cast("long").alias("time"), col("message_id").alias("id"))
    indexed = with_row_index(
        messages.select(sort_key.alias("arrival")), ["arrival"], "position"
    )
    starts = indexed.filter(col("position") % max_messages == 0).orderBy("position")
    starts = starts.select("arrival.*").toArrow()
    bounds = arrays_zip(
        *(lit(starts[name].to_numpy()).alias(name) for name in ("time", "id"))
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= sort_key, index + step).otherwise(
            index
        )

    steps = [2**power for power in range(len(starts).bit_length(), -1, -1)]
    return messages.withColumn("segment", aggregate(lit(steps), lit(0), advance_search))


def by_day_and_size(max_messages: int, messages: DataFrame) -> DataFrame:
    """Combine the segment boundaries of :func:`by_arrival_day` and :func:`segment_by_size`."""
    segmented = segment_by_size(max_messages, messages).withColumnRenamed(
        "segment", "part"
    )
    return by_arrival_day(segmented).withColumn("segment", col("segment") + col("part"))


def stage_segments(
    recording: FolderTopic, segmenter: Segmenter, folder: str | None = None
) -> Outbox:
    """Stage the segmented recording in an outbox for the topic at ``folder`` or a scratch topic."""
    folder = folder or new_scratch_folder(recording.spark)
    topic = FolderTopic(recording.spark, folder, recording.fields)
    return Outbox(topic, "replay").fill(lambda: segmenter(recording.read()))


def replay(
    recording: FolderTopic,
    segmenter: Segmenter,
    consume: Consumer,
    folder: str | None = None,
) -> DataFrame:
    """Call ``consume`` with the topic path after each segment, and return its last result.

    Calling this again with the same topic ``folder`` resumes with the remaining segments.
    """
    outbox = stage_segments(recording, segmenter, folder)
    for _ in outbox.send_in_steps():
        result = consume(outbox.topic.path)
    return result


def backfill(
    recording: FolderTopic, consume: Consumer, folder: str | None = None
) -> DataFrame:
    """Run :func:`replay` in a few equal time intervals, for jobs unaffected by batch boundaries."""
    return replay(
        recording, partial(by_arrival_span, BACKFILL_BATCHES), consume, folder
    )
