"""Ordered, resumable publishing.

Parallel tasks cannot guarantee a global send order. Messages are therefore staged in an outbox,
partitioned into numbered segments, and the segments are then published sequentially.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from zonecast.sources import storage
from zonecast.sources.topics import SENT_MARKER, Topic

# Tasks read whole row groups, and parsing costs far more than reading. Small row groups let all
# cores process a segment even if one task wrote it. Payloads rarely repeat, so dictionary encoding
# is disabled.
_MESSAGE_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "16000",
    "parquet.enable.dictionary": "false",
}


class Outbox:
    """Staging area for the messages of one publication to a topic.

    Rerunning with the same publication name resumes where the previous run stopped.
    """

    def __init__(self, topic: Topic, publication: str):
        self.topic = topic
        self.publication = publication
        self.folder = storage.join(topic.outbox_folder, publication)

    def fill(self, build_messages: Callable[[], DataFrame]) -> "Outbox":
        """Stage the messages, partitioned by their integer ``segment``, unless already staged."""
        if not storage.is_complete(self.topic.spark, self.folder):
            messages = build_messages().select(*self.topic.fields, "segment")
            writer = storage.overwrite_writer(messages).options(
                **_MESSAGE_WRITE_OPTIONS
            )
            writer.partitionBy("segment").parquet(self.folder)
        return self

    def waiting(self) -> list[int]:
        """Return the pending segment numbers in ascending order."""
        spark = self.topic.spark
        names = storage.list_names(spark, self.folder)
        segments = sorted(int(name.removeprefix("segment=")) for name in names)
        return [
            segment
            for segment in segments
            if not storage.exists(
                spark, storage.join(self._segment_folder(segment), SENT_MARKER)
            )
        ]

    def send(self, segment: int) -> None:
        """Publish one pending segment to the topic."""
        self.topic.send(
            self._segment_folder(segment), f"{self.publication}-{segment:010d}"
        )

    def send_all(self) -> None:
        """Publish all pending segments to the topic, in order."""
        for segment in self.waiting():
            self.send(segment)

    def send_in_steps(self) -> Iterator[int]:
        """Publish one segment per step and yield the number remaining, so a consumer can keep up.

        The final step always yields 0, even if no segments were pending.
        """
        pending = self.waiting()
        if not pending:
            yield 0
        for sent_count, segment in enumerate(pending, start=1):
            self.send(segment)
            yield len(pending) - sent_count

    def _segment_folder(self, segment: int) -> str:
        return storage.join(self.folder, f"segment={segment}")
