"""Topics of keyless messages, backed by Kafka or by a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft

from zonecast.schemas import MESSAGE, Fields, to_ddl
from zonecast.session import session_settings
from zonecast.sources import storage
from zonecast.sources.workspace import shared_folder

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"
SENT_MARKER = "_SENT"

# A message ID packs the Kafka offset and partition into one integer.
_PARTITION_BITS = 16

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files at any depth under ``path``, such as a recorded table.

    ``fields`` defines the ID, arrival time and payload columns, in that order.
    """

    spark: SparkSession
    path: str
    fields: Fields = field(default_factory=lambda: MESSAGE)
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def outbox_folder(self) -> str:
        """Staging folder for segments. The leading underscore hides it from readers."""
        return storage.join(self.path, "_outbox")

    def subscribe(self) -> DataFrame:
        """Stream every file in the folder, regardless of its age on arrival."""
        reader = self.spark.readStream.schema(to_ddl(self.fields))
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE).options(
            **self.options
        )
        return reader.option("recursiveFileLookup", "true").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        reader = self.spark.read.schema(to_ddl(self.fields))
        return reader.option("recursiveFileLookup", "true").parquet(self.path)

    def send(self, segment: str, name: str) -> None:
        """Publish a staged segment atomically by renaming its folder.

        A rate-limited stream reads the oldest files first, so modification times must follow
        message order rather than task completion order.
        """
        storage.touch_in_order(self.spark, segment)
        storage.move(self.spark, segment, storage.join(self.path, name))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the :class:`FolderTopic` schema. Requires ``spark-sql-kafka-0-10``."""

    spark: SparkSession
    servers: str
    name: str
    fields: Fields = field(default_factory=lambda: MESSAGE)
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def outbox_folder(self) -> str:
        """Staging folder for segments. It is stable across runs so publishing can resume."""
        encoded_topic = quote(f"{self.servers}/{self.name}", safe="")
        return storage.join(
            shared_folder(self.spark), "zonecast", "outbox", encoded_topic
        )

    @property
    def reader_options(self) -> dict[str, str]:
        """Connector options for reading this topic from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    @property
    def writer_options(self) -> dict[str, str]:
        """Connector options for writing to this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        reader = self.spark.readStream.format(KAFKA_FORMAT).options(
            **self.reader_options
        )
        return self.as_messages(reader.load())

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        reader = self.spark.read.format(KAFKA_FORMAT).options(**self.reader_options)
        return self.as_messages(reader.load())

    def send(self, segment: str, name: str) -> None:
        """Publish a staged segment with at-least-once delivery and mark it as sent.

        Files are sent in parallel, one task per file, which preserves the order within each file.
        """
        records = self.as_records(
            self.spark.read.schema(to_ddl(self.fields)).parquet(segment)
        )
        with session_settings(self.spark, _ONE_TASK_PER_FILE):
            records.write.format(KAFKA_FORMAT).mode("append").options(
                **self.writer_options
            ).save()
        storage.write_json(self.spark, segment, SENT_MARKER, {"segment": name})

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to this topic's schema."""
        message_id = shiftleft("offset", _PARTITION_BITS) + F.col("partition")
        columns = zip(
            (message_id, F.col("timestamp"), F.col("value")), self.fields.items()
        )
        return records.select(
            *(col.cast(sql_type).alias(name) for col, (name, sql_type) in columns)
        )

    def as_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to keyless records for the Kafka sink."""
        *_, payload_col = self.fields
        return messages.select(F.col(payload_col).cast("binary").alias("value"))


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, default_name: str = "", fields: Fields = MESSAGE
) -> Topic:
    """Open ``kafka://host:port[,host:port][/name]`` as a Kafka topic, anything else as a folder.

    Source options can be given as a query string, as in ``/data/topic?maxFilesPerTrigger=100``.
    """
    location, _, query = location.partition("?")
    options = dict(parse_qsl(query, strict_parsing=bool(query)))
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location, fields, options)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not (name or default_name):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(spark, servers, name or default_name, fields, options)
