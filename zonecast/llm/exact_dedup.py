"""Exact deduplication using a digest index that supports inserts and deletes.

Texts are duplicates if they are identical after ASCII lowercasing. Their SHA-256 digests are
checked against sharded cuckoo filters. A miss means the text is new and needs no comparison. Only
hits are shuffled by digest and compared in full. A Bloom filter of the hits selects those texts at
scan time; its false positives are harmless because they have no other text to be compared with.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    raise_error,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

from zonecast.llm.cuckoo import CuckooShard
from zonecast.llm.frames import (
    bloom_might_contain,
    salt,
    shuffle_partitions,
    text_or_empty,
)
from zonecast.sources import storage
from zonecast.sources.workspace import materialize

KEYS_PER_SHARD = 250_000
SHARDS_PER_TASK = 4
SHARD_SCHEMA = "shard long, slots binary, keys array<binary>"
CONTENT_SCHEMA = "digest binary, content string, keep_id long, group_size long"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates within one DataFrame. See :meth:`DigestIndex.insert` for the output."""
    spark = docs.sparkSession
    shard_count = max(
        SHARDS_PER_TASK * shuffle_partitions(spark),
        math.ceil(docs.count() / KEYS_PER_SHARD),
    )
    _, results = DigestIndex.empty(spark, shard_count).insert(docs)
    return results


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of distinct texts. Updates return a new index and leave this one valid.

    A task holds one shard at a time, so allocate one shard per ``KEYS_PER_SHARD`` distinct texts.
    ``contents`` has at most one row per text per insert and is evaluated lazily.
    """

    shard_count: int
    shards: DataFrame
    contents: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shard_count: int) -> "DigestIndex":
        """Create an empty index. Its filters start small and double in size on overflow."""
        tables = (
            spark.createDataFrame([], c).limit(0)
            for c in (SHARD_SCHEMA, CONTENT_SCHEMA)
        )
        return cls(shard_count, *tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load an index written by :meth:`save`."""
        return cls(
            storage.read_json(spark, folder, "index.json")["shard_count"],
            spark.read.schema(SHARD_SCHEMA).parquet(storage.join(folder, "shards")),
            spark.read.schema(CONTENT_SCHEMA).parquet(storage.join(folder, "contents")),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder, with one row per text, hash-partitioned by digest."""
        self.shards.write.parquet(storage.join(folder, "shards"))
        contents = _aggregate_duplicates(
            self.contents.repartition("digest")
        ).sortWithinPartitions("digest")
        contents.write.parquet(storage.join(folder, "contents"))
        metadata = {"shard_count": self.shard_count}
        storage.write_json(self.shards.sparkSession, folder, "index.json", metadata)

    def insert(self, docs: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert documents and return the new index and one deduplication result per row.

        Results have ``doc_id``, ``keep_id`` (the largest id among all indexed duplicates),
        ``group_size``, ``kept`` and ``digest``. Null text is treated as empty. Every row counts
        towards ``group_size``, including repeated rows, and all rows whose id equals ``keep_id``
        are ``kept``. A null id is kept only if the group has no non-null id. Other columns are
        ignored. On a hash collision, the job fails rather than dropping a distinct text.
        """
        hashed_docs = _digested(docs)
        keys = materialize(hashed_docs.drop("content"))
        shards, hits = self._through_filters(keys, CuckooShard.insert)
        new_rows = hashed_docs.select(
            "digest",
            "content",
            col("doc_id").alias("keep_id"),
            lit(1).alias("group_size"),
        )
        maybe_hit = bloom_might_contain(hits, "digest")
        unique_rows = new_rows.filter(~maybe_hit)
        candidates = new_rows.filter(maybe_hit)
        existing = self.contents.filter(maybe_hit)
        groups = hits.hint("merge").join(
            _verify_no_collisions(candidates.unionByName(existing)), "digest"
        )
        keep_id = coalesce("keep_id", "doc_id")
        results = keys.join(groups.hint("merge"), ["digest", "salt"], "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "digest",
        )
        contents = self.contents.unionByName(unique_rows).unionByName(
            _aggregate_duplicates(candidates)
        )
        return replace(self, shards=shards, contents=contents), results

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Delete these texts and all their duplicates. Texts not in the index are ignored."""
        shards, deleted = self._through_filters(_digested(docs), CuckooShard.delete)
        contents = self.contents.join(deleted.hint("merge"), "digest", "left_anti")
        return replace(self, shards=shards, contents=contents)

    def _through_filters(
        self,
        keys: DataFrame,
        operation: Callable[[CuckooShard, list[bytes]], set[bytes]],
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``operation`` per shard; return the updated shards and matched salted digests."""

        def update_shard(key: tuple, incoming: pa.Table, state: pa.Table) -> pa.Table:
            shard = CuckooShard(
                **next(iter(state.drop_columns("shard").to_pylist()), {})
            )
            duplicates = incoming.filter(incoming["repeated"])
            matched = operation(
                shard, incoming["digest"].to_pylist() + duplicates["digest"].to_pylist()
            )
            is_hit = pa.array(
                [digest in matched for digest in incoming["digest"].to_pylist()], "bool"
            )
            hits = incoming.select(["digest", "salt"]).filter(is_hit)
            return pa.table(
                {
                    "shard": pa.array([key[0].as_py()], pa.int64()),
                    "slots": [shard.slots.tobytes()],
                    "keys": pa.array([shard.keys], pa.list_(pa.binary())),
                    "hits": pa.array(
                        [hits.to_pylist()], pa.list_(pa.struct(hit_fields))
                    ),
                }
            )

        hit_fields = {"digest": pa.binary(), "salt": pa.int64()}
        # Pre-aggregate to one row per (digest, salt) so heavily duplicated texts do not cause skew.
        incoming = keys.groupBy("digest", "salt").agg(
            (count("*") > 1).alias("repeated")
        )
        incoming = incoming.withColumn(
            "shard", pmod(xxhash64("digest"), self.shard_count)
        )
        cogrouped = incoming.groupBy("shard").cogroup(self.shards.groupBy("shard"))
        schema = f"{SHARD_SCHEMA}, hits array<struct<digest: binary, salt: long>>"
        updated_shards = materialize(cogrouped.applyInArrow(update_shard, schema))
        return updated_shards.drop("hits"), updated_shards.select(inline("hits"))


def _digested(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        col("doc_id").cast("long"), _lower_ascii(text_or_empty()).alias("content")
    )
    digest = unhex(sha2("content", 256))
    # Make the digest non-nullable so joins skip the null check, which would recompute the hash.
    digest = coalesce(digest, lit(b"")).alias("digest")
    return normalized.select("*", digest, salt(docs.sparkSession, "doc_id"))


def _lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. For ASCII text, ``lower`` matches ``translate`` and is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _aggregate_duplicates(contents: DataFrame) -> DataFrame:
    return contents.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _verify_no_collisions(contents: DataFrame) -> DataFrame:
    """Return one row per digest, failing the job if different texts share a digest."""
    collision = raise_error(
        concat(lit("different texts have the digest "), F.hex("digest"))
    )
    # The aggregation groups by full text, so a second row for a digest means a hash collision.
    is_unique = count("*").over(Window.partitionBy("digest")) == 1
    group_size = when(is_unique, col("group_size")).otherwise(collision)
    return _aggregate_duplicates(contents).select(
        "digest", "keep_id", group_size.alias("group_size")
    )
