"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    struct,
)
from xxhash import xxh64_digest

from zonecast.llm import golay
from zonecast.llm.arrays import list_array, sizes_to_offsets
from zonecast.llm.components import connected_components
from zonecast.llm.frames import (
    document_key,
    apply_text_udf,
    select_distinct_documents,
    salted_join,
    written,
)

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
FINGERPRINT_BATCH_SIZE = 500
HOT_BUCKET_THRESHOLD = 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance`` (up to 4),
    with no false negatives. ``component_id`` is the smallest id in the connected component, and is
    null only if all of its ids are null. Texts without words, including nulls, have fingerprint
    zero and are matched like any other. Duplicate rows each get the same result. Other columns are
    ignored.
    """
    rows = written(_compute_fingerprints(docs, shingle_size))
    nodes = written(_label_fingerprints(rows, max_distance))
    components = salted_join(
        nodes.drop("first"),
        _select_group_representatives(nodes),
        "label",
        ["fingerprint"],
    )
    groups = salted_join(rows, components.drop("label"), "fingerprint", ["document"])
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by the smaller text hash, then arbitrarily.
    """
    nodes = _label_fingerprints(_compute_fingerprints(docs, shingle_size), max_distance)
    return select_distinct_documents(
        docs, _select_group_representatives(nodes).select("first.document")
    )


def fingerprint(shingle_size: int) -> Column:
    """Compute the SimHash of ``text`` from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_size`` words is treated as a single shingle.
    """
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    def simhash(text: bytes) -> int:
        words = text.lower().split()
        width = min(shingle_size, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
        bit_counts, num_hashes = np.zeros(64, np.int64), 0
        while chunk := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            num_hashes = num_hashes + len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_hashes).tobytes(), signed=True
        )

    return apply_text_udf(
        lambda texts: pa.array(map(simhash, texts), pa.int64()), "long"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` within Hamming distance ``max_distance`` for distinct fingerprints.

    The edges yield the same connected components as an all-pairs comparison. Candidates come from
    a self-join on Golay keys. Keys with more than ``hot_bucket_threshold`` fingerprints are split
    further instead, to avoid quadratic work on skewed keys.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {golay.MAX_DISTANCE}")

    @arrow_udf("array<long>")
    def compute_golay_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.to_numpy().view(np.uint64)
            for start in range(0, len(values), FINGERPRINT_BATCH_SIZE):
                chunk = values[start : start + FINGERPRINT_BATCH_SIZE]
                keys, counts = golay.fuzzy_keys(chunk, max_distance)
                yield list_array(sizes_to_offsets(counts), keys.view(np.int64))

    key = explode_outer(compute_golay_keys("fingerprint")).alias("key")
    keyed = fingerprints.select(col("fingerprint").alias("a"), key)
    bucket_sizes = written(keyed.groupBy("key").count().filter("count > 1"))
    members = written(keyed.join(bucket_sizes.hint("merge"), "key"))
    small_buckets = members.filter(col("count") <= hot_bucket_threshold).select(
        "key", "a"
    )
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("a", "b").hint("merge"), "key"
    ).filter("a < b")
    hot_members = (
        members.filter(col("count") > hot_bucket_threshold).select("a").distinct()
    )
    candidates = pairs.select("a", "b").union(
        _link_by_midpoint(hot_members, max_distance)
    )
    return candidates.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)


def _link_by_midpoint(hot_members: DataFrame, max_distance: int) -> DataFrame:
    """Generate edges by joining on undecoded midpoints, which bounds the fingerprints per key.

    Fingerprints that share a midpoint are connected, so each only needs an edge to the smallest.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        masks = lit(golay.bit_flip_masks(range(64), radius).view(np.int64))
        exploded = hot_members.select("a", explode(masks).alias("mask"))
        return exploded.select("a", col("a").bitwiseXOR(col("mask")).alias("midpoint"))

    targets = (
        explode_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("a").alias("b"))
    )
    sources = explode_midpoints(math.ceil(max_distance / 2))
    return sources.join(targets.hint("merge"), "midpoint").select("a", "b")


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    columns = document_key().alias("document"), fingerprint(shingle_size).alias(
        "fingerprint"
    )
    return docs.select("doc_id", *columns)


def _label_fingerprints(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and component ``label``.

    The first shuffle deduplicates fingerprints, so exact duplicates do not enlarge the graph.
    """
    first_doc = F.min(struct("document", "doc_id")).alias("first")
    nodes = written(rows.groupBy("fingerprint").agg(first_doc))
    labels = connected_components(link_fingerprints(nodes, max_distance))
    labels = labels.withColumnRenamed("node", "fingerprint").hint("merge")
    labelled = nodes.join(labels, "fingerprint", "left")
    return labelled.withColumn("label", coalesce("label", "fingerprint"))


def _select_group_representatives(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("label").agg(F.min("first").alias("first"))
