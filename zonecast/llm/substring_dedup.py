"""Exact substring deduplication across documents using a bucketed suffix sort.

Suffixes are bucketed by their anchor (a minimizer): the smallest hash of the half-length substrings
in their first ``min_bytes`` bytes. Suffixes that share that prefix have the same anchor. Adjacent
suffixes usually do too, so they are shuffled as one contiguous piece instead of one row each.

1. Count anchors. Suffixes whose anchor occurs in no other document cannot match and are skipped.
2. Shuffle the remaining pieces to their buckets. Sort each bucket's suffixes using a difference
   cover, and find the smallest id in each run of suffixes that share a ``min_bytes`` prefix.
3. Shuffle the matches back to their documents and remove the matched spans.

Skew is handled in two ways. Identical pieces within a block are deduplicated before the shuffle,
and pieces with a hot anchor are split into single suffixes, each bucketed by a hash of its full
``min_bytes`` prefix.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonecast.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    sliding_uint64_view,
    flatten_binary,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    run_starts,
    mix64,
    struct_array,
)
from zonecast.llm.frames import (
    id_sort_key,
    iter_numbered_blocks,
    shuffle_partitions,
    text_or_empty,
    materialize_bucketed,
)
from zonecast.llm.suffix_sort import SuffixSorter

BLOCK_BYTES = 4 << 20
HASH_BATCH_SIZE = 1 << 15
MAX_PIECE_SUFFIXES = 256
HOT_ANCHOR_THRESHOLD = 20_000

BLOCK_SCHEMA = "doc_id long, owner long, text binary, block long, place long"
MESSAGE_KEY_FIELDS = "bucket int, block long"
COPIES_FIELD = "copies array<struct<start: int, size: int, original: int>>"
ANCHOR_SCHEMA = f"{MESSAGE_KEY_FIELDS}, anchor array<long>, suffixes array<int>, shared array<boolean>"
SHARED_ANCHOR_SCHEMA = (
    f"{MESSAGE_KEY_FIELDS}, anchor array<long>, crowded array<boolean>"
)
PIECE_SCHEMA = f"{MESSAGE_KEY_FIELDS}, pieces array<binary>, {COPIES_FIELD}"
MATCH_SCHEMA = (
    f"{MESSAGE_KEY_FIELDS}, start array<int>, size array<int>, {COPIES_FIELD}"
)
RESULT_SCHEMA = (
    "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``removed`` (maximal UTF-8 byte spans, end
    exclusive) and ``kept`` (the remaining bytes, which may contain partial characters). Matches are
    computed on the original input. Null text is treated as empty, and null ids sort last. Rows with
    the same id are never deduplicated against each other, so duplicate rows each get the same
    result. Other columns are ignored. ``block_bytes`` and ``hot_anchor_threshold`` only affect how
    the work is partitioned.
    """
    if min_bytes < 8:
        raise ValueError("a passage has at least eight bytes")

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in iter_numbered_blocks(batches, block_bytes):
            rows = rows.append_column("block", pa.repeat(block_id, len(rows)))
            yield rows.append_column("place", pa.array(np.arange(len(rows))))

    text = text_or_empty().cast("binary").alias("text")
    owner = id_sort_key().alias("owner")
    rows = docs.select(col("doc_id").cast("long"), owner, text)
    rows = materialize_bucketed(rows.mapInArrow(assign_blocks, BLOCK_SCHEMA), "block")
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(rows.filter("place = 0").count() / num_partitions)
    )
    job = _SubstringDedupJob(min_bytes, num_buckets, hot_anchor_threshold)
    blocks = rows.groupBy("block")

    def apply_per_bucket(messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        # Assign buckets round-robin to balance the tasks; hash partitioning would cause skew.
        grouped = messages.repartitionById(num_partitions, "bucket").groupBy("bucket")
        return grouped.applyInArrow(lambda group: func(group), schema)

    def apply_per_block(messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(lambda block, group: func(block, group), schema)

    anchors = blocks.applyInArrow(lambda block: job.list_anchors(block), ANCHOR_SCHEMA)
    shared_anchors = apply_per_bucket(anchors, job.find_shared, SHARED_ANCHOR_SCHEMA)
    pieces = apply_per_block(shared_anchors, job.cut_pieces, PIECE_SCHEMA)
    matches = apply_per_bucket(pieces, job.sort_bucket, MATCH_SCHEMA)
    return apply_per_block(matches, job.cut_documents, RESULT_SCHEMA)


class _Block:
    """A block's texts, concatenated in ascending id order. An owner is a document's id sort key."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("owner", "ascending"), ("place", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.owners = rows["owner"].to_numpy()
        self.data, self.offsets = flatten_binary(rows["text"].combine_chunks())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        return self.owners[self.row_at(positions)]


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Pipeline stages in execution order. A piece is defined by its start and suffix count."""

    length: int
    buckets: int
    crowded_anchor: int

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Count suffixes per anchor in a block, and flag anchors that occur under multiple ids."""
        block = _Block(rows)
        starts, sizes, anchors = self._pieces(block)
        order = np.argsort(anchors)
        anchors = anchors[order]
        owners = block.owner_at(starts)[order]
        group_starts = run_starts(anchors)
        return _build_messages(
            anchors[group_starts] % self.buckets,
            block.number,
            anchor=anchors[group_starts],
            suffixes=np.add.reduceat(sizes[order], group_starts).astype(np.int32),
            shared=np.minimum.reduceat(owners, group_starts)
            < np.maximum.reduceat(owners, group_starts),
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Return this bucket's shared anchors for each source block, flagging the hot ones."""
        anchors = _flatten_column(messages, "anchor")
        _, inverse, block_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_shared = _flatten_column(messages, "shared") | (block_counts > 1)[inverse]
        is_hot = (
            np.bincount(inverse, _flatten_column(messages, "suffixes"))
            > self.crowded_anchor
        )[inverse]
        block_ids = _source_blocks(messages, "anchor")[is_shared]
        return _build_messages(
            0, block_ids, anchor=anchors[is_shared], crowded=is_hot[is_shared]
        )

    def cut_pieces(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit the distinct pieces with a shared anchor, plus the locations of their duplicates."""
        block = _Block(rows)
        shared_anchors = _flatten_column(messages, "anchor")
        starts, sizes, anchors = self._pieces(block)
        is_shared = _is_in(anchors, shared_anchors)
        starts = starts[is_shared]
        sizes = sizes[is_shared]
        anchors = anchors[is_shared]
        texts, is_first, copies = self._distinct(block, starts, sizes)
        is_hot = _is_in(anchors, shared_anchors[_flatten_column(messages, "crowded")])
        keep_whole, hot_suffixes = is_first & ~is_hot, concat_ranges(
            starts[is_first & is_hot], sizes[is_first & is_hot]
        )
        hot_texts, is_first, hot_copies = self._distinct(
            block, hot_suffixes, np.ones_like(hot_suffixes)
        )
        hot_suffixes, words = hot_suffixes[is_first], sliding_uint64_view(block.data)
        prefix_hashes = _hash_words(
            words[hot_suffixes + offset] for offset in _word_starts(self.length)
        )
        starts = np.concatenate([starts[keep_whole], hot_suffixes])
        pieces = _build_messages(
            np.concatenate([anchors[keep_whole], mix64(prefix_hashes).view(np.int64)])
            % self.buckets,
            block.number,
            piece=pa.concat_arrays(
                [texts.filter(keep_whole), hot_texts.filter(is_first)]
            ),
            start=starts.astype(np.int32),
            owner=block.owner_at(starts),
        )
        copies = pa.concat_arrays([copies, hot_copies])
        # Duplicate locations are passed through unchanged to this block, so any bucket will do.
        copy_buckets = (
            block.number % 1_000_003 + np.arange(len(copies)) // 1000
        ) % self.buckets
        copy_messages = _build_messages(copy_buckets, block.number, copies=copies)
        return pa.concat_tables(
            [_compress_pieces(pieces), copy_messages], promote_options="default"
        )

    def sort_bucket(self, messages: pa.Table) -> pa.Table:
        """Return each block's ranges of suffixes whose prefix also occurs under a smaller id."""
        block_ids, starts, owners, pieces = _decompress_pieces(messages)
        pieces = pieces.dictionary_encode()
        (text, offsets), codes = (
            flatten_binary(pieces.dictionary),
            pieces.indices.to_numpy(),
        )
        sizes = np.diff(offsets) - self.length + 1
        piece_min_owners = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(piece_min_owners, codes, owners)
        suffixes = concat_ranges(offsets[:-1], sizes)
        suffix_codes = row_indices(sizes_to_offsets(sizes))
        min_owners = self._earliest_owners(
            text, suffixes, piece_min_owners[suffix_codes]
        )
        runs = run_starts(suffix_codes, min_owners)
        run_offsets = np.searchsorted(suffix_codes[runs], np.arange(len(sizes) + 1))
        run_counts = np.diff(run_offsets)[codes]
        piece_idx = row_indices(sizes_to_offsets(run_counts))
        run_idx = concat_ranges(run_offsets[codes], run_counts)
        is_duplicate = min_owners[runs[run_idx]] < owners[piece_idx]
        piece_idx = piece_idx[is_duplicate]
        run_idx = run_idx[is_duplicate]
        offset_in_piece = suffixes[runs[run_idx]] - offsets[codes[piece_idx]]
        matches = _build_messages(
            0,
            block_ids[piece_idx],
            start=(starts[piece_idx] + offset_in_piece).astype(np.int32),
            size=np.diff(runs, append=len(suffixes))[run_idx].astype(np.int32),
        )
        copy_messages = messages.select(["bucket", "block", "copies"]).drop_null()
        return pa.concat_tables([matches, copy_messages], promote_options="default")

    def cut_documents(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Propagate matches to the locally deduplicated pieces, then remove the matched spans."""
        block = _Block(rows)
        is_duplicate = np.zeros(len(block.data), bool)
        is_duplicate[
            concat_ranges(
                _flatten_column(messages, "start"), _flatten_column(messages, "size")
            )
        ] = True
        start, size, original = (
            c.to_numpy() for c in flatten_lists(messages["copies"])[0].flatten()
        )
        has_larger_id = np.repeat(
            block.owner_at(original) < block.owner_at(start), size
        )
        copies = concat_ranges(start, size)
        originals = concat_ranges(original, size)
        # Two passes, because a piece's original may itself consist of deduplicated single suffixes.
        for _ in range(2):
            is_duplicate[copies] = has_larger_id | is_duplicate[originals]
        suffixes = np.flatnonzero(is_duplicate)
        matched_rows = block.row_at(suffixes)
        group_starts = run_starts(
            matched_rows, np.cumsum(np.diff(suffixes, prepend=0) > self.length)
        )
        starts = suffixes[group_starts]
        ends = np.maximum.reduceat(suffixes, group_starts) + self.length
        span_offsets = np.searchsorted(
            matched_rows[group_starts], np.arange(len(block.offsets))
        )
        text_starts = block.offsets[matched_rows[group_starts]]
        spans = struct_array(start=starts - text_starts, end=ends - text_starts)
        kept = binary_array(
            block.offsets
            - sizes_to_offsets(row_sums(ends - starts, span_offsets, np.int64)),
            np.delete(block.data, concat_ranges(starts, ends - starts)),
        )
        removed = list_array(span_offsets, spans)
        return pa.table({"doc_id": block.doc_ids, "removed": removed, "kept": kept})

    def _earliest_owners(
        self, text: np.ndarray, suffixes: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """For each suffix, return the smallest owner among suffixes with the same prefix."""
        sorter = SuffixSorter(text)
        min_owners = owners.copy()
        index_by_position = np.empty(len(text), np.int32)
        index_by_position[suffixes] = np.arange(len(suffixes))
        for bucket in filter(len, sorter.sorted_buckets(suffixes)):
            same_prefix = sorter.agree(bucket[:-1], bucket[1:], self.length)
            group_starts = np.flatnonzero(np.append(True, ~same_prefix))
            indices = index_by_position[bucket]
            group_minima = np.minimum.reduceat(owners[indices], group_starts)
            min_owners[indices] = np.repeat(
                group_minima, np.diff(group_starts, append=len(bucket))
            )
        return min_owners

    def _pieces(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and anchor of each run of same-anchor suffixes within a text."""
        starts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        prev_anchor = None
        for offset in range(0, len(block.data) - self.length + 1, HASH_BATCH_SIZE):
            minima = self._anchors(
                block.data[offset : offset + HASH_BATCH_SIZE + self.length - 1]
            )
            boundaries = np.append(minima[0] != prev_anchor, minima[1:] != minima[:-1])
            low, high = np.searchsorted(block.offsets, [offset, offset + len(minima)])
            boundaries[block.offsets[low:high] - offset] = True
            boundaries = np.flatnonzero(boundaries)
            prev_anchor = minima[-1]
            starts.append(offset + boundaries)
            anchors.append(minima[boundaries])
        starts, anchors = np.concatenate(starts), mix64(np.concatenate(anchors)).view(
            np.int64
        )
        max_sizes = block.offsets[block.row_at(starts) + 1] - self.length + 1 - starts
        sizes = np.clip(max_sizes, 0, np.diff(starts, append=len(block.data)))
        # Periodic text has a constant anchor. Split runs into equal parts that can be deduplicated.
        num_parts = -(-sizes // MAX_PIECE_SUFFIXES)
        part_offsets = (
            concat_ranges(np.zeros_like(num_parts), num_parts) * MAX_PIECE_SUFFIXES
        )
        starts, sizes, anchors = (
            np.repeat(values, num_parts) for values in (starts, sizes, anchors)
        )
        return (
            starts + part_offsets,
            np.minimum(sizes - part_offsets, MAX_PIECE_SUFFIXES),
            anchors,
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every suffix with at least ``length`` bytes."""
        width = max(8, self.length // 16 * 8)
        words = sliding_uint64_view(data).copy()
        count = len(data) - width + 1
        minima = _hash_words(
            words[offset : offset + count] for offset in _word_starts(width)
        )
        window, covered = self.length - width + 1, 1
        while covered < window:
            step = min(covered, window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima

    def _distinct(
        self, block: _Block, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, pa.StructArray]:
        """Return the pieces' bytes, a first-occurrence mask and the locations of duplicates."""
        lengths = sizes + self.length - 1
        texts = _extract_substrings(block.data, starts, lengths)
        codes = texts.dictionary_encode().indices.to_numpy()
        originals = starts[np.unique(codes, return_index=True)[1]][codes]
        is_first = originals == starts
        starts = starts[~is_first]
        sizes = sizes[~is_first]
        originals = originals[~is_first]
        runs = run_starts(starts - originals, starts - sizes_to_offsets(sizes)[:-1])
        copies = struct_array(
            start=starts[runs].astype(np.int32),
            size=np.add.reduceat(sizes, runs).astype(np.int32),
            original=originals[runs].astype(np.int32),
        )
        return texts, is_first, copies


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    batches = (slice(i, i + 2048) for i in range(0, len(starts), 2048))
    parts = [data[concat_ranges(starts[batch], lengths[batch])] for batch in batches]
    return binary_array(sizes_to_offsets(lengths), np.concatenate([data[:0], *parts]))


def _word_starts(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _hash_words(columns: Iterator[np.ndarray]) -> np.ndarray:
    hashes = next(columns) * ODD_MULTIPLIER
    for words in columns:
        hashes ^= hashes >> 32
        hashes += words
        hashes *= ODD_MULTIPLIER
    return hashes


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _build_messages(
    bucket: np.ndarray | int, block: np.ndarray | int, **columns
) -> pa.Table:
    """Group values into one row of arrays per destination.

    Either ``bucket`` or ``block`` must be constant, since messages come from a single source.
    """
    count = len(next(iter(columns.values())))
    bucket = np.broadcast_to(bucket, count)
    block = np.broadcast_to(block, count)
    order = pc.sort_indices(bucket + block).to_numpy()
    group_starts = run_starts(bucket[order], block[order])
    offsets = np.append(group_starts, count)
    list_columns = {
        name: list_array(offsets, pa.array(v).take(order))
        for name, v in columns.items()
    }
    key_columns = {
        "bucket": bucket[order[group_starts]].astype(np.int32),
        "block": block[order[group_starts]],
    }
    return pa.table(key_columns | list_columns)


def _compress_pieces(messages: pa.Table) -> pa.Table:
    """Compress each message's pieces into a single value, as they dominate the shuffle size."""
    pieces, offsets = flatten_lists(messages["piece"])
    text, text_offsets = flatten_binary(pieces)
    metadata = np.column_stack(
        [
            _flatten_column(messages, "start"),
            _flatten_column(messages, "owner"),
            np.diff(text_offsets),
        ]
    )
    byte_planes = metadata.astype("<i8").view(np.uint8).T
    compressed = []
    for start, end in pairwise(offsets):
        parts = (
            byte_planes[:, start:end].tobytes(),
            text[text_offsets[start] : text_offsets[end]],
        )
        compressed.append([zstandard.compress(part) for part in parts])
    column = pa.array(compressed, pa.list_(pa.binary()))
    return messages.select(["bucket", "block"]).append_column("pieces", column)


def _decompress_pieces(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the source block, start, owner and bytes of every piece in the messages."""
    messages = messages.select(["block", "pieces"]).drop_null()
    parts = list(
        map(zstandard.decompress, flatten_lists(messages["pieces"])[0].to_pylist())
    )
    byte_planes = [
        np.frombuffer(part, np.uint8).reshape(3 * 8, -1).T for part in parts[::2]
    ]
    metadata = np.frombuffer(b"".join(part.tobytes() for part in byte_planes), "<i8")
    starts, owners, lengths = metadata.reshape(-1, 3).T
    block_ids = np.repeat(
        messages["block"].to_numpy(), [len(part) for part in byte_planes]
    )
    return (
        block_ids,
        starts,
        owners,
        binary_array(sizes_to_offsets(lengths), b"".join(parts[1::2])),
    )


def _flatten_column(messages: pa.Table, name: str) -> np.ndarray:
    return flatten_lists(messages[name])[0].to_numpy(zero_copy_only=False)


def _source_blocks(messages: pa.Table, name: str) -> np.ndarray:
    """Return the source block of each element in the list column ``name``."""
    sizes = pc.list_value_length(messages[name]).fill_null(0).to_numpy()
    return np.repeat(messages["block"].to_numpy(), sizes)
