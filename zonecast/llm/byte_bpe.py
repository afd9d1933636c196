"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Split blocks of documents into pre-tokens (words). Each block is dictionary-encoded and emits
   each distinct word once, so frequent words do not cause skew.
2. Hash-partition the words into buckets. Each bucket's task encodes each distinct word once.
3. Join the token ids back to the blocks and restore the original word order.

The words for each (block, bucket) pair are shuffled as one compressed payload, in the ``parcel``
column. With one row per pre-token, the shuffles would be many times the size of the corpus.
"""

import base64
import heapq
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, transform, unhex

from zonecast.llm.arrays import list_array, sizes_to_offsets, release_memory
from zonecast.llm.frames import (
    iter_numbered_blocks,
    shuffle_partitions,
    text_or_empty,
    with_derived_columns,
    materialize_bucketed,
)

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 << 20
WORDS_PER_BUCKET = 500_000
# Safe as delimiters: 0xFF never occurs in UTF-8, and 2**32 - 1 is not a token id.
END_OF_WORD, END_OF_IDS = b"\xff", 2**32 - 1
BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, word_counts binary, positions binary, magnitudes binary, "
    "distinct_words long, words binary"
)
MESSAGE_SCHEMA = "block long, bucket long, parcel binary"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ids, which are also merge ranks, and the pre-tokenisation regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-rank adjacent pair, leftmost on ties."""
        get_rank, size = self.ranks.get, len(word)
        if word in self.ranks:
            return [self.ranks[word]]
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pairs = ((get_rank(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(word[starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
        return [
            self.ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end
        ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise each row and return ``doc_id`` and ``token_ids``, without special tokens.

    Null or empty text produces no tokens. Document ids are passed through, so they may be null or
    duplicated. Other columns are ignored. A task holds either one block or one bucket's distinct
    words in memory. A block exceeds ``block_bytes`` only if it consists of a single text.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    pretokenize = partial(
        _pretokenize_blocks, _build_pretokenizer(vocabulary.pattern), block_bytes
    )
    blocks = materialize_bucketed(texts.mapInArrow(pretokenize, BLOCK_SCHEMA), "block")
    (word_count,) = blocks.select(F.sum("distinct_words")).first()
    buckets = max(
        shuffle_partitions(docs.sparkSession), (word_count or 0) // WORDS_PER_BUCKET
    )

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def encode_cached(word: bytes) -> bytes:
            return array("I", [*vocabulary.encode_word(word), END_OF_IDS]).tobytes()

        for batch in batches:
            encoded_payloads = [
                _pack_numbers(
                    np.frombuffer(
                        b"".join(map(encode_cached, _unpack_words(payload))), "u4"
                    )
                )
                for payload in batch["parcel"].to_pylist()
            ]
            yield batch.set_column(2, "parcel", pa.array(encoded_payloads, pa.binary()))

    words = blocks.select("block", "words").mapInArrow(
        partial(_partition_words, buckets), MESSAGE_SCHEMA
    )
    token_ids = words.groupBy("bucket").applyInArrow(encode_bucket, MESSAGE_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(token_ids.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, payloads: _reassemble_blocks(buckets, block, payloads),
        "doc_id long, token_ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null for null or unknown ids.

    The lookup table is bounded by the vocabulary size, so it is sent to every task as an array
    indexed by token id. Lookups are local and need no shuffle.
    """
    hex_tokens = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        hex_tokens[rank] = token.hex()
    lookup_table = encoded.sparkSession.createDataFrame(
        pa.table({"tokens": [hex_tokens]})
    )

    def decode_token_ids(tokens: Column) -> dict[str, Column]:
        hex_parts = transform(
            "token_ids", lambda token_id: get(tokens, token_id.try_cast("int"))
        )
        return {"decoded": unhex(array_join(hex_parts, "", null_replacement="?"))}

    return with_derived_columns(encoded, lookup_table.scalar(), decode_token_ids)


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a splitter that, like tiktoken, treats newer Unicode letters and digits as symbols."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    letters_and_digits = "".join(regex.findall(r"[\p{L}\p{N}]+", characters))
    ranks = {bytes([byte]): byte for byte in range(256)}
    non_alnum = r"[^\p{L}\p{N}]"
    probe = tiktoken.Encoding(
        "probe", pat_str=non_alnum, mergeable_ranks=ranks, special_tokens={}
    )
    unknown_chars = set(probe.decode(probe.encode_ordinary(letters_and_digits)))
    symbol_map = dict.fromkeys(map(ord, unknown_chars), "\ufffd")
    compiled = regex.compile(pattern)

    def find_words(text: str) -> list[str]:
        if text.isascii() or unknown_chars.isdisjoint(text):
            return compiled.findall(text)
        return [
            text[slice(*word.span())]
            for word in compiled.finditer(text.translate(symbol_map))
        ]

    return find_words


def _pretokenize_blocks(
    find_words: Callable[[str], list[str]],
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its distinct words and the word index at each position."""
    for block_id, docs in iter_numbered_blocks(batches, block_bytes):
        texts = (text.as_py().decode(errors="replace") for text in docs["text"])
        words_per_doc = [pa.array(find_words(text), pa.string()) for text in texts]
        dict_encoded = pa.concat_arrays(words_per_doc).dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        word_indices = dict_encoded.indices.to_numpy()
        # Assign the smallest indices to frequent words to improve compression.
        log_counts = np.log2(np.bincount(word_indices)[sort_order]).astype(np.uint32)
        frequency_ranks = np.argsort(sort_order[_argsort_by_frequency(log_counts)])
        words = dict_encoded.dictionary.take(sort_order).cast(pa.binary()).to_pylist()
        row = {
            "block": [block_id],
            "doc_ids": list_array([0, len(docs)], docs["doc_id"]),
            "word_counts": [
                _pack_numbers(np.array([len(doc_words) for doc_words in words_per_doc]))
            ],
            "positions": [_pack_numbers(frequency_ranks[word_indices])],
            "magnitudes": [_pack_numbers(log_counts)],
            "distinct_words": [len(words)],
            "words": [_pack_words(words)],
        }
        yield pa.record_batch(row)


def _partition_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's words into one compressed payload per bucket."""
    for batch in batches:
        for block_id, packed in zip(
            batch["block"].to_pylist(), batch["words"].to_pylist()
        ):
            by_bucket = defaultdict(list)
            for word in _unpack_words(packed):
                by_bucket[crc32(word) % buckets].append(word)
            if by_bucket:
                columns = (
                    [block_id] * len(by_bucket),
                    list(by_bucket),
                    map(_pack_words, by_bucket.values()),
                )
                yield pa.record_batch(
                    [pa.array(c) for c in columns], ["block", "bucket", "parcel"]
                )


def _reassemble_blocks(buckets: int, blocks: pa.Table, payloads: pa.Table) -> pa.Table:
    """Rebuild the token ids of a block's documents. Assumes each payload preserves word order."""
    release_memory()
    (block,) = blocks.to_pylist()
    ids_per_bucket = map(
        _unpack_numbers, payloads.sort_by("bucket")["parcel"].to_pylist()
    )
    ids = np.concatenate([np.empty(0, np.uint32), *ids_per_bucket])
    ends = np.flatnonzero(ids == END_OF_IDS)
    sizes = np.diff(ends, prepend=-1) - 1
    id_lists = list_array(sizes_to_offsets(sizes), np.delete(ids, ends).view(np.int32))
    bucket_order = np.argsort(
        [crc32(w) % buckets for w in _unpack_words(block["words"])], kind="stable"
    )
    list_indices = np.argsort(bucket_order)[
        _argsort_by_frequency(_unpack_numbers(block["magnitudes"]))
    ]
    by_position = id_lists.take(list_indices[_unpack_numbers(block["positions"])])
    doc_offsets = by_position.offsets.to_numpy()[
        sizes_to_offsets(_unpack_numbers(block["word_counts"]))
    ]
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    return pa.table(
        {"doc_id": doc_ids, "token_ids": list_array(doc_offsets, by_position.values)}
    )


def _argsort_by_frequency(log_counts: np.ndarray) -> np.ndarray:
    return np.argsort(~log_counts, kind="stable")


def _pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(END_OF_WORD.join([*words, b""]))


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(END_OF_WORD)[:-1]


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress uint32 values as separate byte planes, since the high bytes are nearly constant."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<u4")
