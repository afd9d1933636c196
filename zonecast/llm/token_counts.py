"""Exact token counts for every prefix of a text, for BPE tokenizers with an end-of-word suffix.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text. Of the tokens that could end a prefix, exactly one is therefore compatible with the
last token of the preceding prefix, giving ``count[i] = count[i - len(token)] + 1``. The counts are
computed in a single pass. Once stored, truncation and token budget queries are SQL array lookups.
"""

import json
import math
import re
import sys
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    element_at,
    greatest,
    lit,
    reverse,
    size,
    transform,
)
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from zonecast.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from zonecast.llm.frames import apply_text_udf, with_derived_columns

# Duplicate words and shared word prefixes are computed once per block of this size.
BLOCK_BYTES = 8 << 20
PAIR_CACHE_SIZE = 1_000_000


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. No BOS or EOS token is added, and a
    special token within a text counts as one token. The tokenizer applies Unicode NFC normalization
    first, so ``text`` is returned in NFC and prefixes refer to that form. Null or empty text yields
    ``[0]``. Rows are processed independently of each other and of their ids, without a shuffle.
    """
    counter = PrefixCounter(Path(tokenizer_path).read_text(encoding="utf-8"))
    return with_derived_columns(
        docs,
        apply_text_udf(
            counter.tables, "composed string, counts array<int>", call_bytes=BLOCK_BYTES
        ),
        lambda result: {
            "text": coalesce(result.composed, "text"),
            "prefix_tokens": result.counts,
        },
    )


def token_count() -> Column:
    """Return the token count of the full text from ``prefix_tokens``."""
    return element_at("prefix_tokens", -1).cast("long")


def max_prefix_length(max_tokens: int | Column) -> Column:
    """Return the length of the longest prefix within ``max_tokens``, using ``prefix_tokens``.

    A longer prefix can have fewer tokens, so the search runs from the end.
    """
    within_limit = transform(
        "prefix_tokens", lambda count: count <= greatest(lit(max_tokens), lit(0))
    )
    return size("prefix_tokens") - array_position(reverse(within_limit), True)


def truncate(docs: DataFrame, max_tokens: int | Column) -> DataFrame:
    """Truncate the output of :func:`with_prefix_counts` to ``max_tokens`` without re-tokenizing."""
    return with_derived_columns(
        docs,
        max_prefix_length(max_tokens).cast("int"),
        lambda num_chars: {
            "text": F.left("text", num_chars),
            "prefix_tokens": F.slice("prefix_tokens", 1, num_chars + 1),
        },
    )


class _MemoCache(dict):
    """A dict that memoizes a function by computing missing values on first access."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        return self.setdefault(key, self.compute(key))


class PrefixCounter:
    """Pre-tokenizes texts and computes prefix token counts from per-position deltas (steps)."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = _MergeSolver(config["model"])
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self.piece = regex.compile(f"({pattern})")
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.normal_forms = _MemoCache(
            lambda code_point: self.normalizer.normalize_str(chr(code_point))
        )
        self.stand_ins = _MemoCache(self._stand_in)

    def tables(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's prefix token counts and its NFC form (null if unchanged)."""
        nfc_texts = pa.array(map(self._composed, texts), pa.string())
        words = pc.split_pattern(nfc_texts, " ")
        encoded = words.flatten().dictionary_encode()
        sizes = pc.utf8_length(encoded.dictionary).to_numpy() + 1
        deltas = self._steps(" " + " ".join(encoded.dictionary.to_pylist()))
        deltas = list_array(sizes_to_offsets(sizes), deltas.astype(np.int16)).take(
            encoded.indices
        )
        offsets = deltas.offsets.take(words.offsets).to_numpy()
        rows = np.split(deltas.values.to_numpy(), offsets[1:-1])
        counts = list_array(
            offsets, np.concatenate([row.cumsum(dtype=np.int32) for row in rows])
        )
        unchanged = pc.equal(nfc_texts.cast(pa.binary()), pa.array(texts, pa.binary()))
        return struct_array(
            composed=pc.if_else(unchanged, None, nfc_texts), counts=counts
        )

    def _composed(self, text: bytes) -> str:
        parts = self.special.split(text.decode(errors="replace"))
        nfc = normalizers.NFC()
        return "".join(
            p if is_normalized("NFC", p) else nfc.normalize_str(p) for p in parts
        )

    def _steps(self, text: str) -> np.ndarray:
        """Return per-character count deltas, treating incomplete special tokens as plain text."""
        deltas = self._plain_steps(
            self.special.sub(lambda match: match[0][:-1] + " ", text)
        )
        for match in self.special.finditer(text):
            deltas[match.end() - 1] = 1 - deltas[match.start() : match.end()].sum()
        return deltas

    def _plain_steps(self, text: str) -> np.ndarray:
        normalized = text.translate(self.normal_forms)
        data = np.frombuffer(normalized.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        gaps_and_pieces = self.piece.split(normalized.translate(self.stand_ins))
        boundaries = byte_offsets[
            sizes_to_offsets(np.fromiter(map(len, gaps_and_pieces), int))
        ]
        starts = boundaries[1:-1:2]
        sizes = np.diff(boundaries)[1::2]
        pieces = binary_array(boundaries, data)[1::2].dictionary_encode()
        deltas = np.zeros(len(data), int)
        piece_deltas = self.merges.steps(pieces.dictionary)
        deltas[concat_ranges(starts, sizes)] = piece_deltas.take(pieces.indices).values
        # When truncated, a contraction such as 're splits into two single-token pieces.
        letter_idx = starts[(sizes == 3) & (data[starts] == ord("'"))] + 1
        letter_idx = letter_idx[
            (ord("a") <= data[letter_idx]) & (data[letter_idx] <= ord("z"))
        ]
        deltas[letter_idx + 1] += deltas[letter_idx] - 1
        deltas[letter_idx] = 1
        if len(normalized) > len(text):
            byte_offsets = byte_offsets[
                sizes_to_offsets([len(self.normal_forms[ord(c)]) for c in text])
            ]
        return np.diff(sizes_to_offsets(deltas)[byte_offsets])

    def _stand_in(self, code_point: int) -> str:
        """Map a code point to an ASCII character that the pre-tokenizer splits the same way.

        This keeps splitting consistent with the Unicode version used by ``tokenizers``.
        """

        def get_spans(character: str) -> list:
            return [
                span for _, span in self.splitter.pre_tokenize_str(f"x{character}!")
            ]

        if code_point < 128:
            return chr(code_point)
        return next(
            char for char in "x0! " if get_spans(char) == get_spans(chr(code_point))
        )


class _MergeSolver:
    """Computes BPE prefix counts by dynamic programming. Tokens use one character per byte."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(
                "prefix counts need a byte-level BPE tokenizer with word ends"
            )
        # The tokenizer file maps unprintable bytes to consecutive code points starting at 256.
        unprintable = sorted(
            {*range(256)} - {*map(ord, pre_tokenizers.ByteLevel.alphabet())}
        )
        byte_decoder = dict(enumerate(unprintable, start=256))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (a.translate(byte_decoder), b.translate(byte_decoder)) for a, b in pairs
        ]
        self.word_end = model["end_of_word_suffix"]
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.origin = {a + b: (rank, a, b) for (a, b), rank in self.rank.items()}
        token_texts = {token.removesuffix(self.word_end) for token in self.origin}
        self.beginnings = {
            text[:n] for text in token_texts for n in range(2, len(text) + 1)
        }
        self.endings = _MemoCache(self._endings)
        self.fits_after = _MemoCache(
            lambda token: _MemoCache(partial(self._fits, token))
        )

    def steps(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token count delta at each byte of each piece, assuming the word ends there."""
        if sum(map(len, self.fits_after.values())) > PAIR_CACHE_SIZE:
            self.fits_after.clear()
            self.endings.clear()
        order = pc.sort_indices(pieces)
        endings = self.endings
        data, offsets = flatten_binary(pieces.take(order))
        symbols = data.tobytes().decode("latin-1")
        prefix_lengths = _common_prefix_lengths(data, offsets)
        # One row per prefix: (last mid-word token, mid-word count, end-of-word count, tail).
        table = [("", 0, 0, "")]
        deltas = []
        all_deltas = []
        for (start, end), prefix_length in zip(
            pairwise(offsets.tolist()), prefix_lengths.tolist()
        ):
            del table[prefix_length + 1 :], deltas[prefix_length:]
            _, _, count, tail = table[-1]
            for symbol in symbols[start + prefix_length : end]:
                tail, inner_tokens, final_tokens = endings[tail + symbol]
                for _, lookback, can_follow in final_tokens:
                    if can_follow[table[lookback][0]]:
                        break
                deltas.append(table[lookback][1] + 1 - count)
                count += deltas[-1]
                for token, lookback, can_follow in inner_tokens:
                    if can_follow[table[lookback][0]]:
                        break
                table.append((token, table[lookback][1] + 1, count, tail))
            all_deltas += deltas
        return list_array(offsets, pa.array(all_deltas, pa.int16())).take(
            pc.sort_indices(order)
        )

    def _endings(self, tail: str) -> tuple[str, list, list]:
        """Return the longest suffix of ``tail`` that is a token prefix, and the tokens ending it.

        Tokens are returned in two lists, without and with the end-of-word suffix. Each entry holds
        the token, its length as a negative index, and its pair compatibility cache.
        """
        while len(tail) > 1 and tail not in self.beginnings:
            tail = tail[1:]
        inner_tokens, final_tokens = (
            [
                (token, lookback, self.fits_after[token])
                for lookback in range(-len(tail), 0)
                if (token := sys.intern(tail[lookback:] + suffix)) in self.origin
                or lookback == -1
            ]
            for suffix in ("", self.word_end)
        )
        return tail, inner_tokens, final_tokens

    def _fits(self, right: str, left: str) -> bool:
        """Return whether ``right`` can follow ``left`` in a valid BPE encoding.

        Undoes both tokens' merges and checks that no merge across the boundary takes priority.
        """
        rank_limit = math.inf
        while self.rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self.origin.get(left, (-1, "", ""))
            right_rank, right_start, _ = self.origin.get(right, (-1, "", ""))
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            else:
                right, rank_limit = right_start, right_rank + 1
        return False


def _common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte length of each piece's longest common prefix with the previous piece."""
    sizes = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    prev_sizes = np.repeat(np.append(0, sizes)[:-1], sizes)
    is_match = (positions < prev_sizes) & (
        data == data[np.arange(len(data)) - prev_sizes]
    )
    return np.minimum.reduceat(
        np.where(is_match, np.repeat(sizes, sizes), positions), offsets[:-1]
    )
