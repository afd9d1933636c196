"""Vectorized character classification, tokenization and word hashing for batches of texts."""

import sys
import unicodedata

import numpy as np

from zonecast.llm.arrays import ODD_MULTIPLIER, sizes_to_offsets, row_indices, mix64

CHARACTER_KINDS = 8
BLANK, LINE_END, STOP, SYMBOL, DIGIT, MARK, CAPITAL, LETTER = range(CHARACTER_KINDS)

_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))
_KIND_BY_CATEGORY = {"L": LETTER, "M": MARK, "N": DIGIT}
_character_tables = [np.zeros(0, np.uint8), np.zeros(0, np.uint32)]


def classify_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's kind and lowercase code point (zero for non-word characters)."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    max_code_point = int(code_points.max(initial=0))
    if max_code_point >= len(_character_tables[0]):
        characters = list(map(chr, range(min(2 * max_code_point, sys.maxunicode) + 1)))
        kinds = np.array(list(map(_classify_character, characters)), np.uint8)
        lowercase_codes = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        _character_tables[:] = kinds, lowercase_codes * (kinds >= DIGIT)
    return _character_tables[0].take(code_points), _character_tables[1].take(
        code_points
    )


class Words:
    """A batch of texts tokenized into case-insensitive runs of letters, marks and digits."""

    def __init__(self, texts: list[bytes]):
        padded = [text.decode(errors="replace") + " " for text in texts]
        self.kinds, lowercase_codes = classify_characters("".join(padded))
        self.character_offsets = sizes_to_offsets([len(text) for text in padded])
        boundaries = np.flatnonzero(np.diff(lowercase_codes > 0, prepend=False))
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self._starts, self.character_offsets)
        self.rows = row_indices(self.offsets)
        self._sums = np.zeros(len(lowercase_codes) + 1, np.uint64)
        np.cumsum(
            _powers(ODD_MULTIPLIER, len(lowercase_codes)) * lowercase_codes,
            out=self._sums[1:],
        )
        self._to_origin = _powers(_INVERSE_MULTIPLIER, len(lowercase_codes))[
            self._starts
        ]

    def hashes(self, prefix_length: int = sys.maxsize) -> np.ndarray:
        """Return a 64-bit hash of each word, using at most its first ``prefix_length`` characters."""
        ends = self._starts + np.minimum(self.lengths, prefix_length)
        return mix64((self._sums[ends] - self._sums[self._starts]) * self._to_origin)

    def sequences(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and Karp-Rabin hash of every word n-gram within each text."""
        hashes = self.hashes()
        ngram_count = max(len(self.rows) - ngram_size + 1, 0)
        ngram_hashes = hashes[:ngram_count]
        for offset in range(1, ngram_size):
            ngram_hashes = (
                ngram_hashes * ODD_MULTIPLIER + hashes[offset : offset + ngram_count]
            )
        start_indices = np.flatnonzero(
            self.rows[:ngram_count] == self.rows[ngram_size - 1 :]
        )
        return start_indices, ngram_hashes[start_indices]


def _classify_character(character: str) -> int:
    if character.isspace():
        return LINE_END if character == "\n" else BLANK
    if character in ".,":
        return STOP
    category = unicodedata.category(character)
    return CAPITAL if category == "Lu" else _KIND_BY_CATEGORY.get(category[0], SYMBOL)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.broadcast_to(base, count).cumprod()
