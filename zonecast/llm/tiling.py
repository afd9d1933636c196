"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

INITIAL_SEARCH_LENGTH = 16
BASE, MODULUS = 1_000_003, 2**61 - 1

Tokens = list[int | None]


def greedy_tiles(
    pattern: Tokens, text: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping tiles ``(pattern start, text start, length)``, longest match first.

    Ties are broken by the earliest position in the pattern, then in the text. ``None`` never
    matches; it represents a gap or a token already marked by a tile.
    """
    pattern, text, tiles = [*pattern, None], [*text, None], []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(_find_maximal_matches(pattern, text, search_length))
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            length = -neg_length
            unmarked = [
                None not in pair
                for pair in zip(pattern[p : p + length], text[t : t + length])
            ]
            if all(unmarked):
                tiles.append((p, t, length))
                pattern[p : p + length] = text[t : t + length] = [None] * length
                continue
            for is_unmarked, offsets in groupby(range(length), unmarked.__getitem__):
                run = list(offsets)
                if is_unmarked and len(run) >= search_length:
                    heapq.heappush(queue, (-len(run), p + run[0], t + run[0]))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[tuple]:
    """Yield ``(-length, pattern start, text start)`` for maximal matches >= ``min_length``."""
    starts_by_hash = defaultdict(list)
    for p, hash_value in _rolling_hashes(pattern, min_length):
        starts_by_hash[hash_value].append(p)
    for t, hash_value in _rolling_hashes(text, min_length) if starts_by_hash else ():
        for p in starts_by_hash.get(hash_value, ()):
            if pattern[p - 1] is None or pattern[p - 1] != text[t - 1]:
                length = 0
                while (
                    pattern[p + length] is not None
                    and pattern[p + length] == text[t + length]
                ):
                    length += 1
                if length >= min_length:
                    yield -length, p, t


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and rolling hash of every window of ``length`` unmarked tokens."""
    hash_value = 0
    run_length = 0
    base_power = pow(BASE, length, MODULUS)
    for i, token in enumerate(tokens):
        hash_value, run_length = (
            (0, 0) if token is None else (hash_value * BASE + token, run_length + 1)
        )
        hash_value = (
            hash_value - tokens[i - length] * base_power
            if run_length > length
            else hash_value
        ) % MODULUS
        if run_length >= length:
            yield i - length + 1, hash_value
