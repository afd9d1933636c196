"""Test suffix sorting and substring deduplication against plain Python implementations."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from zonecast.llm import queries
from zonecast.llm.substring_dedup import remove_repeated_passages
from zonecast.llm.suffix_sort import SuffixSorter


def brute_force(rows, length=50):
    docs = [
        (i, float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank = {}
    for _, rank, text in sorted(docs, key=lambda row: row[1]):
        for offset in range(len(text) - length + 1):
            min_rank.setdefault(text[offset : offset + length], rank)
    for doc_id, rank, text in docs:
        mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if min_rank[text[offset : offset + length]] < rank:
                mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


def collect_results(df):
    return sort_rows(
        (i, list(map(tuple, spans)), bytes(text)) for i, spans, text in df.collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 20, b"\0" * 37])).map(
        b"".join
    )
)
def test_concatenated_buckets_form_suffix_array(text):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), 20
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowded"),
    [(50, 3000, 10**6), (50, 9000, 40), (8, 5000, 30)],
)
def test_removes_overlapping_and_frequent_passages(spark, length, block_bytes, crowded):
    rng = random.Random(length)
    source = generate_text("source", 300)
    hot_text = generate_text("hot", 9)

    def make_fragment():
        offset = rng.randrange(len(source))
        shared = source[
            offset : offset + rng.choice([length - 1, length, length + 1, 200])
        ]
        return rng.choice(
            [
                shared,
                hot_text,
                generate_text(rng.random(), 5),
                "ab" * rng.randint(1, 400),
            ]
        )

    ids = rng.sample(range(500), 90)
    rows = [
        (i, "".join(make_fragment() for _ in range(rng.randint(0, 6)))) for i in ids
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), length, block_bytes, crowded
    )
    assert collect_results(deduped_df) == sort_rows(brute_force(rows, length))


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text("across", 20).encode("ascii", "ignore").decode()[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text), (4, text), (5, text)]
    deduped_df = remove_repeated_passages(create_documents_df(spark, rows, 1))
    assert [spans for _, spans, _ in collect_results(deduped_df)] == [
        [],
        [],
        [],
        [(0, 80)],
        [(0, 80)],
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_results(remove_repeated_passages(odd_docs)) == sort_rows(
        brute_force(EDGE_CASE_ROWS)
    )
    assert collect_results(remove_repeated_passages(odd_docs.filter("doc_id = 1"))) == [
        (1, [], b"")
    ]
    assert remove_repeated_passages(no_docs).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    sizes = [len(text.encode()) for _, text in sample_rows]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for size, (doc_id, spans, deduped_bytes) in zip(sizes, brute_force(sample_rows))
    ]
    assert sort_rows(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == sort_rows(expected)
