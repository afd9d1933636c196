"""Tests for greedy string tiling and the decontamination joins against a brute-force reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_lines,
    generate_text,
)
from zonecast.llm import queries
from zonecast.llm.decontamination import drop_contaminated, flag_contaminated
from zonecast.llm.tiling import greedy_tiles

PHRASES = st.sampled_from([[1], [2], [-3], [1, 2] * 9])
TOKENS = st.lists(PHRASES, max_size=12).map(lambda phrases: sum(phrases, []))


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def get_match_length(p, t):
        pairs = enumerate(zip(pattern[p:], text[t:]))
        return next(n for n, (a, b) in pairs if a is None or a != b)

    while True:
        starts = ((p, t) for p in range(len(pattern)) for t in range(len(text)))
        p, t = max(starts, key=lambda start: get_match_length(*start))
        if (length := get_match_length(p, t)) < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length] = text[t : t + length] = [None] * length


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("min_coverage", [0.5, 0.75])
def test_finds_all_matches_with_high_frequency_seeds(spark, min_coverage):
    rng = random.Random(3)
    items = [rng.choices("aaabcd", k=rng.randint(6, 14)) for _ in range(8)]
    texts = [rng.choices("aaabcde", k=rng.randint(0, 30)) for _ in range(120)]
    expected = []
    for doc_id, text in enumerate(texts):
        tilings = [reference_tiles(item, text, 3) for item in items]
        coverages = [
            sum(t[2] for t in tiles) / len(item) for tiles, item in zip(tilings, items)
        ]
        if max(coverages) >= min_coverage:
            expected.append(
                (
                    doc_id,
                    best_item_id := coverages.index(max(coverages)),
                    max(coverages),
                    tilings[best_item_id],
                )
            )
    docs = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    actual = (
        flag_contaminated(docs, benchmark, 3, min_coverage)
        .filter("contaminated")
        .collect()
    )
    actual = [
        (r.doc_id, r.item_id, r.coverage, list(map(tuple, r.tiles))) for r in actual
    ]
    assert 5 < len(expected) < 115
    assert sort_rows(actual) == sort_rows(expected)


def test_flags_reordered_item_but_not_repeated_fragment(spark):
    parts = [generate_text(seed, 6) for seed in "abcde"]
    reordered = f" {generate_text('between', 30)}. ".join(reversed(parts)).title()
    docs = create_documents_df(
        spark,
        [(1, reordered), (2, ", ".join([parts[0]] * 20)), (3, generate_text(3, 500))],
    )
    flagged_df = flag_contaminated(
        docs, create_benchmark_df(spark, [(9, " ".join(parts))])
    )
    rows = flagged_df.select("doc_id", "contaminated", "item_id", "coverage").collect()
    assert sort_rows(rows) == [
        (1, True, 9, 1.0),
        (2, False, None, None),
        (3, False, None, None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_lines("c", "b")),
        (5, generate_lines(2999)),
    ] * 2
    benchmark = create_benchmark_df(spark, items)
    leaks = generate_text("b", 9), generate_text(2999, 9)
    expected = [
        (i, t)
        for i, t in EDGE_CASE_ROWS
        if not any(leak in (t or "").lower() for leak in leaks)
    ]
    decontaminated_df = drop_contaminated(odd_docs, benchmark)
    assert decontaminated_df.columns == odd_docs.columns
    assert sort_rows(decontaminated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    unflagged_df = flag_contaminated(odd_docs, benchmark.limit(0)).filter(
        "NOT contaminated"
    )
    assert unflagged_df.count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(no_docs, benchmark).collect() == []


def test_query_flags_all_verbatim_leaks_with_few_extra_matches(
    spark, sample_dir, sample_rows
):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    items = [" ".join(item.split()) for item in items]
    texts = [(doc_id, " ".join(text.split())) for doc_id, text in sample_rows]
    verbatim_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(sample_rows)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )
