"""Tests for winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

import corpus_pipeline
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_lines,
    generate_text,
)
from tests.support import physical_plan
from zonecast.llm import line_dedup, queries
from zonecast.llm.line_dedup import remove_repeated_runs


def brute_force(rows, min_run=3, min_words=50):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            n for n, line in enumerate(lines) if line.strip(line_dedup.WHITESPACE_CHARS)
        ]
        for length in range(1, min_run + 1):
            for start in range(len(nonblank_indices) - length + 1):
                run_indices = nonblank_indices[start : start + length]
                run = tuple(
                    lines[n].strip(line_dedup.WHITESPACE_CHARS) for n in run_indices
                )
                if run in seen and (
                    length == min_run or len(" ".join(run).split()) >= min_words
                ):
                    removed_indices.update(range(run_indices[0], run_indices[-1] + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id, text] = None if text is None else deduped_text
    return sort_rows((doc_id, results[doc_id, text]) for doc_id, text in rows)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_brute_force_with_high_frequency_lines(spark, min_run):
    rng = random.Random(min_run)
    choices = ["hot", "hot", " hot\r", "", *"abcdef"]
    rows = [
        (i, "\n".join(rng.choices(choices, k=rng.randint(0, 25)))) for i in range(150)
    ]
    result = remove_repeated_runs(create_documents_df(spark, rows), min_run)
    assert sort_rows(result.select("doc_id", "text").collect()) == brute_force(
        rows, min_run
    )


def test_extends_match_to_full_run_and_reports_source(spark):
    rows = [
        (1, generate_lines("top", *range(9))),
        (2, generate_lines("p", "q", *range(9), "r", 3, 4)),
    ]
    first, second = sorted(
        remove_repeated_runs(create_documents_df(spark, rows)).collect()
    )
    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert second.text == generate_lines("p", "q", "r", 3, 4)
    assert sort_rows(second.removed_runs) == [(2, 10, 1, 1)]


def test_removes_and_reports_duplicate_paragraph(spark):
    paragraph = generate_text("paragraph", 60)
    rows = [
        (
            i,
            "\n".join(
                [generate_lines(f"top {i}"), paragraph, generate_lines(f"end {i}")]
            ),
        )
        for i in (1, 2)
    ]
    first, second = sorted(
        remove_repeated_runs(create_documents_df(spark, rows)).collect()
    )
    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert second.text == generate_lines("top 2", "end 2")
    assert sort_rows(second.removed_runs) == [(1, 1, 1, 1)]


def test_pipeline_stage_deduplicates_short_runs_of_at_least_fifty_words(
    spark, sample_dir
):
    word_counts = [(49,), (24, 25), (50,), (25, 25), (60, 1), (1, 60)]
    texts = [
        "\n\n".join(
            generate_text((counts, n), num_words) for n, num_words in enumerate(counts)
        )
        for counts in word_counts
    ]
    rows = list(enumerate(texts * 2))
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, create_documents_df(spark, rows), sample_dir
    )
    assert (
        sort_rows(deduped_df.select("doc_id", "text").collect())
        == rows[: len(word_counts) + 2]
    )


def test_nested_paragraph_match_does_not_split_run_or_change_source(spark):
    top, middle, end = (generate_text(seed, 60) for seed in ("top", "middle", "end"))
    run = "\n".join([top, middle, generate_lines("a", "b", "c")])
    rows = [
        (1, top),
        (2, run),
        (3, end),
        (4, "\n".join([run, end, generate_lines("own")])),
    ]
    last = max(remove_repeated_runs(create_documents_df(spark, rows), 5).collect())
    assert last.text == generate_lines("own")
    assert sort_rows(last.removed_runs) == [(0, 5, 2, 0)]


@pytest.mark.parametrize("min_run", [3, 5])
def test_matches_brute_force_with_mixed_line_lengths(spark, min_run):
    rng = random.Random(min_run)
    choices = [
        generate_text(num_words, num_words)
        for num_words in (0, 1, 2, 9, 24, 25, 26, 49, 50, 60)
    ]
    choices += [
        generate_text("wide", 49).replace(" ", " \t "),
        generate_text("fixed", 50).replace(" ", "\xa0"),
    ]
    rows = [
        (i, "\n".join(rng.choices(choices, k=rng.randint(0, 12)))) for i in range(150)
    ]
    result = remove_repeated_runs(create_documents_df(spark, rows), min_run).collect()
    assert sort_rows(row[:2] for row in result) == brute_force(rows, min_run)
    for _, _, runs in result:
        assert all(
            prev.last_line + 1 < curr.first_line for prev, curr in zip(runs, runs[1:])
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = remove_repeated_runs(odd_docs)
    assert result.columns == odd_docs.columns
    assert sort_rows(result.select("doc_id", "text").collect()) == brute_force(
        EDGE_CASE_ROWS
    )
    assert remove_repeated_runs(no_docs).collect() == []


def test_handles_document_with_many_lines(spark):
    rows = [(1, "\n".join(str(n % 70_000) for n in range(150_000)))]
    result = remove_repeated_runs(create_documents_df(spark, rows))
    assert sort_rows(result.select("doc_id", "text").collect()) == brute_force(rows)


def test_query_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_rows, monkeypatch
):
    captured_dfs = []
    materialize = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    result = queries.documents_without_repeated_lines(spark, sample_dir)
    assert sort_rows(result.select("doc_id", "text").collect()) == brute_force(
        sample_rows
    )
    for plan in map(physical_plan, [*captured_dfs, result]):
        assert not any(
            operator in plan for operator in ("Python", "Arrow", "Pandas", "Cartesian")
        )
