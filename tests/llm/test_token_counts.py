"""Test prefix token counts against the tokenizers library."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import physical_plan
from zonecast.llm import queries, token_counts

FRAGMENTS = [
    *"abeilnrstv'ISİΣßéñ東🙂19.!<|> \n\t ̣́\x1c가",
    *("'re", "'LL", "'ve", "the", "ing", "aaaa", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return tokenizer_dir / queries.COUNTING_TOKENIZER


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return token_counts.PrefixCounter(path.read_text())


@settings(max_examples=1500, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_prefix_counts_match_tokenizer(counter, count, text):
    (table,) = counter.tables([text.encode()]).to_pylist()
    normalized = table["composed"] or text
    assert table["counts"] == [
        count(normalized[:end]) for end in range(len(normalized) + 1)
    ]
    assert table["counts"][-1] == count(text)


def test_combining_mark_does_not_break_preceding_special_token(counter, count):
    text = "a<|endoftext|≯ é"
    assert counter.tables([text.encode()])[0]["counts"][-1].as_py() == count(text)


def test_query_counts_match_tokenizer(spark, sample_dir, sample_rows, count):
    expected = [(i, len(t.encode()), n := count(t), n > 2048) for i, t in sample_rows]
    result_df = queries.document_token_counts(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, path, count):
    counts_df = token_counts.with_prefix_counts(odd_docs, str(path))
    rows = counts_df.select("doc_id", token_counts.token_count(), "`a.b`").collect()
    assert sort_rows(rows) == sort_rows(
        (i, count(text), "mine") for i, text in EDGE_CASE_ROWS
    )
    assert token_counts.with_prefix_counts(no_docs, str(path)).collect() == []


@pytest.mark.parametrize("budget", [0, 1, 7, 1000])
def test_truncates_to_longest_prefix_within_budget(
    spark, tmp_path, path, count, budget
):
    texts = [
        None,
        "",
        "understanding",
        "Café au lait, they're here",
        generate_text(1, 40),
    ]
    counts_df = token_counts.with_prefix_counts(
        create_documents_df(spark, list(enumerate(texts))), str(path)
    )
    counts_df.write.parquet(str(tmp_path / "counted"))
    truncated_df = token_counts.truncate(
        spark.read.parquet(str(tmp_path / "counted")), budget
    )
    assert "Python" not in physical_plan(truncated_df)
    for row in truncated_df.collect():
        text = unicodedata.normalize("NFC", texts[row.doc_id] or "")
        max_len = max(
            end for end in range(len(text) + 1) if count(text[:end]) <= budget
        )
        assert (row.text or "", row.prefix_tokens[-1]) == (
            text[:max_len],
            count(text[:max_len]),
        )


def test_rejects_tokenizer_without_end_of_word_suffix(no_docs, tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        token_counts.with_prefix_counts(
            no_docs, str(tokenizer_dir / "byte_bpe_50k.json")
        )
