"""Tests for distinct-word BPE encoding, using tiktoken as the reference."""

import struct
import sys
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from zonecast.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_encoding_vocabulary()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    return build_tiktoken_encoding(vocabulary, vocabulary.pattern).encode_ordinary


@pytest.fixture(scope="module")
def ids_of_word(vocabulary):
    return build_tiktoken_encoding(vocabulary, "(?s).+").encode_ordinary


def build_tiktoken_encoding(vocabulary, pattern):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(word=st.text("aabeehinrst é=-", min_size=1, max_size=150) | st.text(min_size=1))
def test_encode_word_matches_tiktoken(vocabulary, ids_of_word, word):
    assert vocabulary.encode_word(word.encode()) == ids_of_word(word)


def test_unicode_pretokenization_matches_tiktoken(spark, vocabulary, ids_of):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    texts = [
        "".join(f"{chr(p)}'s " for p in code_points[offset::50]) for offset in range(50)
    ]
    encoded = dict(
        byte_bpe.encode(
            create_documents_df(spark, list(enumerate(texts))), vocabulary
        ).collect()
    )
    assert [n for n, text in enumerate(texts) if encoded[n] != ids_of(text)] == []


def test_edge_case_rows_round_trip_with_small_blocks(
    odd_docs, no_docs, vocabulary, ids_of
):
    encoded_df = byte_bpe.encode(odd_docs, vocabulary, block_bytes=300)
    expected = [
        (i, ids_of(text or ""), (text or "").encode()) for i, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(byte_bpe.decode(encoded_df, vocabulary).collect()) == sort_rows(
        expected
    )
    assert byte_bpe.encode(odd_docs.filter("doc_id = 1"), vocabulary).collect() == [
        (1, [])
    ]
    assert (
        byte_bpe.decode(byte_bpe.encode(no_docs, vocabulary), vocabulary).collect()
        == []
    )


def test_each_distinct_word_is_encoded_once(spark, vocabulary):
    call_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(byte_bpe.Vocabulary):
        def encode_word(self, word):
            call_count.add(1)
            return list(word)

    rows = [(n, " " + generate_text(n, 200)) for n in range(40)]
    byte_bpe.encode(
        create_documents_df(spark, rows), CountingVocabulary({}), block_bytes=3000
    ).collect()
    assert call_count.value == len({word for _, text in rows for word in text.split()})


def test_unknown_and_null_token_ids_decode_to_null(spark, vocabulary, ids_of):
    token_id_lists = [ids_of("fine <|endoftext|>"), [], None, [1, None], [-1], [10**6]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<long>"
    )
    decoded = [
        row.decoded for row in byte_bpe.decode(df, vocabulary).orderBy("n").collect()
    ]
    assert decoded == [b"fine <|endoftext|>", b"", None, None, None, None]


def test_encoded_documents_query_matches_tiktoken(
    spark, sample_dir, sample_rows, ids_of
):
    def build_expected_row(doc_id, text):
        ids = ids_of(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.encoded_documents(spark, sample_dir).collect()
    assert sort_rows(result) == sort_rows(
        build_expected_row(*row) for row in sample_rows
    )
