"""Tests for the cuckoo filter, the digest index and the exact deduplication query."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import assert_matches_sql, physical_plan
from zonecast.llm import exact_dedup, frames, queries, queries_sql
from zonecast.llm.cuckoo import EMPTY_SLOT, CuckooShard
from zonecast.llm.exact_dedup import DigestIndex, find_exact_duplicates
from zonecast.session import session_settings

DIGESTS = [sha256(str(number).encode()).digest() for number in range(30_000)]


def brute_force(rows):
    hashed_rows = [
        (i, sha256((text or "").encode().lower()).digest()) for i, text in rows
    ]
    for doc_id, digest in hashed_rows:
        group_ids = [
            other_id for other_id, other_digest in hashed_rows if other_digest == digest
        ]
        keep_id = max((i for i in group_ids if i is not None), default=None)
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


def measure_shuffle_ratio(spark, rows):
    """Check the deduplication result and return uncompressed shuffle bytes per input text byte."""

    def sum_shuffle_bytes(node):
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = find_exact_duplicates(
            spark.createDataFrame(rows, "doc_id long, text string")
        )
        assert sort_rows(result.collect()) == sort_rows(brute_force(rows))
    plan = result._jdf.queryExecution().executedPlan()
    return sum_shuffle_bytes(plan) / sum(len(text.encode()) for _, text in rows)


def test_cuckoo_filter_resizes_without_false_negatives():
    shard = CuckooShard()
    initial_capacity = len(shard.slots)
    assert len(shard.insert(DIGESTS[:10_000])) < 10
    assert initial_capacity < 10_000 < len(shard.slots) < 40_000
    assert all(digest in shard for digest in DIGESTS[:10_000])
    assert sum(digest in shard for digest in DIGESTS[10_000:]) < 20
    assert shard.insert(DIGESTS[:50]) == set(DIGESTS[:50])
    assert shard.delete(DIGESTS[5000:]) == set(DIGESTS[5000:10_000])
    assert all(digest in shard for digest in DIGESTS[:5000])
    assert len(shard.slots) - shard.slots.count(EMPTY_SLOT) == len(shard.keys) == 5000


def test_digests_with_colliding_fingerprints_are_deleted_independently():
    first, second, absent = (
        DIGESTS[0][:-1] + bytes([last_byte]) for last_byte in range(3)
    )
    shard = CuckooShard()
    assert shard.insert([first, second]) == {second}
    assert shard.delete([first, absent]) == {first}
    assert second in shard
    assert shard.delete([second]) == {second}
    assert second not in shard


def test_exact_copies_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result, queries_sql.EXACT_COPIES, sample_dir)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert sort_rows(find_exact_duplicates(odd_docs).collect()) == sort_rows(
        brute_force(EDGE_CASE_ROWS)
    )
    assert find_exact_duplicates(no_docs).collect() == []


def test_handles_skewed_duplicate_groups(spark):
    rows = [(i, "Hot TEXT" if i % 3 == 0 else f"text {i % 500}") for i in range(900)]
    _, result = DigestIndex.empty(spark, 2).insert(create_documents_df(spark, rows))
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows))


def test_texts_are_not_reshuffled_after_comparison(spark):
    rows = [(i, generate_text(i % 100, 1000)) for i in range(200)]
    assert measure_shuffle_ratio(spark, rows) < 1.1


def test_unique_texts_are_not_shuffled(spark):
    rows = [(i, generate_text(i % 190, 1000)) for i in range(200)]
    assert measure_shuffle_ratio(spark, rows) < 0.2


def test_bloom_filter_false_positives_are_not_marked_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(frames, "BLOOM_BITS_PER_KEY", 1)
    rows = [(i if i % 7 else None, f"text {i % 400}") for i in range(500)]
    index, result = DigestIndex.empty(spark, 2).insert(create_documents_df(spark, rows))
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows))
    assert index.contents.select(count("*"), F.sum("group_size")).first() == (400, 500)


def test_compares_all_texts_when_bloom_filter_limit_is_exceeded(spark):
    rows = [(i, generate_text(i % 150, 1000)) for i in range(200)]
    with session_settings(spark, {frames.BLOOM_LIMIT_SETTING: 64}):
        assert 0.9 < measure_shuffle_ratio(spark, rows) < 1.1


def test_group_sizes_use_single_aggregation(odd_docs):
    assert physical_plan(find_exact_duplicates(odd_docs)).count("partial_sum(") == 1


def test_index_handles_edge_case_rows_inserted_twice(spark, odd_docs, no_docs):
    index, _ = DigestIndex.empty(spark, 3).insert(odd_docs)
    index, _ = index.insert(no_docs)
    _, result = index.insert(odd_docs)
    assert sort_rows(result.collect() * 2) == sort_rows(brute_force(EDGE_CASE_ROWS * 2))


def test_saved_index_preserves_inserts_and_deletes(spark, tmp_path):
    first_batch = create_documents_df(
        spark, [(1, "alpha"), (2, "beta"), (3, "BETA"), (9, "gamma")]
    )
    index, _ = DigestIndex.empty(spark, 3).insert(first_batch)
    index.delete(create_documents_df(spark, [(0, "Alpha"), (0, "never seen")])).save(
        str(tmp_path / "index")
    )
    second_batch = create_documents_df(
        spark, [(4, "alpha"), (5, "Beta"), (6, "gamma"), (7, "delta")]
    )
    index, result = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        second_batch
    )
    expected = [(4, 4, 1, True), (5, 5, 3, True), (6, 9, 2, False), (7, 7, 1, True)]
    assert sort_rows(result.drop("digest").collect()) == expected
    assert index.shards.select(F.sum(size("keys"))).first()[0] == 4


def test_digest_collision_fails_job(spark, monkeypatch):
    def with_constant_digest(docs, original=exact_dedup._digested):
        return original(docs).withColumn("digest", lit(DIGESTS[0]))

    monkeypatch.setattr(exact_dedup, "_digested", with_constant_digest)
    with pytest.raises(Exception, match="different texts"):
        find_exact_duplicates(
            create_documents_df(spark, [(1, "one"), (2, "two")])
        ).collect()
    index, _ = DigestIndex.empty(spark, 2).insert(
        create_documents_df(spark, [(1, "one")])
    )
    with pytest.raises(Exception, match="different texts"):
        index.insert(create_documents_df(spark, [(2, "two")]))[1].collect()
