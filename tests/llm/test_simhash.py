"""Tests for SimHash groups, Golay keys and connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.made_up_corpus import EDGE_CASE_ROWS, sort_rows
from tests.support import physical_plan
from zonecast.llm import golay, queries, simhash
from zonecast.llm.components import connected_components


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, find_pairs_within_distance(values, 2))
    for doc_id, value in fingerprints:
        group_ids = [
            i
            for i, other in fingerprints
            if other in components[value] and i is not None
        ]
        yield doc_id, value, min(group_ids, default=None)


def test_golay_decoding_corrects_up_to_three_bit_errors():
    for index in (0, 1, 1234, 4095):
        codeword = np.uint64(index << golay.CHECK_BITS) | golay._CHECKS[index]
        assert set(golay.decode(codeword ^ golay.bit_flip_masks(range(23), 3))) == {
            index
        }


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    masks = golay.bit_flip_masks(range(64), distance)
    for value in rng.integers(2**64, size=4, dtype=np.uint64):
        variants = value ^ np.append(masks[:1], rng.permutation(masks)[:2081])
        keys, counts = golay.fuzzy_keys(variants, distance)
        original_keys, *variant_key_sets = map(
            set, np.split(keys, np.cumsum(counts)[:-1])
        )
        assert all(original_keys & variant_keys for variant_keys in variant_key_sets)


@pytest.mark.parametrize(("distance", "crowded"), [(2, 1000), (2, 3), (2, 1), (3, 3)])
def test_link_fingerprints_matches_all_pairs_components(spark, distance, crowded):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(3)] * 50
    bits = [1 << bit for bit in range(0, 64, 4)]
    values = {centre ^ sum(rng.sample(bits, rng.randint(1, 5))) for centre in centres}
    values = [value - 2**63 for value in values]
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = (
        simhash.link_fingerprints(fingerprints, distance, crowded).distinct().collect()
    )
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 300)),
        (-1, -2),
    ]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert reference_components(nodes, labels.items()) == reference_components(
        nodes, edges
    )
    assert len(set(labels.values())) == 3


def test_near_copies_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (i, f"{value:016x}", keep_id) for i, value, keep_id in brute_force(sample_rows)
    ]
    assert sort_rows(queries.near_copies(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    groups = simhash.find_near_duplicate_groups(odd_docs).collect()
    expected = sort_rows(brute_force(EDGE_CASE_ROWS))
    assert (
        sort_rows((i, value % 2**64, keep_id) for i, value, keep_id in groups)
        == expected
    )
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []


def test_keeps_exactly_one_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    expected = {
        (i, value) for i, value, keep_id in brute_force(EDGE_CASE_ROWS) if i == keep_id
    }
    assert deduped_df.columns == odd_docs.columns
    actual = [
        (row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_shuffles_texts_once_after_map_side_deduplication(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    plan = physical_plan(simhash.drop_near_duplicates(docs))
    plan_above_scan = plan[: plan.index("documents.parquet")]
    assert (
        plan_above_scan.count("Exchange") == 1
        and "row_number(), 1, Partial" in plan_above_scan
    )
