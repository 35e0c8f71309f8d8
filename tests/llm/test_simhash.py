"""Tests for SimHash, pigeonring edges and clustering against brute force on synthetic texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from careledger.llm.pigeonring import RingLayout, find_spanning_edges
from careledger.llm.queries import simhash_classes
from careledger.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    with_fingerprint,
)
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    prose,
    read_sample_rows,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_classes(docs) -> list[tuple]:
    rows = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    fingerprints = {bits for _, bits in rows}
    components = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 3)
    )
    component_ids: dict = {}
    for doc_id, bits in sorted(row for row in rows if row[0] is not None):
        component_ids.setdefault(components[bits], doc_id)
    return [
        (doc_id, bits, component_ids.get(components[bits])) for doc_id, bits in rows
    ]


def test_probes_cover_all_differences_within_hamming_distance_three():
    ring = RingLayout(3)
    bit_subsets = (bits for size in range(4) for bits in combinations(range(64), size))
    xor_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
    )
    is_covered = np.zeros(len(xor_masks), dtype=bool)
    for probe, key_mask in enumerate(ring.key_masks):
        same_bucket = np.flatnonzero(xor_masks.view(np.int64) & key_mask == 0)
        matches = ring.linked(xor_masks[same_bucket], np.full(len(same_bucket), probe))
        is_covered[same_bucket[matches]] = True
    assert is_covered.all()
    assert {(key_mask % 2**64).bit_count() for key_mask in ring.key_masks} == {28}


def test_pair_pruned_by_one_probe_is_matched_by_another():
    three_bits_in_third_segment = np.array([0b111 << 32], np.uint64)
    assert len(RingLayout(3).linked(three_bits_in_third_segment, np.array([0]))) == 0
    assert len(RingLayout(3).linked(three_bits_in_third_segment, np.array([12]))) == 1


@pytest.mark.parametrize(
    ("distance", "part_size"), [(0, 999), (1, 999), (3, 999), (3, 8), (6, 30)]
)
def test_spanning_edges_match_all_pairs_components_even_with_split_buckets(
    spark, distance, part_size
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    for bit_width, cluster_size in [(10, 250), (64, 150), (64, 100)]:
        cluster = [rng.getrandbits(64)]
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(bit_width), rng.randint(1, distance + 2))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(cluster)
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = make_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, distance, part_size).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, distance)
    )


def test_shingle_hash_matches_spark_xxhash64(spark):
    row = with_fingerprint(make_docs_df(spark, [(1, " Één\ttwo  THREE\n")])).first()
    assert (
        row.fingerprint
        == spark.range(1).select(F.xxhash64(F.lit("Één two three"))).first()[0]
    )


def test_clusters_edge_case_rows_transitive_matches_and_large_duplicate_group(spark):
    rng = random.Random(8)
    words, revisions = prose(rng, 900).split(), []
    for _ in range(60):
        words[rng.randrange(len(words))] = "edited"
        revisions.append(" ".join(words))
    docs = [*EDGE_CASE_DOCS, *enumerate([*revisions, *[prose(rng, 30)] * 400], 100)]
    docs_df = make_docs_df(
        spark, docs, "fingerprint", "component_id", "id", "component"
    )
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in reference_simhash_classes(docs)
    ]
    assert sort_rows(cluster_near_duplicates(docs_df).collect()) == sort_rows(expected)

    fingerprint_by_doc = {doc_id: bits for doc_id, bits, _ in expected}
    assert any(
        not reference_near_duplicate_pairs([bits, fingerprint_by_doc[component_id]], 3)
        for _, bits, component_id in expected[-460:]
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(spark):
    docs = [
        (5, "a b c"),
        (2, "A  B C"),
        (2, "A  B C"),
        (9, "d"),
        (7, None),
        (8, ""),
        (None, "d"),
    ]
    docs_df = make_docs_df(spark, docs, "component_id", "leads").select(
        "leads", "text", "doc_id", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (2, "A  B C"),
        (7, None),
        (9, "d"),
    ]


def test_simhash_classes_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_simhash_classes(docs)
    ]
    assert collect_sorted_rows(simhash_classes(spark, sample_dir)) == sorted(expected)
