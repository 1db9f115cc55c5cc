"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from featurerec.llm.queries import simhash_classes
from featurerec.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_edges,
    near_duplicate_classes,
)
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows, create_session, sql_rows, table


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def expected_classes(records):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in records]
    roots = cluster_by_hamming_distance([fp for _, fp in doc_fingerprints])
    min_doc_ids = {
        roots[fp]: n
        for n, fp in sorted(
            (row for row in doc_fingerprints if row[0] is not None), reverse=True
        )
    }
    return [(doc_id, fp, min_doc_ids.get(roots[fp])) for doc_id, fp in doc_fingerprints]


def generate_near_duplicates():
    generator = TextGenerator(12)
    records = []
    originals = [generator.words(600) for _ in range(3)]
    for doc_id in range(90):
        words = originals[doc_id % 3]
        words[generator.random.randrange(600)] = "changed"
        records.append((doc_id, " ".join(words)))
    return (
        records + [(100 + i, records[0][1]) for i in range(50)] + edge_case_documents()
    )


def test_clusters_transitive_near_duplicates_and_edge_cases(spark):
    records = generate_near_duplicates()
    actual = rows(near_duplicate_classes(create_documents_df(spark, records)))
    assert_same_rows(
        [(n, fp % 2**64, component) for n, fp, component in actual],
        expected_classes(records),
    )
    assert rows(near_duplicate_classes(create_documents_df(spark, []))) == []


def test_deduplication_keeps_one_row_per_cluster(spark):
    records = generate_near_duplicates()
    documents_df = create_documents_df(spark, records)
    deduplicated_df = drop_near_duplicates(documents_df)
    expected = {
        row
        for row, (n, _, min_id) in zip(records, expected_classes(records), strict=True)
        if n == min_id
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(expected))


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_tiling_skewed_buckets_preserves_connected_components(spark, distance):
    session = create_session(spark, "cohorts")
    rng = random.Random(distance)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")

    def flip_bits(centre, width):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(width), rng.randint(1, distance + 2))
        )

    centres = [rng.getrandbits(64) for _ in range(80)]
    fingerprints = (
        {flip_bits(centre, 64) for centre in centres * 4}
        | {flip_bits(centres[0], 32) for _ in range(300)}
        | set(centres)
    )
    signed_df = table(
        session,
        [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(near_duplicate_edges(signed_df, distance))
    ]
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_simhash_classes_match_reference_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = expected_classes(
        sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    )
    assert_same_rows(
        simhash_classes(spark, data_dir),
        [(n, f"{fp:016x}", min_id) for n, fp, min_id in expected],
    )
