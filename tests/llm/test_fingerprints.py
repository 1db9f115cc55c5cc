"""Test document sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from featurerec.llm import fingerprints
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, final_plan, rows, table


def shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_pair_metric(spark, left_text, right_text, metric, scale=fingerprints.SCALE):
    sketches = (
        fingerprints.sketch(F.col(name), scale=scale).alias(name) for name in "ab"
    )
    pair_df = table(spark, [(left_text, right_text)], "a string, b string").select(
        *sketches
    )
    return rows(pair_df.select(metric(F.col("a"), F.col("b"))))[0][0]


def test_sketch_keeps_all_hashes_below_threshold(spark):
    records = edge_case_documents()
    unscaled = rows(
        fingerprints.sketch_documents(create_documents_df(spark, records), scale=1)
    )
    assert_same_rows(
        [(n, len(hashes)) for n, hashes in unscaled],
        [(n, len(shingles(text))) for n, text in records],
    )
    scaled_df = fingerprints.sketch_documents(create_documents_df(spark, records))
    assert_same_rows(
        scaled_df,
        [(n, [value for value in hashes if value < 2**60]) for n, hashes in unscaled],
    )
    assert "Python" not in final_plan(scaled_df)
    assert rows(fingerprints.sketch_documents(create_documents_df(spark, []))) == []


def test_detects_short_text_contained_in_long_text(spark):
    generator = TextGenerator(7)
    shared = generator.prose(1500)
    unique = generator.prose(500)
    short = f"{shared} {unique}"
    long = f"{generator.prose(30_000)}\n{shared.upper()} {generator.prose(30_000)}"
    exact = len(shingles(short) & shingles(long)) / len(shingles(short))
    assert compute_pair_metric(
        spark, short, long, fingerprints.containment, scale=1
    ) == pytest.approx(exact)
    assert compute_pair_metric(
        spark, long, short, fingerprints.likeness
    ) == pytest.approx(exact, abs=0.08)
    assert compute_pair_metric(spark, long, short, fingerprints.containment) < 0.05


def test_empty_sketches_match_only_each_other(spark):
    assert compute_pair_metric(spark, None, " ", fingerprints.likeness) == 1.0
    assert (
        compute_pair_metric(
            spark, "", TextGenerator(8).prose(300), fingerprints.likeness
        )
        == 0.0
    )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = TextGenerator(9).words(900)
    merged = compute_pair_metric(
        spark, " ".join(words[:404]), " ".join(words[400:]), fingerprints.merge
    )
    assert (
        merged
        == compute_pair_metric(spark, " ".join(words), None, fingerprints.merge)
        != []
    )
    serialized = compute_pair_metric(
        spark, " ".join(words), None, lambda sketch, _: fingerprints.sketch_text(sketch)
    )
    assert serialized == "".join(f"{value:016x}" for value in merged)


def test_containment_in_a_corpus(spark):
    generator = TextGenerator(10)
    corpus = [(n, generator.prose(100)) for n in range(5)]
    queries = [
        (1, f"{corpus[0][1]} {corpus[3][1]}"),
        (2, generator.prose(100)),
        (3, None),
    ]
    corpus_shingles = set().union(*(shingles(text) for _, text in corpus))
    sketches = (
        fingerprints.sketch_documents(create_documents_df(spark, records), scale=1)
        for records in (queries, corpus)
    )
    assert_same_rows(
        fingerprints.containment_in_corpus(*sketches),
        [
            (
                n,
                len(shingles(text)),
                len(shingles(text) & corpus_shingles) / max(len(shingles(text)), 1),
            )
            for n, text in queries
        ],
    )
