"""Test export audits, feature list curation and starter selection against hand-computed results."""

import random

import pytest

from featurerec.analysis.audit import audit_lines
from featurerec.jobs import curate, ingest
from featurerec.operators.catalog import feature_postings
from featurerec.recommenders.starters import select_starters
from featurerec.sources.tables import AFFILIATE_LINES, CREDITS, LIKES, MOVIES
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    create_catalog_df,
    rows,
    create_session,
    table,
)


def movie_rows(catalog):
    return [
        (item_id, features, None, None) for item_id, features in catalog.items()
    ] * 2


def test_audit_accounts_for_every_entry_and_candidate(spark, tmp_path):
    catalog = {1: [1, 2], 2: [1, 2], 3: [2, None], 4: [9, None]}
    expected_by_line = {
        "00000001 => [00000002=24,00000003=10]": (1, 2, 0, 0, 0, True),
        " 00000001 => [00000003=10, 00000002=24] ": (1, 2, 0, 0, 0, False),
        "00000001 => [00000002=25,00000002=24]": (1, 0, 1, 1, 1, True),
        "00000001 => [00000002=24,00000002=24]": (1, 1, 0, 1, 1, True),
        "00000003 => [FFFFFFFFFFFFFFFF=0,00000003=0,00000004=0]": (3, 0, 0, 2, 3, True),
        "00000001 => []": (1, 0, 0, 2, 0, True),
        "00000063 => [00000001=5]": (99, 0, 0, 0, 1, True),
        "00000001 => [00000002=24": (None,) * 6,
        None: (None,) * 6,
    }
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "audit")
    awkward.write_tables(
        data_dir,
        {
            MOVIES: movie_rows(catalog),
            AFFILIATE_LINES: list(enumerate(expected_by_line)),
        },
    )
    for _ in range(2):
        ingest.audit_export(
            spark, AFFILIATE_LINES.path(data_dir), MOVIES.path(data_dir), output_dir
        )
    assert_same_rows(
        spark.read.parquet(output_dir),
        [(i, *audit) for i, audit in enumerate(expected_by_line.values())],
    )


@pytest.mark.parametrize("step", [1, 3])
def test_audit_counts_entries_missing_from_truncated_lists_with_hot_features(
    hot_spark, step
):
    catalog = awkward.catalog()
    lines, expected = [], []
    for line_number, (item_id, recs) in enumerate(
        list(brute_force.lists(catalog).items())[::step]
    ):
        entries = ",".join(
            f"{other_id % 2**64:08x}={score}" for other_id, score in recs[:3]
        )
        lines.append((line_number, f"{item_id % 2**64:08x} => [{entries}]"))
        expected.append(
            (line_number, item_id, len(recs[:3]), 0, len(recs[3:]), 0, True)
        )
    audit_df = audit_lines(
        table(hot_spark, lines, AFFILIATE_LINES.schema),
        create_catalog_df(hot_spark, catalog),
    )
    assert_same_rows(audit_df, expected)


def test_reconciliation_writes_merged_lists_and_disagreements(spark, tmp_path):
    catalog = {
        1: [7, None, 8, 7],
        2: None,
        3: [1, 2],
        4: [2, 1],
        5: [1, 2, 3, 4, 5, 6],
        6: [None],
    }
    credits_by_item = {2: [4], 3: [1, 2], 4: [1, 2], 5: [6, 5, 0], None: [1]}
    credits = [
        (item, feature, billing)
        for item, features in credits_by_item.items()
        for billing, feature in enumerate(features)
    ]
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "reconciled")
    awkward.write_tables(data_dir, {MOVIES: movie_rows(catalog), CREDITS: credits * 2})
    for _ in range(2):
        curate.reconcile_sources(
            spark, MOVIES.path(data_dir), CREDITS.path(data_dir), output_dir
        )
    expected_catalog = [
        (1, "catalog_only", 0, [8, 7]),
        (2, "credits_only", 0, [4]),
        (3, "same", 2, [1, 2]),
        (4, "reordered", 2, [2, 1]),
        (5, "different", 1, [1, 5, 6, 2, 3]),
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/catalog"), expected_catalog)
    expected_disagreements = [
        (4, "reordered", [2, 1], [1, 2]),
        (5, "different", [1, 2, 3, 4, 5], [6, 5, 0]),
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/disagreements"), expected_disagreements
    )


def test_reordering_requires_like_of_another_catalog_item_with_same_feature(
    spark, tmp_path
):
    catalog = {1: [1, None, 2, 3], 2: [3], 3: [2, 1, 2], 4: None}
    viewer_item_pairs = [
        (10, 1),
        (10, 2),
        (11, 1),
        (11, 1),
        (11, 99),
        (None, 1),
        (None, 3),
    ]
    likes = [
        (like_id, *pair, None, None) for like_id, pair in enumerate(viewer_item_pairs)
    ]
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "reordered")
    awkward.write_tables(data_dir, {MOVIES: movie_rows(catalog), LIKES: likes})
    for _ in range(2):
        ranks_df = curate.reorder_by_likes(
            spark, MOVIES.path(data_dir), LIKES.path(data_dir), output_dir
        )
    liked_item_ranks = [
        (1, 3, 4, 1, 1),
        (1, 1, 1, 0, 2),
        (1, 2, 3, 0, 3),
        (2, 3, 1, 1, 1),
    ]
    assert_same_rows(ranks_df, [*liked_item_ranks, (3, 1, 2, 0, 1), (3, 2, 3, 0, 2)])
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/catalog"),
        [(1, [3, 1, 2]), (2, [3]), (3, [1, 2]), (4, [])],
    )


def test_starter_selection_allows_covered_items_and_stops_at_full_coverage(spark):
    catalog_df = create_catalog_df(
        spark, {1: [1, 2], 2: [2, 3], 3: [1], 4: [1], 5: [3], 6: [None], 7: None}
    )
    assert rows(select_starters(feature_postings(catalog_df))) == [
        (1, 1, 4, 4),
        (2, 2, 1, 5),
    ]


@pytest.mark.parametrize("regime", ["listed", "parts"])
def test_starter_selection_is_exact_when_top_candidates_are_overestimated(
    spark, regime
):
    rng = random.Random(3)
    catalog = {
        item_id: [item_id % 4, *rng.sample(range(10, 90), 2)] for item_id in range(80)
    }
    catalog |= {100 + i: list(range(100, 120)) for i in range(5)}
    postings_df = feature_postings(
        create_catalog_df(create_session(spark, regime), catalog)
    )
    assert (
        rows(select_starters(postings_df, count=3, shortlist=2))
        == brute_force.starters(catalog)[:3]
    )
