"""Tests for exact search edge cases: hot features, negative score contributions and large exclusion sets."""

import random

import pytest
from pyspark.sql import functions as F

from featurerec import feature_postings, top_recommendations
from featurerec.graph.components import franchise_clusters
from featurerec.matching.cohorts import MAX_FEATURES_TO_SPLIT, split_hot_features
from featurerec.matching.join import FeatureJoin
from featurerec.matching.positions import (
    compute_best_positions,
    get_far_list_prefixes,
    get_near_entries,
)
from featurerec.matching.search import top_matches
from featurerec.plans.scratch import materialize
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    create_catalog_df,
    rows,
    create_session,
    table,
)


def split_catalog_by_hot_features(spark, catalog):
    return split_hot_features(
        FeatureJoin.within(feature_postings(create_catalog_df(spark, catalog)))
    )


def generate_unique_features(item, count):
    return [1000 * (item + 1) + offset for offset in range(count)]


def test_session_configs_cover_every_plan(spark):
    sessions = (
        create_session(spark, regime) for regime in ("listed", "cohorts", "parts")
    )
    listed, cohorts, parts = (
        split_catalog_by_hot_features(session, awkward.catalog())
        for session in sessions
    )
    assert listed is None
    assert not cohorts.needs_parts
    assert parts.needs_parts
    assert not parts.offered.cohorts.where(
        F.size("profile") > MAX_FEATURES_TO_SPLIT
    ).isEmpty()


def test_search_continues_beyond_penalized_shortlist(hot_spark):
    # The first 20 items in the genre also share a feature ranked low enough to reduce their score.
    penalized = {
        item: [1, *generate_unique_features(item, 10), 2] for item in range(20)
    }
    catalog = penalized | {
        item: [1, *generate_unique_features(item, 4)] for item in range(20, 200)
    }
    assert rows(
        split_catalog_by_hot_features(hot_spark, catalog).offered.cohorts.select(
            F.inline("profile")
        )
    ) == [(1, 1)]
    actual = top_recommendations(create_catalog_df(hot_spark, catalog))
    assert_same_rows(actual, brute_force.list_rows(brute_force.lists(catalog, 10)))


def test_search_handles_any_number_of_exclusions(hot_spark):
    postings = feature_postings(
        create_catalog_df(hot_spark, {item: [1] for item in range(400)})
    )
    seen_counts = dict(enumerate([0, 2, 8, 9, 10, 399, 400] + [150] * 20))
    queries = table(
        hot_spark,
        [(viewer, 1, 1) for viewer in seen_counts],
        "viewer_id long, feature_id long, feature_rank int",
    )
    excluded = [
        (viewer, item) for viewer, count in seen_counts.items() for item in range(count)
    ]
    actual = top_matches(
        FeatureJoin(queries, postings),
        2,
        table(hot_spark, excluded, "viewer_id long, other_id long"),
    )
    expected = {
        viewer: [(item, 13) for item in range(count, 400)][:2]
        for viewer, count in seen_counts.items()
    }
    assert_same_rows(actual, brute_force.list_rows(expected))


def test_clusters_ignore_edges_penalized_below_threshold(hot_spark):
    # All items share the first three features. Item 0 also shares a low-ranked, negative-scoring one with each item.
    catalog = {item: [1, 2, 3, 100 + item] for item in range(1, 40)}
    catalog[0] = [1, 2, 3, *generate_unique_features(0, 6), *range(101, 140)]
    actual = franchise_clusters(feature_postings(create_catalog_df(hot_spark, catalog)))
    assert_same_rows(actual, [(item, 38, 1, 39) for item in range(1, 40)])


def test_best_positions_expand_only_far_list_prefixes(spark):
    def make_two_genre_catalog(size):
        rng = random.Random(4)
        return {
            item: rng.sample([*rng.sample(range(5), 2), 100 + item // 2], 3)
            for item in range(size)
        }

    session = create_session(spark, "cohorts")
    for size in (1200, 600):
        split = split_catalog_by_hot_features(
            session, catalog := make_two_genre_catalog(size)
        )
        prefixes, _ = get_far_list_prefixes(split, get_near_entries(split))
        # Fully expanding all 60 far lists would produce 42 rows per item.
        assert prefixes.count() <= 5 * size

    expected = {}
    for _, other, _, position in brute_force.list_rows(brute_force.lists(catalog)):
        expected[other] = min(position, expected.get(other, position))
    assert_same_rows(compute_best_positions(split), expected.items())


def test_top_recommendations_rejects_zero_length(spark):
    with pytest.raises(ValueError, match="at least one entry"):
        top_recommendations(create_catalog_df(spark, {1: [1]}), length=0)
