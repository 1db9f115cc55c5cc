"""Tests for the operators, using hand-computed examples."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import featurerec as fr
from featurerec.operators.candidates import build_paged_index
from featurerec.sources.tables import CATALOG_SCHEMA, RECS_SCHEMA
from tests import awkward, brute_force
from tests.support import assert_same_rows, create_catalog_df, rows, table

PAIRS_SCHEMA = "item_id long, other_id long"

EXAMPLE_CATALOG = {
    1: [1, 2, 3, 4, 5],
    2: [1, 2, 3, 4, 5],
    3: [5, 6, 7, 8, 9],
    4: [3, 4, 5, 2, 1],
    5: [3, 1, 10, 11, 4],
    6: [1, 2, 12, 13, 14],
    26: [20, 21, 22, 23, 24],
}
EXPECTED_LISTS = {
    1: [(2, 45), (4, 33), (5, 25), (6, 24), (3, 1)],
    2: [(1, 45), (4, 33), (5, 25), (6, 24), (3, 1)],
    3: [(4, 11), (1, 9), (2, 9)],
    4: [(1, 33), (2, 33), (5, 23), (3, 7), (6, 6)],
    5: [(1, 25), (2, 25), (4, 23), (6, 10)],
    6: [(1, 24), (2, 24), (4, 18), (5, 12)],
}


def test_recommend_excludes_isolated_items(spark):
    assert (
        dict(rows(fr.recommend(create_catalog_df(spark, EXAMPLE_CATALOG))))
        == EXPECTED_LISTS
    )


def test_recommend_all_keeps_isolated_items_but_not_featureless_ones(spark):
    catalog = create_catalog_df(spark, EXAMPLE_CATALOG | {30: [], 31: None, 32: [None]})
    assert dict(rows(fr.recommend_all(catalog))) == EXPECTED_LISTS | {26: []}


def test_keeps_zero_and_negative_scores_for_irregular_feature_lists(spark):
    catalog = {
        1: [1, 2, 1, 3, 4],
        2: [1, 5, 6, 7, 8],
        3: [9, 10, 11, 12, 13, 1],
        4: [9, 9, 20, 21, 22, 23],
    }
    assert dict(rows(fr.recommend(create_catalog_df(spark, catalog)))) == {
        1: [(2, 7), (3, 6)],
        2: [(1, 11), (3, 8)],
        3: [(4, 12), (1, 0), (2, -2)],
        4: [(3, 10)],
    }


def test_score_pairs_scores_any_pair_of_known_items(spark):
    expected = [
        (1, 3, 1),
        (3, 1, 9),
        (1, 1, 45),
        (1, 26, 0),
        (1, 31, 0),
        (1, 99, None),
        (None, 1, None),
    ]
    pairs = table(spark, [row[:2] for row in expected], PAIRS_SCHEMA)
    assert_same_rows(
        fr.score_pairs(pairs, create_catalog_df(spark, EXAMPLE_CATALOG | {31: None})),
        expected,
    )


def test_duplicate_feature_keeps_last_rank_without_renumbering(spark):
    catalog = create_catalog_df(spark, {1: [7, None, 8, 7, 9]})
    assert_same_rows(fr.feature_postings(catalog), [(1, 8, 3), (1, 7, 4), (1, 9, 5)])
    assert fr.rank_features(catalog).first()["ranks"] == {7: 4, 8: 3, 9: 5}


def test_step_by_step_pipelines_match_end_to_end_operators(spark):
    catalog = create_catalog_df(spark, awkward.catalog())
    postings = fr.feature_postings(catalog)
    pair_recs = fr.collect_recommendations(
        fr.score_pairs(fr.candidate_pairs(postings), catalog)
    )
    peer_recs = fr.merge_recommendations(fr.score_peers(postings))
    assert_same_rows(pair_recs, fr.recommend(catalog))
    assert_same_rows(peer_recs, fr.recommend_all(catalog))
    assert_same_rows(
        fr.flatten_recommendations(pair_recs),
        fr.rank_recommendations(fr.score_candidates(postings)),
    )


def test_merge_deduplicates_entries_without_summing_scores(spark):
    partial_recs = [
        (1, [(5, 2), (6, 9)]),
        (1, [(5, 2), (5, 3), None, (None, 1)]),
        (2, None),
        (None, [(5, 2)]),
    ]
    merged = fr.merge_recommendations(table(spark, partial_recs, RECS_SCHEMA))
    assert dict(rows(merged)) == {1: [(6, 9), (5, 3), (5, 2)], 2: []}


def test_validation_reports_every_violation(spark):
    valid = [1, 2, 3, 4, 5]
    movies = [
        (1, valid),
        (2, valid),
        (2, valid),
        (3, None),
        (4, [1, 1, None]),
        (5, [1, *valid]),
        (None, valid),
    ]
    expected = [
        (2, "repeated_id"),
        (3, "null_list"),
        (4, "null_element"),
        (4, "repeated_feature"),
        (4, "wrong_arity"),
        (5, "repeated_feature"),
        (None, "null_id"),
    ]
    assert_same_rows(
        fr.validate_catalog(table(spark, movies, CATALOG_SCHEMA)), expected
    )


def test_supports_string_ids_and_custom_column_names(hot_spark):
    songs = {
        f"song {number:02}": ["rock", f"band {number % 13}"][:: 1 if number % 2 else -1]
        for number in range(26)
    }
    tags = [
        (song, tag, 10 * position)
        for song, song_tags in songs.items()
        for position, tag in enumerate(song_tags)
    ]
    catalog = fr.load_catalog(
        table(hot_spark, tags, "song string, tag string, place int"),
        "song",
        "tag",
        "place",
    )
    assert_same_rows(
        fr.top_recommendations(catalog, 3),
        brute_force.list_rows(brute_force.lists(songs, 3)),
    )


def test_score_weights_are_configurable(spark):
    recs = fr.recommend(
        create_catalog_df(spark, EXAMPLE_CATALOG), fr.Weights(base=1, rank=0, gap=0)
    )
    assert dict(rows(recs))[1] == [(2, 5), (4, 5), (5, 3), (6, 2), (3, 1)]


def test_index_pages_are_full_except_for_the_last(spark):
    postings = fr.feature_postings(
        create_catalog_df(spark, {item: [1] for item in range(7)})
    )
    assert_same_rows(
        build_paged_index(postings, 3),
        [(1, 1, [0, 1, 2]), (1, 2, [3, 4, 5]), (1, 3, [6])],
    )
    with pytest.raises(ValueError, match="at least one"):
        build_paged_index(postings, 0)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    catalog=st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.none() | st.lists(st.none() | st.integers(0, 8), max_size=12),
        min_size=4,
    ),
    partitions=st.integers(1, 5),
)
def test_recommend_matches_brute_force_for_any_partitioning(spark, catalog, partitions):
    actual = fr.recommend(create_catalog_df(spark, catalog).repartition(partitions))
    assert dict(rows(actual)) == {
        item: recs for item, recs in brute_force.lists(catalog).items() if recs
    }
