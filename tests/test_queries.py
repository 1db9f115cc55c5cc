"""Tests that compare every exact query with its SQL or pure Python reference implementation."""

import pytest
from featurerec.queries import graphs, jobs, recommendations, reports, steps, streams
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_catalog,
    rows,
    create_session,
    sql_result,
    sql_rows,
    submit_test_cases,
)

# Queries that switch to a dedicated plan for hot features or skewed keys.
SKEW_SENSITIVE_QUERIES = {
    steps.related_counts: steps.RELATED_COUNTS_SQL,
    jobs.refresh_recommendations: jobs.LIST_DIFFERENCES_SQL,
    recommendations.top_recommendations: recommendations.TOP_TEN_SQL,
    recommendations.strong_matches: recommendations.STRONG_MATCHES_SQL,
    recommendations.recommend_rarity_weighted: recommendations.RARITY_TOP_TEN_SQL,
    recommendations.recommend_by_feature_kind: recommendations.KIND_SHELVES_SQL,
    recommendations.recommend_same_era: recommendations.SAME_ERA_TOP_TEN_SQL,
    recommendations.place_new_movies: recommendations.NEW_MOVIE_PLACES_SQL,
    recommendations.diversify_recommendations: brute_force.diversified,
    recommendations.because_you_liked: recommendations.LATEST_LIKE_SHELVES_SQL,
    recommendations.recommend_for_taste_profiles: recommendations.TASTE_TOP_TEN_SQL,
    recommendations.blend_with_co_likes: recommendations.BLENDED_TOP_TEN_SQL,
    reports.feature_removal_impact: reports.REMOVAL_IMPACT_SQL,
    reports.score_distribution: reports.SCORE_DISTRIBUTION_SQL,
    reports.recommendation_exposure: reports.EXPOSURE_SQL,
    reports.compare_score_weights: reports.WEIGHT_AGREEMENT_SQL,
    graphs.franchise_clusters: brute_force.franchise_clusters,
}

# Queries that enumerate every pair, so their only skew handling is tiling hot keys.
FULL_LIST_QUERIES = {
    steps.feature_peers: steps.PEERS_SQL,
    steps.related_items: steps.RELATED_ITEMS_SQL,
    steps.candidate_pairs: steps.CANDIDATE_PAIRS_SQL,
    steps.shared_features: steps.SHARED_FEATURES_SQL,
    steps.score_peers: steps.SCORED_PEERS_SQL,
    steps.rank_recommendations: steps.RANKED_LISTS_SQL,
    steps.collect_recommendations: steps.NESTED_LISTS_SQL,
    jobs.recommend: jobs.LINES_SQL,
    jobs.recommend_all: jobs.LINES_WITH_ISOLATED_SQL,
    jobs.resume_recommendation_run: jobs.STORED_RECS_SQL,
}

OTHER_QUERIES = {
    steps.load_catalog: steps.CREDITED_CATALOG_SQL,
    steps.validate_catalog: steps.VIOLATIONS_SQL,
    steps.rank_features: steps.FEATURE_RANKS_SQL,
    steps.feature_postings: steps.POSTINGS_SQL,
    steps.inverted_index: steps.INVERTED_INDEX_SQL,
    steps.paged_inverted_index: steps.PAGED_INDEX_SQL,
    steps.lookup_ranks: steps.PROBED_RANKS_SQL,
    steps.score_pairs: steps.REQUESTED_SCORES_SQL,
    steps.merge_recommendations: steps.MERGED_PICKS_SQL,
    steps.format_recommendations: steps.PICK_LINES_SQL,
    steps.write_recommendations: steps.PICK_LINES_SQL,
    jobs.publish_top_recommendations: jobs.VALID_TOP_TEN_SQL,
    jobs.recommend_from_credits: jobs.CREDITED_TOP_TEN_SQL,
    jobs.recommend_without_common_features: jobs.UNCOMMON_TOP_TEN_SQL,
    jobs.ingest_catalog_files: jobs.FEED_STATUS_SQL,
    jobs.import_recommendation_lines: jobs.IMPORTED_ENTRIES_SQL,
    jobs.audit_recommendation_export: jobs.AUDITED_LINES_SQL,
    jobs.reconcile_catalog_sources: jobs.RECONCILED_CATALOG_SQL,
    jobs.reorder_features_by_likes: jobs.FOLLOWED_RANKS_SQL,
    jobs.merge_feature_aliases: jobs.DEALIASED_CATALOG_SQL,
    jobs.catalog_history: jobs.HISTORY_SQL,
    jobs.upsert_catalog_changes: jobs.CHANGED_CATALOG_SQL,
    recommendations.similar_parts_by_supplier: recommendations.SIMILAR_PARTS_SQL,
    recommendations.explain_recommendations: recommendations.EXPLANATIONS_SQL,
    recommendations.mutual_recommendations: recommendations.MUTUAL_PAIRS_SQL,
    recommendations.backfill_short_lists: recommendations.BACKFILLED_LISTS_SQL,
    recommendations.cap_recommendation_exposure: brute_force.capped_exposure,
    recommendations.recommend_for_viewers: recommendations.VIEWER_TOP_TEN_SQL,
    recommendations.select_starter_movies: brute_force.starters,
    reports.feature_fanout: reports.FANOUT_SQL,
    reports.suggest_missing_features: reports.SUGGESTED_FEATURES_SQL,
    reports.duplicate_feature_sets: reports.DUPLICATE_SETS_SQL,
    reports.approx_similar_feature_sets: reports.SIMILAR_SETS_SQL,
    reports.frequent_feature_sets: brute_force.frequent_sets,
    reports.evaluate_next_like: reports.NEXT_LIKE_HITS_SQL,
    reports.click_rate_by_score: reports.CLICK_RATES_SQL,
    reports.score_impressions_as_of: reports.PAST_SCORES_SQL,
    graphs.related_components: brute_force.related_components,
    graphs.random_walk_recommendations: graphs.DISCOVERIES_SQL,
    graphs.recommendation_communities: brute_force.communities,
    graphs.autoplay_loops: brute_force.autoplay_loops,
    streams.stream_catalog_upserts: streams.ACCEPTED_CATALOG_SQL,
    streams.stream_inverted_index: streams.FINAL_INDEX_SQL,
    streams.stream_refresh_recommendations: streams.FINAL_TOP_TEN_SQL,
    streams.stream_match_changed_movies: streams.EDIT_MATCHES_SQL,
    streams.stream_like_recommendations: streams.LIKE_ANSWERS_SQL,
    streams.stream_trending_features: streams.TRENDING_SQL,
    streams.stream_taste_profiles: streams.TASTE_PROFILES_SQL,
    streams.stream_session_recommendations: streams.VISITS_SQL,
    streams.stream_attribute_likes: streams.CREDITED_LIKES_SQL,
}

REFERENCE_SQL = SKEW_SENSITIVE_QUERIES | FULL_LIST_QUERIES | OTHER_QUERIES
CASES = [
    *((query, "awkward", "parts") for query in SKEW_SENSITIVE_QUERIES),
    *(
        (query, "awkward", "cohorts")
        for query in SKEW_SENSITIVE_QUERIES | FULL_LIST_QUERIES
    ),
    *((query, "awkward", "scattered") for query in FULL_LIST_QUERIES),
    *(
        (query, data, "listed")
        for query in REFERENCE_SQL
        for data in ("awkward", "sample")
    ),
]


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_data):
    return {"awkward": awkward_dir, "sample": str(sample_data / "sf0.001")}


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    def run_query(query, data, regime):
        result = query(create_session(spark, regime), folders[data])
        return result.columns, rows(result)

    return submit_test_cases(request, run_query)


@pytest.mark.parametrize(("query", "data", "regime"), CASES)
def test_query_matches_reference(request, query_results, folders, query, data, regime):
    columns, actual = query_results[request.node.nodeid].result()
    if isinstance(REFERENCE_SQL[query], str):
        expected_columns, expected = sql_result(folders[data], REFERENCE_SQL[query])
        assert columns == expected_columns
    else:
        expected = REFERENCE_SQL[query](read_catalog(folders[data]))
    assert expected, f"the {data} tables give the {regime} plan nothing to get wrong"
    assert_same_rows(actual, expected)


def test_pagerank_is_within_one_percent_and_sums_to_one(spark, awkward_dir):
    scores = rows(graphs.recommendation_pagerank(spark, awkward_dir))
    assert_same_rows(
        scores, brute_force.pagerank(read_catalog(awkward_dir)), tolerance=0.01
    )
    assert sum(score for _, score in scores) == pytest.approx(1)


def test_browse_distance_starts_from_most_liked_movies(spark, awkward_dir):
    most_liked_sql = """
        SELECT item_id FROM movies LEFT JOIN viewer_likes USING (item_id)
        GROUP BY item_id ORDER BY count(DISTINCT viewer_id) DESC, item_id LIMIT 10"""
    front_page = [item_id for (item_id,) in sql_rows(awkward_dir, most_liked_sql)]
    expected = brute_force.browse_distance(read_catalog(awkward_dir), front_page)
    assert_same_rows(graphs.browse_distance(spark, awkward_dir), expected)
