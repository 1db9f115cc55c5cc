"""Tests for recommendation explanations."""

import pytest
from pyspark.sql import functions as F

from featurerec import top_recommendations
from featurerec.recommenders import pages
from featurerec.recommenders.pages import explain_lists
from featurerec.sources.tables import FEATURE_NAMES, LISTS_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_catalog_df,
    generate_dense_catalog,
    table,
)


def test_counts_all_shared_features_without_shuffling_all_matches(
    spark, shipped_shares
):
    catalog, expected = generate_dense_catalog(), []
    for item, other, score, position in brute_force.list_rows(
        brute_force.lists(catalog, 3)
    ):
        ranks, other_ranks = brute_force.ranks(catalog[item]), brute_force.ranks(
            catalog[other]
        )
        penalties = [
            (2 * ranks[f] + abs(ranks[f] - other_ranks[f]), ranks[f], f)
            for f in ranks.keys() & other_ranks.keys()
        ]
        expected.append(
            (
                item,
                other,
                score,
                position,
                str(other),
                len(penalties),
                min(penalties)[-1],
                None,
                None,
            )
        )
    movies = create_catalog_df(spark, catalog).selectExpr(
        "*", "string(item_id) AS title"
    )
    actual = explain_lists(
        top_recommendations(movies, 3), movies, table(spark, [], FEATURE_NAMES.schema)
    )
    assert_same_rows(actual, expected)
    assert max(shipped_shares) < 0.7


def explain_first_item(spark, catalog):
    movies = create_catalog_df(spark, catalog).selectExpr(
        "*", "string(item_id) AS title"
    )
    recs = table(
        spark, [(1, other, 0, 1) for other in catalog if other != 1], LISTS_SCHEMA
    )
    explanations = explain_lists(recs, movies, table(spark, [], FEATURE_NAMES.schema))
    return explanations.select("other_id", "shared", "reason_id")


def test_short_feature_lists_skip_shared_ranks_evaluation(spark, monkeypatch):
    ranks_type = "array<struct<feature_id:bigint,item_rank:int,other_rank:int>>"
    monkeypatch.setattr(
        pages,
        "shared_ranks",
        lambda col, _: F.raise_error(col.cast("string")).cast(ranks_type),
    )
    catalog = {1: [7, 8, 7], 2: [9, 7], 3: [7, 8]}
    assert_same_rows(explain_first_item(spark, catalog), [(2, 1, 7), (3, 2, 8)])


@pytest.mark.parametrize("length", [4, 10, 11])
def test_handles_nulls_and_duplicates_consistently_across_list_lengths(spark, length):
    catalog = {
        1: [8, *[None] * (length - 3), 7, 8],
        2: [None],
        3: [8, None, 8],
        4: None,
        5: [8, 7, None],
    }
    assert_same_rows(
        explain_first_item(spark, catalog),
        [(2, 0, None), (3, 1, 8), (4, 0, None), (5, 2, 7)],
    )
