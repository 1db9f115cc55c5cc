"""Test candidate pruning for top-k recommendations."""

import pytest

from featurerec import feature_postings, top_recommendations
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.ranking import rank_recommendations
from featurerec.plans.settings import GATHER_ROWS, TILE_ROWS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_catalog_df,
    generate_dense_catalog,
    final_plan,
)


@pytest.mark.parametrize(
    ("setting", "value", "most_shipped"),
    [(TILE_ROWS, 2048, 0.7), (TILE_ROWS, 40, 0.9), (GATHER_ROWS, 20, 0.7)],
)
def test_top_k_is_exact_without_shuffling_every_match(
    spark, shipped_shares, setting, value, most_shipped
):
    session = spark.newSession()
    catalog = generate_dense_catalog()
    session.conf.set(setting, value)
    recommendations_df = top_recommendations(create_catalog_df(session, catalog), 4)
    assert_same_rows(
        recommendations_df, brute_force.list_rows(brute_force.lists(catalog, 4))
    )
    assert max(shipped_shares) < most_shipped


def test_duplicate_postings_are_counted_with_mismatched_join_key_types(spark):
    postings_df = feature_postings(create_catalog_df(spark, generate_dense_catalog()))
    candidates_df = postings_df.union(postings_df.where("item_id % 37 = 36"))
    join = FeatureJoin(
        candidates_df.withColumn("feature_id", candidates_df["feature_id"].cast("int")),
        candidates_df,
    )
    assert_same_rows(
        top_matches(join, 4), rank_recommendations(join.scores()).where("position <= 4")
    )


def test_tiles_do_not_recompute_signatures(spark):
    session = spark.newSession()
    session.conf.set(TILE_ROWS, 40)
    plan = final_plan(
        top_recommendations(create_catalog_df(session, generate_dense_catalog()), 4)
    )
    assert "_signature_0" in plan
    assert "bit_or" not in plan
