"""Test co-like blending on skewed data, where nearly every viewer likes the same item."""

import pytest

from featurerec.plans.settings import TILE_ROWS
from featurerec.plans.tiles import FanOut
from featurerec.recommenders import blend
from tests.support import assert_same_rows, create_catalog_df, final_plan, table


def test_hot_items_are_isolated_without_shuffling_other_items(spark, monkeypatch):
    session = spark.newSession()
    joins = []
    top_matches = blend.top_matches
    session.conf.set(TILE_ROWS, 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr(
        blend,
        "top_matches",
        lambda join, length: joins.append(join) or top_matches(join, length),
    )
    catalog_df = create_catalog_df(
        session, {item: [item] for item in range(5000)} | {2: [1]}
    )
    likes_df = table(
        session,
        [(0, 1), *((viewer, 0) for viewer in range(9))],
        "viewer_id long, item_id long",
    )
    expected = [(0, 1, 0, 5, 1), (1, 2, 13, 0, 1), (1, 0, 0, 5, 2), (2, 1, 13, 0, 1)]
    assert_same_rows(blend.blend_with_co_likes(catalog_df, likes_df), expected)
    assert "hashpartitioning" not in final_plan(joins[0].asking)


@pytest.mark.parametrize(("tile_rows", "searches"), [(2, 2), (2048, 1)])
def test_searches_share_materialized_feature_counts_for_fan_out(
    spark, monkeypatch, tile_rows, searches
):
    session = spark.newSession()
    joins = []
    top_matches = blend.top_matches
    session.conf.set(TILE_ROWS, tile_rows)
    monkeypatch.setattr(
        blend,
        "top_matches",
        lambda join, length: joins.append(join) or top_matches(join, length),
    )
    catalog_df = create_catalog_df(session, {0: [7], 1: None, 2: [None, 7], 3: []})
    edge_case_likes = [(1, 0), (None, 0), (1, None), (1, 99), (2, 99), (3, 99)]
    likes_df = table(
        session,
        [(1, 0), (2, 0), (3, 0), (1, 1), *edge_case_likes],
        "viewer_id long, item_id long",
    )
    expected = [(0, 1, 0, 15, 1), (0, 2, 12, 0, 2), (1, 0, 0, 15, 1), (2, 0, 10, 0, 1)]
    assert_same_rows(blend.blend_with_co_likes(catalog_df, likes_df), expected)

    assert len(joins) == searches
    (count_files,) = {frozenset(join.fan_out.counts.inputFiles()) for join in joins}
    assert count_files.isdisjoint(joins[0].offered.inputFiles())
    assert (
        joins[0].fan_out.bands
        == FanOut.measure(joins[0].asking, joins[0].offered, "feature_id").bands
    )
