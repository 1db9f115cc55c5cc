"""Tests for detecting when an item's join fan-out is too large for a single task."""

from featurerec import feature_postings
from featurerec.plans import tiles
from tests.support import create_catalog_df


def test_fan_out_check_skips_join_for_short_feature_lists(spark, monkeypatch):
    calls, original_lookup = [], tiles.lookup
    monkeypatch.setattr(
        tiles, "lookup", lambda *args: calls.append(args) or original_lookup(*args)
    )
    postings = feature_postings(
        create_catalog_df(
            spark, {item: [-1, item // 4, 100 + item] for item in range(40)}
        )
    )
    fan_out = tiles.FanOut.measure(postings, postings, "feature_id")
    assert not fan_out.exceeds(60, "item_id")
    assert not calls
    assert not fan_out.exceeds(45, "item_id")
    assert fan_out.exceeds(44, "item_id")
