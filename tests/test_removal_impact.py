"""Tests for feature removal impact, using a hand-computed example."""

from featurerec.analysis.features import feature_removal_impact
from featurerec.matching.join import FeatureJoin
from tests.support import assert_same_rows, create_catalog_df


def test_removal_impact_enumerates_matches_once(spark, monkeypatch):
    calls, original_matches = [], FeatureJoin.matches
    monkeypatch.setattr(
        FeatureJoin,
        "matches",
        lambda join: calls.append(join) or original_matches(join),
    )
    actual = feature_removal_impact(
        create_catalog_df(spark, {1: [1, 2], 2: [1, 2], 3: [1], 4: [9]})
    )
    assert_same_rows(actual, [(1, 3, 4, 1, 1), (2, 2, 0, 0, 0), (9, 1, 0, 0, 0)])
    assert len(calls) == 1
