"""Test click model features against hand-computed values."""

import math

from featurerec.learning.clicks import featurize_impressions
from featurerec.sources.tables import FEATURE_NAMES
from tests.support import assert_same_rows, create_catalog_df, final_plan, table


def test_pair_features_are_computed_without_aggregation(spark):
    catalog_df = create_catalog_df(
        spark, {1: [1, 2, 3, 4, 5, None, 7], 2: [7, 2, 1], 3: None}
    )
    names_df = table(spark, [(1, " Actor", "a")], FEATURE_NAMES.schema)
    impressions = [(1, 2, 1), (1, 2, 2), (3, 1, 1), (1, 9, 1), (None, 1, 1)]
    features_df = featurize_impressions(
        table(spark, impressions, "item_id long, other_id long, slot int"),
        catalog_df,
        names_df,
    )
    input_cols = [
        "is_unknown",
        "score",
        "shared",
        "gap_sum",
        "best_points",
        "actor_points",
        "other_points",
        "penalty",
    ]
    related = (0, 17, 2, 2, 11, 11, 11, math.log(6))
    zeros = (0, 0, 0, 0, 0, 0, 0.0)
    assert_same_rows(
        features_df.select(input_cols),
        [related, related, (0, *zeros), (1, *zeros), (1, *zeros)],
    )
    assert "Aggregate" not in final_plan(features_df)
