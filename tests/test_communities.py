"""Test the shuffles in a label propagation iteration."""

import pytest

from featurerec.graph.communities import propagate_labels
from tests.support import assert_same_rows, create_session, table


@pytest.mark.parametrize("regime", ["cohorts", "scattered"])
def test_votes_are_shuffled_once_unless_hub_exceeds_row_limit(
    spark, loop_plans, regime
):
    session = create_session(spark, regime)
    star_edges_df = table(
        session, [(item, 0) for item in range(1, 40)], "item_id long, other_id long"
    )
    communities_df = propagate_labels(
        session.range(41).toDF("item_id"), star_edges_df, passes=2
    )
    assert_same_rows(
        communities_df, [*((item, 0, 40) for item in range(40)), (40, 40, 1)]
    )
    [plan] = loop_plans
    label_shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "community_id" in line
    ]
    assert bool(label_shuffles) == (regime == "scattered")
