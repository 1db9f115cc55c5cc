"""Test the shuffles in the embedding training plan."""

from featurerec.learning.embeddings import learn_embeddings
from featurerec.operators.catalog import feature_postings
from tests.support import create_catalog_df, final_plan


def test_item_vectors_are_summed_per_block_without_shuffling_a_vector_per_posting(
    spark,
):
    catalog_df = create_catalog_df(
        spark, {item: [item % 7, 10 + item % 5] for item in range(40)}
    )
    plan = final_plan(
        learn_embeddings(feature_postings(catalog_df), dimensions=3, passes=1)
    )
    assert plan.index("FlatMapCoGroupsInArrow") < plan.index("Exchange")
    assert "partial_sum" not in plan
