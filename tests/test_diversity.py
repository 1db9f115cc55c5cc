"""Test recommendation diversification when features are shared by many items."""

from featurerec.recommenders.diversity import diversify
from tests import brute_force
from tests.support import assert_same_rows, create_catalog_df, generate_dense_catalog


def test_diversification_is_exact_without_shuffling_every_match(spark, shipped_shares):
    catalog = generate_dense_catalog()
    assert_same_rows(
        diversify(create_catalog_df(spark, catalog)), brute_force.diversified(catalog)
    )
    assert max(shipped_shares) < 0.8
