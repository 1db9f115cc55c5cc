"""Tests for the diff between stored and refreshed recommendations."""

from featurerec import feature_postings
from featurerec.operators.refresh import Lookups, compute_refresh_diff
from featurerec.sources.tables import LISTS_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_catalog_df,
    generate_dense_catalog,
    final_plan,
    table,
)


def make_key_lookup(df):
    return lambda keys: df.join(keys, keys.columns, "left_semi")


def test_refresh_ranks_and_diffs_with_single_shuffle(spark):
    old_catalog = generate_dense_catalog(120)
    new_catalog = old_catalog | {3: [4, 5], 30: [], 500: [1, 0]}
    before, after = (
        brute_force.list_rows(brute_force.lists(catalog, 3))
        for catalog in (old_catalog, new_catalog)
    )
    catalog = create_catalog_df(spark, new_catalog)
    lookups = Lookups(
        make_key_lookup(table(spark, before, LISTS_SCHEMA)),
        make_key_lookup(catalog),
        make_key_lookup(feature_postings(catalog)),
    )
    old_features = table(
        spark,
        [(feature,) for feature in old_catalog[3] + old_catalog[30]],
        "feature_id long",
    )
    actual = compute_refresh_diff(
        lookups, table(spark, [(3,), (30,), (500,)], "item_id long"), old_features, 3
    )

    old, new = ({row[:2]: row[2:] for row in recs} for recs in (before, after))
    changed = [pair for pair in old | new if old.get(pair) != new.get(pair)]
    assert_same_rows(
        actual,
        [
            (*pair, *old.get(pair, [None] * 2), *new.get(pair, [None] * 2))
            for pair in changed
        ],
    )
    plan = final_plan(actual)
    assert "FullOuter" not in plan
    assert plan[: plan.index("Union")].count("Exchange") == 1
