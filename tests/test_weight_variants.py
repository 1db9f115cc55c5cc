"""Tests for comparing top-k recommendations across multiple weight variants."""

from featurerec import feature_postings
from featurerec.analysis.lists import WEIGHT_VARIANTS, compare_weights
from featurerec.functions.scoring import DEFAULT_WEIGHTS, Weights
from tests import brute_force
from tests.support import assert_same_rows, create_catalog_df, generate_dense_catalog


def expected_top_three(catalog, weights):
    ranks = {
        item_id: brute_force.ranks(features) for item_id, features in catalog.items()
    }

    def compute_negated_score(item_ranks, other_ranks):
        rank_gap_pairs = [
            (item_ranks[feature], abs(item_ranks[feature] - other_ranks[feature]))
            for feature in item_ranks.keys() & other_ranks.keys()
        ]
        return sum(
            weights.rank * rank + weights.gap * gap - weights.base
            for rank, gap in rank_gap_pairs
        )

    for item_id, item_ranks in ranks.items():
        candidates = [
            other_id
            for other_id in sorted(ranks)
            if other_id != item_id and item_ranks.keys() & ranks[other_id].keys()
        ]
        yield [
            other_id
            for _, other_id in sorted(
                (compute_negated_score(item_ranks, ranks[other_id]), other_id)
                for other_id in candidates
            )[:3]
        ]


def test_all_variants_match_brute_force_without_shuffling_all_matches(
    spark, shipped_shares
):
    catalog = generate_dense_catalog()
    variants = WEIGHT_VARIANTS | {"far_apart": Weights(gap=-1)}
    expected = []
    for name, weights in variants.items():
        pairs = list(
            zip(
                expected_top_three(catalog, weights),
                expected_top_three(catalog, DEFAULT_WEIGHTS),
                strict=True,
            )
        )
        top_one_matches = sum(a[0] == b[0] for a, b in pairs)
        overlap_count = sum(len({*a} & {*b}) for a, b in pairs)
        expected.append(
            (name, len(pairs), top_one_matches, 3 * len(pairs), overlap_count)
        )
    assert_same_rows(
        compare_weights(
            feature_postings(create_catalog_df(spark, catalog)), variants, 3
        ),
        expected,
    )
    assert max(shipped_shares) < 0.9
