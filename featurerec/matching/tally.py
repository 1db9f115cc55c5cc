"""Count candidates without enumerating the pairs of a hot feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.scoring import Scorer
from featurerec.matching.cohorts import (
    HotFeatureSplit,
    explode_profile_subsets,
    profile_sums,
    split_hot_features,
    explode_subsets,
)
from featurerec.matching.join import FeatureJoin
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import tiled_join


def count_candidates(
    postings: DataFrame, scorer: Scorer, query_keys: DataFrame | None = None
) -> DataFrame:
    """Count the ``candidates`` per ``item_id`` and combination of the scorer's sums.

    An item with a hot feature starts from its cohort's counts, subtracts its self-match, and moves each of
    its near pairs from the sums over the hot features to the true sums. If ``query_keys`` is given, it must
    hold distinct ``item_id`` values, and counts are computed only for those.
    """
    join = FeatureJoin.within(postings, scorer)
    if query_keys is not None:
        join = join.restricted_to(query_keys)
    sum_columns = list(scorer.terms)

    def count_directly(direct_join: FeatureJoin) -> DataFrame:
        return (
            direct_join.scores()
            .groupBy("item_id", *sum_columns)
            .agg(F.count("*").alias("candidates"))
        )

    split = split_hot_features(join)
    if split is None:
        return count_directly(join)

    members = split.asking.members
    far_counts = lookup(members, _count_cohort_candidates(split), "cohort").select(
        "item_id", *sum_columns, "candidates"
    )
    self_sums = profile_sums(scorer, F.col("profile"), F.col("profile"))
    self_deltas = members.select("item_id", *self_sums.values(), F.lit(-1))
    increment = F.struct(*sum_columns, F.lit(1).alias("candidates"))
    decrement = F.struct(
        *(f"hot.{name}" for name in sum_columns), F.lit(-1).alias("candidates")
    )
    deltas = F.when(F.col("hot").isNull(), F.array(increment)).otherwise(
        F.array(increment, decrement)
    )
    near_deltas = split.near_pairs().select("item_id", F.inline(deltas))
    return _sum_signed_counts(
        far_counts.union(self_deltas).union(near_deltas), ["item_id", *sum_columns]
    ).union(count_directly(split.plain_askers))


def _count_cohort_candidates(split: HotFeatureSplit) -> DataFrame:
    """Count the items that share hot features with each cohort, grouped by the sums over those features."""
    sum_columns = list(split.join.scorer.terms)
    cohort_sizes = split.offered.cohorts.select(
        F.col("first_id").alias("other_id"), F.col("size").alias("candidates")
    )
    counts = lookup(split.direct_cohort_pairs(), cohort_sizes, "other_id").select(
        "cohort", *sum_columns, "candidates"
    )
    if split.needs_parts:
        counts = counts.union(
            _count_by_inclusion_exclusion(split).select(*counts.columns)
        )
    return _sum_signed_counts(counts, ["cohort", *sum_columns])


def _count_by_inclusion_exclusion(split: HotFeatureSplit) -> DataFrame:
    """Return signed counts that sum to the exact counts by the inclusion-exclusion principle.

    Items with a given profile subset (``part``) are counted under the sums of each of its own subsets, with
    alternating signs. Across all subsets an item shares with a cohort, every term cancels except the full shared set.
    """
    scorer = split.join.scorer
    left_subsets = explode_profile_subsets(split.asking.cohorts)
    right_subsets = explode_profile_subsets(split.offered.cohorts)
    subset_counts = materialize(
        right_subsets.groupBy("part_features", "part").agg(
            F.sum("size").alias("holders")
        )
    )
    subset_pairs = tiled_join(
        subset_counts.drop("holders"),
        subset_counts.withColumnRenamed("part", "other_part"),
        "part_features",
    )
    sign = 1 - 2 * F.pmod(F.size("part") - F.size("subset"), F.lit(2))
    signed_counts = explode_subsets(subset_pairs, "part", "subset").withColumns(
        {
            **profile_sums(scorer, F.col("subset"), F.col("other_part")),
            "candidates": sign * F.col("holders"),
        }
    )
    return lookup(
        left_subsets.select("cohort", "part"),
        _sum_signed_counts(signed_counts, ["part", *scorer.terms]),
        "part",
    )


def _sum_signed_counts(counts: DataFrame, group_columns: list[str]) -> DataFrame:
    return (
        counts.groupBy(*group_columns)
        .agg(F.sum("candidates").alias("candidates"))
        .where(F.col("candidates") != 0)
    )
