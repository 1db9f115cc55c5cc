"""Find each cohort's top far candidates without enumerating the pairs of a hot feature.

When a ranking is truncated, the first entry past the limit is kept as a *cutoff marker*. It is sorted like
any other entry and gives an upper bound on the scores of the omitted candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import list_order
from featurerec.matching.cohorts import (
    HotFeatureSplit,
    explode_profile_subsets,
    profile_sums,
)
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup, top_per_group
from featurerec.plans.tiles import tiled_join

CUTOFF_MARKER = "_cut"


def build_shortlist(split: HotFeatureSplit, depth: int) -> DataFrame:
    """Return up to ``depth`` entries and one cutoff marker per left cohort, ranked by hot features only.

    The columns are ``cohort, other_id, other_profile`` and the marker flag. Scoring the cohort's profile
    against ``other_profile`` gives an entry's score, or a marker's upper bound.
    """
    direct_pairs = split.direct_cohort_pairs().select(
        "cohort", "other_id", "score", F.lit(False).alias(CUTOFF_MARKER)
    )
    top_cohorts = lookup(
        _truncate_with_marker(direct_pairs, ["cohort"], depth),
        _as_right_cohorts(split.offered.cohorts),
        "other_id",
    )
    if split.needs_parts:
        subset_pairs = _top_cohorts_per_subset(split, depth).select(
            *top_cohorts.columns
        )
        top_cohorts = _truncate_with_marker(
            top_cohorts.union(subset_pairs), ["cohort"], depth
        )

    first_members = top_per_group(
        split.offered.members, ["cohort"], ["item_id"], depth + 1
    ).select(
        F.col("cohort").alias("other_cohort"),
        F.lit(False).alias(CUTOFF_MARKER),
        F.col("item_id").alias("member"),
    )
    entries = lookup(
        top_cohorts, first_members, ["other_cohort", CUTOFF_MARKER], "left"
    )
    entries = _truncate_with_marker(
        entries.withColumn("other_id", F.coalesce("member", "other_id")),
        ["cohort"],
        depth,
    )

    running_window = (
        Window.partitionBy("cohort")
        .orderBy(*list_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_marker_count = entries.withColumn(
        "cuts", F.count_if(CUTOFF_MARKER).over(running_window)
    )
    with_first_marker = with_marker_count.where(
        ~F.col(CUTOFF_MARKER) | (F.col("cuts") == 1)
    )
    return with_first_marker.select(
        "cohort", "other_id", "other_profile", CUTOFF_MARKER
    )


def _top_cohorts_per_subset(split: HotFeatureSplit, depth: int) -> DataFrame:
    """Return the top-scoring right cohorts for each subset (``part``) of each left profile.

    A cohort omitted for the exact subset it shares with a query ranks no higher than that subset's
    marker. Markers are therefore scored on the subset only, while regular entries get their full score.
    """
    first_cohorts = _as_right_cohorts(
        top_per_group(
            explode_profile_subsets(split.offered.cohorts),
            ["part"],
            ["first_id"],
            depth + 1,
        )
    )
    left_subsets = explode_profile_subsets(split.asking.cohorts)
    distinct_subsets = materialize(
        left_subsets.select("part_features", "part").distinct()
    )
    subset_scores = _scored(
        split,
        tiled_join(distinct_subsets, materialize(first_cohorts), "part_features"),
        "part",
        "other_part",
    )
    top_per_subset = _truncate_with_marker(
        subset_scores.withColumn(CUTOFF_MARKER, F.lit(False)), ["part"], depth
    ).select(
        "part",
        "other_id",
        "other_cohort",
        F.when(F.col(CUTOFF_MARKER), F.col("other_part"))
        .otherwise(F.col("other_profile"))
        .alias("other_profile"),
        CUTOFF_MARKER,
    )
    candidates = lookup(
        left_subsets.select("cohort", "profile", "part"), top_per_subset, "part"
    )
    # A cohort that shares a larger subset is either returned for that subset or bounded by its marker.
    shared_feature_count = F.size(
        F.array_intersect("profile.feature_id", "other_profile.feature_id")
    )
    return _scored(
        split,
        candidates.where(shared_feature_count == F.size("part")),
        "profile",
        "other_profile",
    )


def _as_right_cohorts(cohorts: DataFrame) -> DataFrame:
    column_mapping = {
        "first_id": "other_id",
        "cohort": "other_cohort",
        "profile": "other_profile",
        "part": "other_part",
    }
    return cohorts.drop("size", "position").withColumnsRenamed(column_mapping)


def _scored(
    split: HotFeatureSplit, pairs: DataFrame, profile: str, other_profile: str
) -> DataFrame:
    sums = profile_sums(split.join.scorer, F.col(profile), F.col(other_profile))
    return split.join.with_score(pairs.withColumns(sums))


def _truncate_with_marker(
    entries: DataFrame, group_columns: Sequence[str], depth: int
) -> DataFrame:
    """Keep each group's top ``depth`` regular entries, the next as a cutoff marker, and its top existing markers."""
    top_entries = top_per_group(
        entries, [*group_columns, CUTOFF_MARKER], list_order(), depth + 1
    )
    return top_entries.withColumn(
        CUTOFF_MARKER, F.col(CUTOFF_MARKER) | (F.col("position") > depth)
    ).drop("position")
