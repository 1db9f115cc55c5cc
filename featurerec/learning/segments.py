"""Catalog segmentation using spherical k-means over feature sets.

Each item is a unit vector with equal weight on each of its features. Centroids have one dimension per
feature, so they are stored in a DataFrame and compared with items through a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from featurerec.analysis.feature_sets import distinct_sets, item_sets, set_entries
from featurerec.functions.chance import random_below, random_fraction
from featurerec.functions.lists import list_order
from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup, top_per_group

# The largest initial groups, up to this many per segment, are assigned round-robin; the rest are assigned randomly.
_SEED_GROUPS_PER_SEGMENT = 10
# A feature set dominates a segment if it accounts for more than this fraction of the segment's items.
_DOMINANT_SHARE = 0.25
# Cosine similarities within this tolerance are treated as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments and centroids.

    ``members`` has ``item_id, segment, similarity``; ``centers`` has ``segment, feature_id, weight``.
    A centroid is the mean of its members' vectors, and ``similarity`` is an item's cosine similarity to its centroid.
    """

    members: DataFrame
    centers: DataFrame


def learn_segments(
    catalog: DataFrame,
    segments: int = 20,
    tolerance: float = 0.02,
    max_passes: int = 50,
    seed: int = 42,
) -> Segmentation:
    """Run k-means until the fraction of items closer to another centroid is at most ``tolerance``.

    No segment stays empty while another has two distinct feature sets. With three or more segments, none contains
    over half of the items, unless a single feature set does. Raises ``RuntimeError`` if the clustering does not
    converge within ``max_passes``.
    """
    if segments < 1 or max_passes < 1:
        raise ValueError("The numbers of segments and passes must be positive.")
    sum_checkpointer = IterationCheckpointer()
    fit_checkpointer = IterationCheckpointer()
    assignments = materialize(
        _initialize_segments(materialize(distinct_sets(catalog)), segments, seed)
    )
    similarity = F.col("cosines")[F.col("segment")]
    has_closer_centroid = F.array_max("cosines") > similarity + _TIE_TOLERANCE
    next_segment = F.when(has_closer_centroid, _nearest_segment()).otherwise(
        F.col("segment")
    )
    fit_columns = {"similarity": similarity, "next_segment": next_segment}
    is_reassigned = F.col("next_segment") != F.col("segment")
    for iteration in range(max_passes):
        assignments = _rebalance_segments(assignments, segments, seed + iteration)
        sums = sum_checkpointer.advance(_vector_sums(assignments))
        with_cosines = assignments.join(
            _cosine_similarities(assignments, sums, segments), "set_id"
        )
        fitted = fit_checkpointer.advance(
            with_cosines.withColumns(fit_columns).drop("cosines")
        )
        reassigned_fraction = (
            fitted.agg(
                F.sum(F.when(is_reassigned, F.col("copies"))) / F.sum("copies")
            ).first()[0]
            or 0
        )
        if reassigned_fraction <= tolerance:
            break
        assignments = fitted.withColumn("segment", F.col("next_segment")).drop(
            *fit_columns
        )
    else:
        raise RuntimeError(
            f"After {max_passes} passes, {reassigned_fraction:.1%} of the items are nearer to another center."
        )
    members = lookup(item_sets(catalog), fitted, "feature_set")
    sizes = fitted.groupBy("segment").agg(F.sum("copies").alias("divisor"))
    return Segmentation(
        members.select("item_id", "segment", "similarity"), _scale_vectors(sums, sizes)
    )


def assign_segments(catalog: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign new items to the nearest of the fitted ``centroids`` and return ``item_id, segment, similarity``."""
    segments = (centroids.agg(F.max("segment")).first()[0] or 0) + 1
    cosines = _cosine_similarities(
        item_sets(catalog).withColumnRenamed("item_id", "set_id"), centroids, segments
    )
    return cosines.select(
        F.col("set_id").alias("item_id"),
        _nearest_segment().alias("segment"),
        F.array_max("cosines").alias("similarity"),
    )


def _initialize_segments(
    feature_sets: DataFrame, segments: int, seed: int
) -> DataFrame:
    """Assign initial segments, grouping feature sets by their most frequent feature.

    Features frequent enough to produce an oversized segment on their own are skipped.
    """
    max_frequency = 2 * (feature_sets.agg(F.sum("copies")).first()[0] or 0) / segments
    eligible = set_entries(feature_sets).where(F.col("holders") <= max_frequency)
    top_features = materialize(
        top_per_group(eligible, ["set_id"], list_order("holders", "feature_id"), 1)
    )
    groups = top_features.groupBy("feature_id").agg(F.sum("copies").alias("items"))
    largest_groups = groups.orderBy(*list_order("items", "feature_id")).take(
        _SEED_GROUPS_PER_SEGMENT * segments
    )
    seed_features = F.lit([row["feature_id"] for row in largest_groups]).cast(
        feature_sets.schema["feature_set"].dataType
    )
    group_rank = F.array_position(seed_features, F.col("feature_id"))
    random_segment = random_below(
        F.lit(segments),
        seed,
        "feature_id",
        F.when(F.isnull("feature_id"), F.col("set_id")),
    )
    segment = (
        F.when(group_rank > 0, (group_rank - 1) % segments)
        .otherwise(random_segment)
        .cast("int")
    )
    with_top_feature = feature_sets.join(
        top_features.select("set_id", "feature_id"), "set_id", "left"
    )
    return with_top_feature.select(*feature_sets.columns, segment.alias("segment"))


def _rebalance_segments(assignments: DataFrame, segments: int, seed: int) -> DataFrame:
    """Split the largest segments until none is empty or oversized.

    A dominant feature set moves to its own segment, since a random split would be heavily skewed.
    Otherwise the feature sets are distributed randomly.
    """
    split_key = random_fraction(seed, "set_id")
    aggregations = {
        "items": F.sum("copies"),
        "sets": F.count("*"),
        "heaviest": F.max("copies"),
    }
    aggregations |= {
        "low": F.min(split_key),
        "high": F.max(split_key),
        "heaviest_id": F.max(F.struct("copies", "set_id"))["set_id"],
    }
    while True:
        stats_df = assignments.groupBy("segment").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        segment_stats = {row["segment"]: row for row in stats_df.collect()}
        if not (split_plan := _plan_segment_splits(segment_stats, segments)):
            return assignments
        new_segment = F.col("segment")
        for segment, targets in split_plan.items():
            stats = segment_stats[segment]
            if stats["heaviest"] > _DOMINANT_SHARE * stats["items"]:
                bucket = F.when(F.col("set_id") == stats["heaviest_id"], 2).otherwise(1)
            else:
                bucket = F.width_bucket(
                    split_key,
                    F.lit(stats["low"]),
                    F.lit(stats["high"]),
                    F.lit(len(targets)),
                )
            target = F.element_at(
                F.lit(targets), F.least(bucket, F.lit(len(targets))).cast("int")
            )
            new_segment = F.when(F.col("segment") == segment, target).otherwise(
                new_segment
            )
        assignments = assignments.withColumn("segment", new_segment)


def _plan_segment_splits(stats: dict[int, Row], segments: int) -> dict[int, list[int]]:
    """Map each segment that must be split or merged to the target segments for its feature sets."""
    by_size = sorted(stats, key=lambda segment: (stats[segment]["items"], segment))
    half_total = sum(row["items"] for row in stats.values()) / 2
    if (
        len(stats) == segments > 2
        and stats[by_size[-1]]["heaviest"] <= half_total < stats[by_size[-1]]["items"]
    ):
        smallest, next_smallest, *_, largest = by_size
        return {smallest: [next_smallest], largest: [largest, smallest]}

    split_plan = {segment: [segment] for segment in by_size}
    for empty_segment in sorted(set(range(segments)) - set(stats)):
        if splittable := [
            segment
            for segment in by_size
            if stats[segment]["sets"] > len(split_plan[segment])
        ]:
            split_plan[
                max(
                    splittable,
                    key=lambda segment: stats[segment]["items"]
                    / len(split_plan[segment]),
                )
            ].append(empty_segment)
    return {
        segment: targets for segment, targets in split_plan.items() if len(targets) > 1
    }


def _explode_coordinates(feature_sets: DataFrame) -> DataFrame:
    coordinate = (1 / F.sqrt(F.size("feature_set"))).alias("coordinate")
    return feature_sets.select(
        "*", coordinate, F.explode("feature_set").alias("feature_id")
    )


def _vector_sums(assignments: DataFrame) -> DataFrame:
    """Sum each segment's vectors into ``segment, feature_id, weight``. The sum has the direction of the centroid."""
    weight = F.sum(F.col("coordinate") * F.col("copies"))
    return (
        _explode_coordinates(assignments)
        .groupBy("segment", "feature_id")
        .agg(weight.alias("weight"))
    )


def _scale_vectors(vectors: DataFrame, divisors: DataFrame) -> DataFrame:
    """Divide each segment's vector by its ``divisor``. ``divisors`` has one row per segment."""
    with_divisor = vectors.join(F.broadcast(divisors), "segment")
    return with_divisor.select(
        "segment", "feature_id", (F.col("weight") / F.col("divisor")).alias("weight")
    )


def _cosine_similarities(
    feature_sets: DataFrame, centroids: DataFrame, segments: int
) -> DataFrame:
    """Return ``set_id, cosines``, where ``cosines`` holds the cosine similarity to each segment's centroid.

    Normalization is deferred until after the shuffle, because the raw sums have low cardinality and compress well.
    """
    centroid_norms = dict(
        centroids.groupBy("segment").agg(F.sqrt(F.sum(F.col("weight") ** 2))).collect()
    )
    divisors = F.lit([centroid_norms.get(segment, 1.0) for segment in range(segments)])
    entries = feature_sets.select(
        "set_id",
        F.size("feature_set").alias("size"),
        F.explode("feature_set").alias("feature_id"),
    )
    weights = lookup(
        entries,
        centroids.select("segment", "feature_id", "weight"),
        "feature_id",
        "left",
    )
    sums_sql = ", ".join(
        f"sum(if(segment = {segment}, weight, 0))" for segment in range(segments)
    )
    summed = weights.groupBy("set_id").agg(
        F.expr(f"array({sums_sql})").alias("sums"), F.sqrt(F.max("size")).alias("norm")
    )
    cosines = F.zip_with(
        "sums", divisors, lambda total, divisor: total / divisor / F.col("norm")
    )
    return summed.select("set_id", cosines.alias("cosines"))


def _nearest_segment() -> Column:
    return (F.array_position("cosines", F.array_max("cosines")) - 1).cast("int")
