"""Hybrid scoring that adds audience overlap to the feature score, so items with no shared feature can still match."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH
from featurerec.functions.numbers import truncating_divide
from featurerec.functions.scoring import Scorer, points_term
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.catalog import feature_postings
from featurerec.plans import settings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import FanOut
from featurerec.recommenders.viewers import liked_items, with_audience

# The bonus for identical audiences, which equals the score for identical features.
MAX_BONUS = 45


def blend_with_co_likes(
    catalog: DataFrame,
    likes: DataFrame,
    length: int = LIST_LENGTH,
    max_bonus: int = MAX_BONUS,
) -> DataFrame:
    """Return top-k lists ranked by ``score`` plus ``bonus`` (``max_bonus`` times the audiences' Jaccard index).

    Each viewer is encoded as an extra feature of the items they liked, with the item's audience size
    stored as its rank. A single search then covers both kinds of overlap, and a viewer who likes nearly
    everything is handled like any other hot feature.
    """

    def feature_key(id_column: str, is_viewer: bool) -> Column:
        return F.struct(
            F.col(id_column).alias("id"), F.lit(is_viewer).alias("is_viewer")
        ).alias("feature_id")

    # Both uses of the likes are in one plan, so they share the scan and the deduplication shuffle.
    items = materialize(catalog.select("item_id", "features"))
    liked = lookup(
        liked_items(likes), with_audience(items.select("item_id"), likes), "item_id"
    )
    viewers = liked.select(
        "item_id", feature_key("viewer_id", True), F.col("audience").cast("int")
    )
    features = feature_postings(items).select(
        "item_id", feature_key("feature_id", False), "feature_rank"
    )
    matches = _top_blended_matches(
        materialize(features.union(viewers)), _blended_scorer(max_bonus), length
    )
    bonus = F.col("score") - F.col("points")
    return matches.select(
        "item_id",
        "other_id",
        F.col("points").alias("score"),
        bonus.alias("bonus"),
        "position",
    )


def _top_blended_matches(postings: DataFrame, scorer: Scorer, length: int) -> DataFrame:
    """Return each item's top matches, isolating hot items that have too many viewers to aggregate in one task."""
    is_viewer = F.col("feature_id.is_viewer")
    in_large_audience = is_viewer & (
        F.col("feature_rank") > settings.tile_rows(postings.sparkSession)
    )
    # Materialize the hot items so Spark knows the table is small and excludes them without shuffling the postings.
    hot_items = materialize(
        postings.where(in_large_audience).select("item_id").distinct()
    )
    if hot_items.isEmpty():
        fan_out = FanOut.measure(postings, postings, "feature_id", store=True)
        return top_matches(
            FeatureJoin(postings, postings, scorer, measured=fan_out), length
        )

    # The filter lets the scan skip the viewer postings of all other items.
    skew_join = FeatureJoin(
        postings.where(~is_viewer | in_large_audience),
        postings,
        scorer,
        uneven_askers=True,
    )
    hot = materialize(skew_join.restricted_to(hot_items).asking)
    regular = lookup(postings, hot_items, "item_id", "left_anti")
    fan_out = FanOut.measure(hot, postings, "feature_id", store=True)
    matches = top_matches(
        FeatureJoin(regular, postings, scorer, measured=fan_out.for_the_rest(regular)),
        length,
    )
    return matches.unionByName(
        top_matches(replace(skew_join, asking=hot, measured=fan_out), length)
    )


def _blended_scorer(max_bonus: int) -> Scorer:
    def is_viewer(posting: Column) -> Column:
        return posting["feature_id"]["is_viewer"]

    def sum_audience_sizes(posting: Column, other_size: Column) -> Column:
        return F.when(
            is_viewer(posting), posting["feature_rank"].cast("long") + other_size
        ).otherwise(0)

    def total_score() -> Column:
        # Every common viewer contributed the sum of both audience sizes.
        overlap = F.col("common_viewers")
        union_size = truncating_divide(F.col("audience_sizes"), overlap) - overlap
        return F.col("points") + F.when(
            overlap > 0, truncating_divide(max_bonus * overlap, union_size)
        ).otherwise(0)

    terms = {
        "points": lambda posting, rank: F.when(is_viewer(posting), 0).otherwise(
            points_term()(posting, rank)
        ),
        "common_viewers": lambda posting, _: is_viewer(posting).cast("int"),
        "audience_sizes": sum_audience_sizes,
    }
    return Scorer(terms, total=total_score)
