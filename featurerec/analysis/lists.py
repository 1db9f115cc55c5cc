"""Aggregate reports on recommendation lists: score distribution, item exposure and sensitivity to weights."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH, list_order
from featurerec.functions.scoring import (
    DEFAULT_WEIGHTS,
    Scorer,
    Weights,
    plain_scorer,
    points_term,
)
from featurerec.matching.cohorts import split_by_fanout, split_hot_features
from featurerec.matching.contenders import prune_top_k_matches
from featurerec.matching.join import FeatureJoin
from featurerec.matching.positions import compute_best_positions
from featurerec.matching.search import top_matches
from featurerec.matching.tally import count_candidates
from featurerec.operators.candidates import count_related
from featurerec.operators.catalog import feature_postings
from featurerec.operators.ranking import rank_recommendations
from featurerec.plans.skew import top_per_group

WEIGHT_VARIANTS = {
    "no_gap": Weights(gap=0),
    "double_gap": Weights(gap=2),
    "flat_rank": Weights(rank=0),
    "count_only": Weights(base=1, rank=0, gap=0),
}


def score_distribution(
    postings: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the ``score, pairs`` histogram, with ``pairs_kept`` and ``movies_served`` at each score threshold."""
    is_best = F.col("score") == F.max("score").over(Window.partitionBy("item_id"))
    by_score = (
        count_candidates(postings, plain_scorer(weights))
        .withColumn("is_best", is_best)
        .groupBy("score")
        .agg(F.sum("candidates").alias("pairs"), F.count_if("is_best").alias("best_of"))
    )
    # A global window is safe: the number of distinct scores depends on the longest feature list, not catalog size.
    cumulative_window = Window.orderBy(F.desc("score"))
    return by_score.select(
        "score",
        "pairs",
        F.sum("pairs").over(cumulative_window).alias("pairs_kept"),
        F.sum("best_of").over(cumulative_window).alias("movies_served"),
    )


def recommendation_exposure(catalog: DataFrame) -> DataFrame:
    """Return how often each item is recommended (``in_lists, in_top_ten, in_first``) and its ``best_position``."""
    join = FeatureJoin.within(feature_postings(catalog))
    split = split_hot_features(join)
    if split is None:
        exposure = _aggregate_exposure(rank_recommendations(join.scores()))
    else:
        # Lists for hot source items are truncated to ten entries here, so in_lists and best_position are computed
        # separately. Matching is symmetric, so an item appears in as many lists as its own list has entries.
        entries = rank_recommendations(split.plain_askers.scores()).unionByName(
            top_matches(split.hot_askers)
        )
        exposure = (
            count_related(join.offered)
            .withColumnRenamed("related_count", "in_lists")
            .join(_aggregate_exposure(entries).drop("in_lists"), "item_id", "left")
            .join(
                compute_best_positions(split).withColumnRenamed(
                    "best_position", "in_hot_list"
                ),
                "item_id",
                "left",
            )
            .withColumn("best_position", F.least("best_position", "in_hot_list"))
        )
    count_cols = ["in_lists", "in_top_ten", "in_first"]
    all_items = catalog.select("item_id").join(exposure, "item_id", "left")
    return all_items.fillna(0, count_cols).select(
        "item_id", *count_cols, "best_position"
    )


def compare_weights(
    postings: DataFrame,
    variants: Mapping[str, Weights] = WEIGHT_VARIANTS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compare the top-k lists for each ``variant`` with the baseline lists from the default weights.

    ``same_first`` counts the ``lists`` with the same top item as the baseline. ``same_entries`` counts the
    ``entries`` that also appear in the baseline list.
    """
    baseline_position = F.when(F.isnull("variant"), F.col("position"))
    is_first = F.col("position") == 1
    agreement = (
        _top_lists_by_variant(postings, {None: DEFAULT_WEIGHTS, **variants}, length)
        .withColumn(
            "standard_position",
            F.max(baseline_position).over(Window.partitionBy("item_id", "other_id")),
        )
        .groupBy("variant")
        .agg(
            F.count_if(is_first).alias("lists"),
            F.count_if(is_first & (F.col("standard_position") == 1)).alias(
                "same_first"
            ),
            F.count("*").alias("entries"),
            F.count("standard_position").alias("same_entries"),
        )
    )
    variant_names = postings.sparkSession.range(1).select(
        F.explode(F.lit(list(variants))).alias("variant")
    )
    return variant_names.join(agreement, "variant", "left").fillna(0)


def _aggregate_exposure(entries: DataFrame) -> DataFrame:
    return entries.groupBy(F.col("other_id").alias("item_id")).agg(
        F.count("*").alias("in_lists"),
        F.count_if(F.col("position") <= LIST_LENGTH).alias("in_top_ten"),
        F.count_if(F.col("position") == 1).alias("in_first"),
        F.min("position").alias("best_position"),
    )


def _top_lists_by_variant(
    postings: DataFrame, variants: Mapping[str | None, Weights], length: int
) -> DataFrame:
    """Return the top-k lists for each ``variant``. Low-fanout pairs are scored for all variants in one pass."""
    terms = {
        f"score_{index}": points_term(weights)
        for index, weights in enumerate(variants.values())
    }
    low_fanout_join, hot_join = split_by_fanout(
        FeatureJoin.within(postings, Scorer(terms))
    )
    # Among pairs that match on the same single feature, only the sign of the gap weight affects the order.
    gap_signs = sorted(
        {(weights.gap > 0) - (weights.gap < 0) for weights in variants.values()}
    )
    order_terms = [points_term(Weights(gap=sign)) for sign in gap_signs]
    sums = low_fanout_join.sums(
        prune_top_k_matches(low_fanout_join, length, order_terms)
    )
    scores = sums.select(
        "item_id", "other_id", F.posexplode(F.array(*terms)).alias("number", "score")
    )
    top_recs = top_per_group(scores, ["item_id", "number"], list_order(), length)

    def variant_term(posting: Column, other_rank: Column) -> Column:
        return F.array(*(term(posting, other_rank) for term in terms.values()))[
            posting["choice"]
        ]

    if hot_join is not None:
        # Replicate the postings of items with a hot feature so that each variant is queried separately.
        source_postings = hot_join.asking.withColumn(
            "number", F.explode(F.lit(list(range(len(variants)))))
        )
        scorer = Scorer({"score": variant_term}, inputs=("choice",))
        variant_join = FeatureJoin(
            source_postings.withColumn("choice", F.col("number")), postings, scorer
        )
        top_recs = top_recs.unionByName(top_matches(variant_join, length))
    return top_recs.withColumn("variant", F.lit(list(variants))[F.col("number")])
