"""Score item pairs: either all pairs that share a feature or a given set of pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import collect_recs
from featurerec.functions.scoring import (
    DEFAULT_WEIGHTS,
    Scorer,
    Weights,
    count_term,
    pair_score,
    plain_scorer,
    points_term,
)
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import search_by_threshold
from featurerec.plans.skew import lookup

# The score for two items having the same first and second features.
STRONG_SCORE = 24


def shared_features(
    postings: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Break down each score by shared feature: ``item_id, other_id, feature_id, item_rank, other_rank, points``."""
    join = FeatureJoin.within(postings)
    matches = join.matches().where(join.is_other())
    return matches.select(
        "item_id",
        "other_id",
        "feature_id",
        F.col("feature_rank").alias("item_rank"),
        "other_rank",
        weights.points(F.col("feature_rank"), F.col("other_rank")).alias("points"),
    )


def score_candidates(
    postings: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score all pairs of distinct items that share a feature, in both directions."""
    return FeatureJoin.within(postings, plain_scorer(weights)).scores()


def find_strong_matches(
    postings: DataFrame,
    threshold: int = STRONG_SCORE,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the pairs that score at least ``threshold``, with their number of ``shared`` features."""
    scorer = Scorer({"score": points_term(weights), "shared": count_term})
    strong_matches = search_by_threshold(
        FeatureJoin.within(postings, scorer), threshold
    )
    return strong_matches.select(
        "item_id", "other_id", "score", F.col("shared").cast("int")
    )


def score_peers(postings: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return ``item_id, feature_id, recs``, ranking the other items with that feature (empty if there are none).

    Each entry holds the pair's total score, not just this feature's contribution.
    """
    join = FeatureJoin.within(postings)
    points = weights.points(F.col("feature_rank"), F.col("other_rank"))
    scored = join.matches().withColumn(
        "score", F.sum(points).over(Window.partitionBy("item_id", "other_id"))
    )
    return scored.groupBy("item_id", "feature_id").agg(collect_recs(join.is_other()))


def with_pair_features(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``features`` and ``other_features`` to pairs. Each is null if and only if its item is not in the catalog."""
    item_features = catalog.select(
        "item_id", F.coalesce("features", F.array()).alias("features")
    )
    with_features = lookup(pairs, item_features, "item_id", "left")
    return lookup(
        with_features,
        item_features.toDF("other_id", "other_features"),
        "other_id",
        "left",
    )


def score_if_known(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the score expression for rows from :func:`with_pair_features`; null if either item is unknown."""
    features = F.col("features")
    other_features = F.col("other_features")
    return F.when(
        features.isNotNull() & other_features.isNotNull(),
        pair_score(features, other_features, weights),
    )


def score_pairs(
    pairs: DataFrame, catalog: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``score`` to ``item_id, other_id`` rows: 0 if no features are shared, null if either item is unknown."""
    return with_pair_features(pairs, catalog).select(
        *pairs.columns, score_if_known(weights).alias("score")
    )
