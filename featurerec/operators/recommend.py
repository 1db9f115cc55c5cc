"""High-level entry points for generating recommendations from a catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH, collect_recs
from featurerec.functions.scoring import DEFAULT_WEIGHTS, Weights, plain_scorer
from featurerec.functions.text import format_line
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.catalog import feature_postings
from featurerec.operators.spelling import spell_lists


def recommend(catalog: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return the full ``recs`` list for every item that shares a feature with another item."""
    return build_full_lists(_self_join(catalog, weights))


def recommend_all(catalog: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Return the full ``recs`` list for every item that has a feature. Items with no matches get an empty list."""
    return build_full_lists(_self_join(catalog, weights), keep_isolated=True)


def build_full_lists(join: FeatureJoin, keep_isolated: bool = False) -> DataFrame:
    """Return the key columns and the full ``recs`` list for each query in the join."""
    return (
        _score_pairs(join, keep_isolated)
        .groupBy(*join.key)
        .agg(collect_recs(join.is_other()))
    )


def recommendation_lines(
    catalog: DataFrame, keep_isolated: bool = False, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return ``item_id, value``, with each item's full recommendation list formatted as a line of text.

    Matches stay in arrays throughout, which is several times faster than exploding them into rows.
    """
    formatted_recs = spell_lists(
        _self_join(catalog, weights).match_arrays(), keep_isolated
    )
    return formatted_recs.select(
        "item_id", format_line(F.col("item_id"), F.array("entries")).alias("value")
    )


def top_recommendations(
    catalog: DataFrame, length: int = LIST_LENGTH, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top ``length`` recommendations per item as ``item_id, other_id, score, position``.

    Unlike computing full lists, this scales linearly with catalog size regardless of feature frequency.
    """
    return top_matches(_self_join(catalog, weights), length)


def _self_join(catalog: DataFrame, weights: Weights) -> FeatureJoin:
    return FeatureJoin.within(feature_postings(catalog), plain_scorer(weights))


def _score_pairs(join: FeatureJoin, keep_isolated: bool) -> DataFrame:
    # Self-matches are never recommended, but they ensure isolated items still get a row after grouping.
    return join.sums(join.matches()) if keep_isolated else join.scores()
