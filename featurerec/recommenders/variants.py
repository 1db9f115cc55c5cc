"""Top-k list variants with different feature filters, feature weights and candidate eligibility rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH, list_order
from featurerec.functions.numbers import bit_length, truncating_divide
from featurerec.functions.scoring import WEIGHTED_SCORER
from featurerec.matching.cohorts import split_by_fanout
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.candidates import count_items_per_feature
from featurerec.operators.catalog import feature_postings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup, top_per_group, with_group_size

OTHER_KIND = "other"


def find_common_features(postings: DataFrame, max_items: int) -> DataFrame:
    """Return ``feature_id, holders`` for features that appear in more than ``max_items`` items."""
    return count_items_per_feature(postings).where(F.col("holders") > max_items)


def top_without_features(
    postings: DataFrame, ignored: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return top-k lists that exclude the ``ignored`` features from matching, leaving other ranks unchanged."""
    remaining = lookup(
        postings, ignored.select("feature_id"), "feature_id", "left_anti"
    )
    return top_matches(FeatureJoin.within(remaining), length)


def top_by_rarity(postings: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Return top-k lists with each feature's points scaled by the IDF weight ``1 + floor(log2(items / holders))``."""
    with_counts = materialize(with_group_size(postings, "feature_id", "holders"))
    num_items = with_counts.select("item_id").distinct().count()
    weighted = with_counts.withColumn(
        "weight", bit_length(truncating_divide(num_items, F.col("holders")))
    ).drop("holders")
    return top_matches(FeatureJoin.within(weighted, WEIGHTED_SCORER), length)


def with_kind(df: DataFrame, feature_names: DataFrame) -> DataFrame:
    """Add the lower-case, trimmed ``kind`` of each row's ``feature_id``, defaulting to ``other``."""
    joined = lookup(
        df,
        feature_names.select(
            "feature_id", _normalize_kind(F.col("kind")).alias("kind")
        ),
        "feature_id",
        "left",
    )
    return joined.fillna({"kind": OTHER_KIND})


def top_by_kind(
    postings: DataFrame, feature_names: DataFrame, length: int = 3
) -> DataFrame:
    """Return a top-k list per ``item_id`` and feature ``kind``, scored only on features of that kind."""
    query_postings = materialize(with_kind(postings, feature_names))
    lists = top_matches(
        FeatureJoin(query_postings, query_postings.drop("kind")), length
    )
    return lists.select("item_id", "kind", "other_id", "score", "position")


def top_in_same_era(
    movies: DataFrame, max_years_apart: int = 5, length: int = LIST_LENGTH
) -> DataFrame:
    """Return top-k lists of items with a positive ``release_year`` within ``max_years_apart`` of the source item's."""
    year = F.col("year")
    with_year = movies.select(
        "item_id", "features", F.col("release_year").cast("long").alias("year")
    ).where(year > 0)
    regular, hot = split_by_fanout(
        FeatureJoin.within(feature_postings(with_year.distinct(), ["item_id", "year"]))
    )
    is_eligible = regular.is_other() & (
        F.abs(year - F.col("other_year")) <= max_years_apart
    )
    scores = [
        regular.sums(regular.matches(year.alias("other_year")).where(is_eligible))
    ]
    if hot is not None:
        scores.append(_top_per_year(hot, max_years_apart, length).drop("position"))
    lists = (
        top_per_group(pairs.drop("year"), ["item_id"], list_order(), length)
        for pairs in scores
    )
    return reduce(DataFrame.unionByName, lists)


def _top_per_year(join: FeatureJoin, max_years_apart: int, length: int) -> DataFrame:
    """Return a top-k list for each source item and each eligible ``year``.

    The year is added to the join key, so ineligible pairs are never generated and cannot displace
    eligible ones from a shortlist.
    """
    eligible_years = F.explode(
        F.sequence(F.col("year") - max_years_apart, F.col("year") + max_years_apart)
    )
    join_key = F.struct("feature_id", "year")
    query_postings = (
        materialize(join.asking)
        .withColumn("year", eligible_years)
        .withColumn("feature_id", join_key)
    )
    return top_matches(
        FeatureJoin(
            query_postings, join.offered.withColumn("feature_id", join_key).drop("year")
        ),
        length,
    )


def _normalize_kind(kind: Column) -> Column:
    return F.nullif(F.lower(F.trim(kind)), F.lit(""))
