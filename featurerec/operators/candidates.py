"""Find items that share features, regardless of rank.

The operators with nested output collect an entire set into one row by design. For features with very many
items, prefer the operators with bounded row size: :func:`build_paged_index` and :func:`candidate_pairs`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.numbers import truncating_divide
from featurerec.functions.scoring import Scorer, count_term
from featurerec.matching.join import FeatureJoin
from featurerec.matching.tally import count_candidates
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import BLOCK


def count_items_per_feature(postings: DataFrame) -> DataFrame:
    """Return ``feature_id, holders``: the item count of every feature in use."""
    return postings.groupBy("feature_id").agg(F.count("*").alias("holders"))


def filter_postings_by_features(postings: DataFrame, features: DataFrame) -> DataFrame:
    """Return the postings whose ``feature_id`` appears in ``features``."""
    return lookup(
        postings, features.select("feature_id").distinct(), "feature_id", "left_semi"
    )


def inverted_index(postings: DataFrame) -> DataFrame:
    """Return ``feature_id, items``: the item ids of every feature in use, sorted ascending."""
    return postings.groupBy("feature_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("items")
    )


def build_paged_index(postings: DataFrame, page_size: int = 100) -> DataFrame:
    """Return ``feature_id, page, items``: the paginated inverted index, with pages numbered from 1."""
    if page_size < 1:
        raise ValueError("A page must have room for at least one item.")
    items_by_feature = Sequences.of(
        postings.select("feature_id", "item_id"), ["feature_id"], ["item_id"]
    )
    page = truncating_divide(F.col("earlier"), page_size) + 1
    pages = items_by_feature.sum_before("earlier", F.lit(1)).rows.groupBy(
        "feature_id", page.alias("page")
    )
    return pages.agg(F.sort_array(F.collect_list("item_id")).alias("items"))


def feature_peers(postings: DataFrame) -> DataFrame:
    """Return ``item_id, feature_id, peers``: the other items with the feature, sorted ascending; empty if none."""
    return _collect_related_items(postings, ["item_id", "feature_id"], "peers")


def related_items(postings: DataFrame) -> DataFrame:
    """Return ``item_id, related``: the union of the item's peers, sorted ascending; empty for an isolated item."""
    return _collect_related_items(postings, ["item_id"], "related")


def count_related(postings: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Return ``item_id, related_count``: the exact number of related items, without enumerating hot pairs.

    ``items`` holds the distinct ``item_id`` values to compute counts for. It defaults to all items with a feature.
    """
    # Ignoring ranks groups the items with hot features into far fewer cohorts.
    counts = count_candidates(
        postings.withColumn("feature_rank", F.lit(1)),
        Scorer({"score": count_term}),
        items,
    )
    query_items = postings if items is None else items
    with_isolated = counts.select("item_id", "candidates").union(
        query_items.select("item_id", F.lit(0))
    )
    return with_isolated.groupBy("item_id").agg(
        F.sum("candidates").alias("related_count")
    )


def candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return ``item_id, other_id`` for distinct items that share a feature, once in each direction."""
    return FeatureJoin.within(postings).scores().select("item_id", "other_id")


def _collect_related_items(
    postings: DataFrame, group_columns: list[str], output_column: str
) -> DataFrame:
    # Every posting joins to the block containing its own item, so isolated items keep their row.
    matched_ids = F.array_distinct(F.flatten(F.collect_list(f"{BLOCK}.other_id")))
    grouped = FeatureJoin.within(postings).gathered_blocks().groupBy(*group_columns)
    return grouped.agg(
        F.sort_array(F.array_remove(matched_ids, F.col("item_id"))).alias(output_column)
    )
