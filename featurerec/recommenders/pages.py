"""Post-processing of top-k lists for display: explanations, backfill, mutual pairs and new item placement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.features import KEY_FEATURES, rank_of, shared_ranks
from featurerec.functions.lists import LIST_LENGTH, order_key
from featurerec.functions.scoring import DEFAULT_WEIGHTS
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import search, top_matches
from featurerec.operators.candidates import filter_postings_by_features
from featurerec.operators.catalog import feature_postings
from featurerec.operators.changes import get_latest_changes
from featurerec.operators.ranking import collect_recommendations
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup

# Unroll scoring for feature lists up to this length: Spark compiles that, but interprets higher-order functions.
_SHORT_LIST = 2 * KEY_FEATURES


def explain_lists(
    lists: DataFrame, movies: DataFrame, feature_names: DataFrame
) -> DataFrame:
    """Add ``other_title``, the number of ``shared`` features, and the reason for each recommendation.

    The reason (``reason_id, reason_kind, reason_name``) is the shared feature that contributes the most points.
    Ties are broken by the feature's rank in the source item.
    """
    details = movies.select("item_id", "features", "title").distinct()
    with_features = lists.join(details.drop("title"), "item_id")
    pairs = lookup(
        with_features,
        details.toDF("other_id", "other_features", "other_title"),
        "other_id",
    )
    features = F.col("features")
    other_features = F.col("other_features")

    def reason_key(feature: Column, item_rank: Column, other_rank: Column) -> Column:
        points = DEFAULT_WEIGHTS.points(item_rank, other_rank)
        return F.struct(
            points.alias("points"),
            (-item_rank).alias("earliness"),
            feature.alias("feature_id"),
        )

    def reason_key_at(index: int) -> Column:
        feature = F.get(features, index)
        rank = F.lit(index + 1)
        is_first_match = F.when(
            F.array_contains(other_features, feature),
            rank_of(features, feature) == rank,
        )
        return F.when(
            is_first_match, reason_key(feature, rank, rank_of(other_features, feature))
        )

    is_short = F.array_size(features) <= _SHORT_LIST
    indices = range(_SHORT_LIST)
    fallback_keys = F.transform(
        shared_ranks(features, other_features),
        lambda x: reason_key(x.feature_id, x.item_rank, x.other_rank),
    )
    reason_keys = F.when(is_short, F.array(*map(reason_key_at, indices))).otherwise(
        fallback_keys
    )
    non_null_count = sum(
        F.get("merits", index).isNotNull().cast("int") for index in indices
    )
    explained = pairs.withColumn("merits", reason_keys).select(
        *lists.columns,
        "other_title",
        F.when(is_short, non_null_count).otherwise(F.size("merits")).alias("shared"),
        F.array_max("merits")["feature_id"].alias("reason_id"),
    )
    reasons = feature_names.select("feature_id", "kind", "name").toDF(
        "reason_id", "reason_kind", "reason_name"
    )
    return lookup(explained, reasons, "reason_id", "left").select(
        *explained.columns, "reason_kind", "reason_name"
    )


def backfill_lists(
    lists: DataFrame, catalog: DataFrame, popular_ids: list, length: int = LIST_LENGTH
) -> DataFrame:
    """Backfill each item's list from ``popular_ids``; ``length + 1`` ids are always enough.

    The output columns are ``item_id, position, other_id, score, source``. Backfilled entries have score 0 and
    source ``popular``; all other entries have source ``related``.
    """

    def build_entry(other_id: Column, score: Column, source: str) -> Column:
        return F.struct(
            other_id.alias("other_id"),
            score.cast("long").alias("score"),
            F.lit(source).alias("source"),
        )

    recs = F.coalesce("recs", F.array())
    id_type = catalog.schema["item_id"].dataType
    candidates = F.array(*(F.lit(item_id).cast(id_type) for item_id in popular_ids))
    backfill_ids = F.array_except(
        candidates, F.array_append(recs["other_id"], F.col("item_id"))
    )
    entries = F.concat(
        F.transform(
            recs, lambda rec: build_entry(rec["other_id"], rec["score"], "related")
        ),
        F.transform(
            backfill_ids, lambda other_id: build_entry(other_id, F.lit(0), "popular")
        ),
    )
    pages = catalog.select("item_id").join(
        collect_recommendations(lists), "item_id", "left"
    )
    exploded = pages.select(
        "item_id", F.posexplode(F.slice(entries, 1, length)).alias("index", "entry")
    )
    return exploded.select("item_id", (F.col("index") + 1).alias("position"), "entry.*")


def find_mutual_pairs(lists: DataFrame) -> DataFrame:
    """Return pairs that recommend each other, lower id first, with the score and position in both directions."""
    is_forward = F.col("item_id") < F.col("other_id")
    pairs = lists.groupBy(
        F.least("item_id", "other_id").alias("item_id"),
        F.greatest("item_id", "other_id").alias("other_id"),
    ).agg(
        F.max(F.when(is_forward, F.col("score"))).alias("score"),
        F.max(F.when(is_forward, F.col("position"))).alias("position"),
        F.max(F.when(~is_forward, F.col("score"))).alias("reverse_score"),
        F.max(F.when(~is_forward, F.col("position"))).alias("reverse_position"),
    )
    return pairs.dropna()


def get_new_items(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return catalog rows for the items that are inserted by ``changes`` and not subsequently deleted."""
    added = (
        get_latest_changes(changes)
        .where(~F.col("deleted"))
        .join(catalog, "item_id", "left_anti")
    )
    return added.select("item_id", "features")


def rank_new_items(
    catalog: DataFrame, new_items: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return ``new_id, item_id, score, position`` for each top-k list a new item would enter if added alone."""
    postings = materialize(feature_postings(catalog))
    new_postings = materialize(feature_postings(new_items))
    matching_postings = filter_postings_by_features(postings, new_postings)
    current_lists = materialize(
        top_matches(
            FeatureJoin.within(postings).restricted_to(matching_postings), length
        )
        .groupBy("item_id")
        .agg(
            F.collect_list(order_key(F.col("other_id"), F.col("score"))).alias(
                "incumbents"
            )
        )
    )

    def filter_to_top_k(pairs: DataFrame) -> DataFrame:
        new_key = order_key(F.col("other_id"), F.col("score"))
        num_ahead = F.zeroifnull(
            F.array_size(
                F.filter("incumbents", lambda current_key: current_key < new_key)
            )
        )
        ranked = pairs.join(current_lists, "item_id", "left").withColumn(
            "position", num_ahead + 1
        )
        return ranked.where(F.col("position") <= length).drop("incumbents")

    placements = search(FeatureJoin(matching_postings, new_postings), filter_to_top_k)
    return placements.select(
        F.col("other_id").alias("new_id"), "item_id", "score", "position"
    )
