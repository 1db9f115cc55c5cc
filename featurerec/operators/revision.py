"""Revise a catalog's manually curated feature lists using a second source or viewer likes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.features import KEY_FEATURES, top_ranked_features
from featurerec.operators.catalog import feature_postings, load_catalog
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup

MISMATCH_STATUSES = ("reordered", "different")


def reconcile_catalogs(
    catalog: DataFrame, credits_catalog: DataFrame, arity: int = KEY_FEATURES
) -> DataFrame:
    """Compare and merge each item's top ``arity`` features from two catalogs.

    Returns ``item_id, status, shared, features, catalog_features, credited_features`` for each item with a feature
    in either catalog. The status is ``catalog_only``, ``credits_only``, ``same``, ``reordered`` or
    ``different``, and ``shared`` counts the features in both lists. ``features`` is ranked by Borda count: each
    list gives ``arity`` votes to its first feature and one fewer per position. Ties follow the order in ``catalog``.
    """

    def select_top_features(source: DataFrame, name: str) -> DataFrame:
        return source.select(
            "item_id", top_ranked_features(F.col("features"), arity).alias(name)
        ).where(F.size(name) > 0)

    feature_cols = ("catalog_features", "credited_features")
    catalog_features, credited_features = map(F.col, feature_cols)
    joined = select_top_features(catalog, feature_cols[0]).join(
        select_top_features(credits_catalog, feature_cols[1]), "item_id", "full"
    )
    status = (
        F.when(F.size(credited_features) == 0, "catalog_only")
        .when(F.size(catalog_features) == 0, "credits_only")
        .when(catalog_features == credited_features, "same")
        .when(
            F.sort_array(catalog_features) == F.sort_array(credited_features),
            "reordered",
        )
        .otherwise("different")
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in feature_cols}
    ).select(
        "item_id",
        status.alias("status"),
        F.size(F.array_intersect(catalog_features, credited_features)).alias("shared"),
        _merge_features_by_vote(catalog_features, credited_features, arity).alias(
            "features"
        ),
        *feature_cols,
    )


def rank_by_followers(catalog: DataFrame, likes: DataFrame) -> DataFrame:
    """Rerank each item's features by follower count, returning ``item_id, feature_id, old_rank, followers, new_rank``.

    ``likes`` has distinct ``viewer_id, item_id`` pairs. The followers of an item's feature are the viewers who
    liked the item and another item with that feature. Features with more followers rank higher, and ties keep
    their original order. Counting likes per viewer and feature avoids a self-join on ``likes``.
    """
    postings = materialize(
        feature_postings(catalog).withColumnRenamed("feature_rank", "old_rank")
    )
    interest_key = ["viewer_id", "feature_id"]
    posting_key = ["item_id", "feature_id"]
    feature_likes = materialize(lookup(likes, postings.select(*posting_key), "item_id"))
    followed = feature_likes.groupBy(*interest_key).count().where(F.col("count") > 1)
    followers = (
        lookup(feature_likes, followed, interest_key, "left_semi")
        .groupBy(*posting_key)
        .agg(F.count("*").alias("followers"))
    )
    rank_window = Window.partitionBy("item_id").orderBy(F.desc("followers"), "old_rank")
    with_followers = postings.join(followers, posting_key, "left").fillna(
        {"followers": 0}
    )
    return with_followers.withColumn("new_rank", F.row_number().over(rank_window))


def reorder_catalog(catalog: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return every item with its features sorted by ``new_rank``. Items without features get an empty list."""
    reordered = load_catalog(ranks, feature="feature_id", order_by="new_rank")
    all_items = catalog.select("item_id").join(reordered, "item_id", "left")
    return all_items.withColumn("features", F.coalesce("features", F.array()))


def _merge_features_by_vote(primary: Column, secondary: Column, arity: int) -> Column:
    def build_sort_key(feature: Column, index: Column) -> Column:
        ranks = (F.array_position(source, feature) for source in (primary, secondary))
        votes = sum(F.when(rank > 0, arity + 1 - rank).otherwise(0) for rank in ranks)
        return F.struct(
            (-votes).alias("deficit"), index.alias("place"), feature.alias("feature_id")
        )

    return F.slice(
        F.sort_array(F.transform(F.array_union(primary, secondary), build_sort_key))[
            "feature_id"
        ],
        1,
        arity,
    )
