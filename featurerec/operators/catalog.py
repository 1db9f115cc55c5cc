"""Build, validate and flatten item catalogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.features import (
    KEY_FEATURES,
    list_validation_errors,
    matching_condition_names,
    rank_map,
    rank_of,
)
from featurerec.plans.skew import lookup, top_per_group


def load_catalog(
    df: DataFrame,
    item: str = "item_id",
    feature: str = "features",
    order_by: str | None = None,
) -> DataFrame:
    """Build a catalog from a DataFrame, dropping duplicate rows and rows with a null item id.

    Without ``order_by``, the ``feature`` column already holds each item's feature array. With it, the input has
    one row per item and feature, and each array is sorted by ``order_by``, then by feature, nulls last.
    """
    df = df.where(F.col(item).isNotNull())
    if order_by is None:
        return df.select(
            F.col(item).alias("item_id"), F.col(feature).alias("features")
        ).distinct()
    item_features = (
        df.select(item, feature, order_by)
        .toDF("item_id", "feature_id", "place")
        .distinct()
    )
    sort_key = F.struct(
        F.isnull("place"), "place", F.isnull("feature_id"), "feature_id"
    )
    return item_features.groupBy("item_id").agg(
        F.sort_array(F.collect_list(sort_key))["feature_id"].alias("features")
    )


def validate_catalog(df: DataFrame, arity: int = KEY_FEATURES) -> DataFrame:
    """Return an ``item_id, violation`` row for each check an item fails. ``df`` may contain duplicate ids.

    The violations are ``null_id``, ``repeated_id``, ``null_list``, ``null_element``, ``repeated_feature``
    and ``wrong_arity`` (not exactly ``arity`` distinct features).
    """
    checks = {
        name: F.bool_or(condition)
        for name, condition in list_validation_errors(F.col("features"), arity).items()
    }
    checks["null_id"] = F.col("item_id").isNull()
    checks["repeated_id"] = F.count("item_id") > 1
    violations = df.groupBy("item_id").agg(
        matching_condition_names(checks).alias("violations")
    )
    return violations.select("item_id", F.explode("violations").alias("violation"))


def rank_features(catalog: DataFrame) -> DataFrame:
    """Return ``item_id, ranks``, mapping each feature to its 1-based position (the last one, for duplicates)."""
    return catalog.select("item_id", rank_map(F.col("features")).alias("ranks"))


def feature_postings(
    catalog: DataFrame, key_cols: Sequence[str] = ("item_id",)
) -> DataFrame:
    """Explode each list into one row per distinct non-null feature: ``key_cols`` plus ``feature_id, feature_rank``.

    Nulls and earlier duplicates are dropped but still occupy their positions, so ranks may have gaps.
    """
    return (
        catalog.select(*key_cols, F.reverse("features").alias("backwards"))
        .select(
            *key_cols,
            "backwards",
            F.posexplode("backwards").alias("index", "feature_id")
        )
        .where(F.array_position("backwards", F.col("feature_id")) == F.col("index") + 1)
        .select(
            *key_cols,
            "feature_id",
            (F.array_size("backwards") - F.col("index")).alias("feature_rank")
        )
    )


def select_key_features(
    features: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    arity: int = KEY_FEATURES,
) -> DataFrame:
    """Keep the top ``arity`` features per group by ``order_by``, breaking ties by id, and add ``feature_rank``."""
    return top_per_group(
        features, [group_col], [*order_by, F.col("feature_id")], arity, "feature_rank"
    )


def catalog_from_credits(credits: DataFrame, arity: int = KEY_FEATURES) -> DataFrame:
    """Build a catalog of each item's top-billed features from ``item_id, feature_id, billing`` rows."""
    key_cols = ["item_id", "feature_id"]
    best_billed = (
        credits.dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(F.min("billing").alias("billing"))
    )
    postings = select_key_features(
        best_billed, "item_id", [F.asc_nulls_last("billing")], arity
    )
    return load_catalog(postings, feature="feature_id", order_by="feature_rank")


def postings_from_transactions(
    transactions: DataFrame,
    item: str,
    feature: str,
    quantity: str,
    arity: int = KEY_FEATURES,
) -> DataFrame:
    """Rank each item's features by total quantity in whole units. Null, NaN and infinite quantities count as 0."""
    amount = F.col(quantity).cast("double")
    whole_units = F.zeroifnull(F.nanvl(amount - amount % 1, F.lit(0.0)))
    totals = (
        transactions.dropna(subset=[item, feature])
        .groupBy(F.col(item).alias("item_id"), F.col(feature).alias("feature_id"))
        .agg(F.sum(whole_units).alias("total"))
    )
    return select_key_features(totals, "item_id", [F.desc("total")], arity).drop(
        "total"
    )


def lookup_ranks(item_features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``feature_rank`` to ``item_id, feature_id`` rows. The rank is 0 if the item lacks the feature."""
    joined = lookup(
        item_features, catalog.select("item_id", "features"), "item_id", "left"
    )
    return joined.select(
        *item_features.columns,
        rank_of(F.col("features"), F.col("feature_id")).alias("feature_rank")
    )
