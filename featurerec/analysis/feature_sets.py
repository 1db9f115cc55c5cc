"""Duplicate detection, similarity joins and frequent itemset mining on unordered feature sets."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.features import feature_set, rank_map
from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import tiled_join


def item_sets(catalog: DataFrame) -> DataFrame:
    """Add an ascending ``feature_set`` column and keep the catalog rows that have at least one feature."""
    return catalog.withColumn("feature_set", feature_set(F.col("features"))).where(
        F.array_size("feature_set") > 0
    )


def distinct_sets(catalog: DataFrame) -> DataFrame:
    """Return ``feature_set, set_id, copies`` per distinct non-empty set, where ``set_id`` is its lowest item id."""
    return (
        item_sets(catalog)
        .groupBy("feature_set")
        .agg(F.min("item_id").alias("set_id"), F.count("*").alias("copies"))
    )


def set_members(catalog: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``set_id, item_id`` mapping for a catalog's :func:`distinct_sets`."""
    return lookup(item_sets(catalog), sets, "feature_set").select("set_id", "item_id")


def set_entries(sets: DataFrame) -> DataFrame:
    """Explode :func:`distinct_sets` into one ``set_id, copies, size, feature_id, holders`` row per set and feature."""
    entries = sets.select(
        "set_id",
        "copies",
        F.size("feature_set").alias("size"),
        F.explode("feature_set").alias("feature_id"),
    )
    return lookup(
        entries,
        entries.groupBy("feature_id").agg(F.sum("copies").alias("holders")),
        "feature_id",
    )


def duplicate_feature_sets(catalog: DataFrame) -> DataFrame:
    """Return ``item_id, keeper_id, group_size, same_ranks`` for items with the same feature set as another item.

    ``keeper_id`` is the group's lowest id. ``same_ranks`` indicates whether the item ranks its features the
    same way as that canonical item.
    """
    ranks = F.map_values(rank_map(F.col("features")))
    ranked = item_sets(catalog).select("item_id", "feature_set", ranks.alias("ranks"))
    groups = ranked.groupBy("feature_set").agg(
        F.min(F.struct("item_id", "ranks")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup(ranked, groups.where(F.col("group_size") > 1), "feature_set").select(
        "item_id",
        F.col("keeper.item_id").alias("keeper_id"),
        "group_size",
        (F.col("ranks") == F.col("keeper.ranks")).alias("same_ranks"),
    )


def similar_feature_sets(
    catalog: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return ``item_id, other_id, jaccard`` for all pairs with Jaccard similarity >= ``threshold``, lower id first.

    The result is exact. Identical sets are deduplicated before comparison, and prefix filtering limits
    comparisons to sets that share two of their rarest features.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            "The threshold must be above 1/2, so that different sets share two features, and at most 1."
        )
    sets = materialize(distinct_sets(catalog))
    left_sets = sets.select("set_id", "feature_set")
    right_sets = left_sets.toDF("other_set_id", "other_set")
    intersection_size = F.size(F.array_intersect("feature_set", "other_set"))
    union_size = F.size("feature_set") + F.size("other_set") - intersection_size
    similar_pairs = (
        lookup(
            lookup(_prefix_filter_candidates(sets, threshold), left_sets, "set_id"),
            right_sets,
            "other_set_id",
        )
        .where(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "set_id", "other_set_id", (intersection_size / union_size).alias("jaccard")
        )
    )
    identical_pairs = sets.where(F.col("copies") > 1).select(
        "set_id", "set_id", F.lit(1.0)
    )

    members = materialize(set_members(catalog, sets))
    item_set_pairs = tiled_join(
        materialize(similar_pairs.union(identical_pairs)), members, "set_id"
    )
    item_pairs = tiled_join(
        item_set_pairs, members.toDF("other_set_id", "other_id"), "other_set_id"
    )
    is_canonical_pair = (F.col("set_id") != F.col("other_set_id")) | (
        F.col("item_id") < F.col("other_id")
    )
    return item_pairs.where(is_canonical_pair).select(
        F.least("item_id", "other_id").alias("item_id"),
        F.greatest("item_id", "other_id").alias("other_id"),
        "jaccard",
    )


def frequent_feature_sets(
    catalog: DataFrame, min_support: int = 5, max_size: int = 5
) -> DataFrame:
    """Return ``feature_ids, support, lift`` for sets of 2 to ``max_size`` features that meet ``min_support``.

    Sets grow by one feature per iteration. A *branch* is a frequent ``prefix`` within one item's set, plus the
    subsequent features that remain frequent with it. Only these generate candidates in the next iteration.
    """
    if max_size < 2:
        raise ValueError("A combination has at least two features.")
    sets = materialize(distinct_sets(catalog))
    item_count = sets.agg(F.sum("copies")).first()[0] or 1
    checkpointer = IterationCheckpointer()
    frequent_sets = []
    extensions = (
        set_entries(sets)
        .where(F.col("holders") >= min_support)
        .select(
            "set_id",
            "copies",
            F.array().cast(sets.schema["feature_set"].dataType).alias("prefix"),
            F.lit(float(item_count)).alias("expected"),
            F.struct(
                "feature_id", (F.col("holders") / item_count).alias("share")
            ).alias("last"),
        )
    )
    keys = ["prefix", "last"]
    for _ in range(2, max_size + 1):
        candidates = checkpointer.advance(_extend_prefixes(extensions))
        counts = candidates.groupBy(*keys).agg(
            F.sum("copies").alias("support"), F.max("expected").alias("expected")
        )
        frequent_sets.append(materialize(counts.where(F.col("support") >= min_support)))
        extensions = lookup(
            candidates, frequent_sets[-1].select(*keys), keys, "left_semi"
        )
    return reduce(DataFrame.union, frequent_sets).select(
        F.array_append("prefix", F.col("last.feature_id")).alias("feature_ids"),
        "support",
        (F.col("support") / (F.col("expected") * F.col("last.share"))).alias("lift"),
    )


def _extend_prefixes(extensions: DataFrame) -> DataFrame:
    """Generate candidates by appending each feature of a branch to its prefix and pairing it with every later one."""
    branches = extensions.groupBy("set_id", "copies", "prefix", "expected").agg(
        F.sort_array(F.collect_list("last")).alias("tail")
    )
    return _ordered_pairs(branches, "tail").select(
        "set_id",
        "copies",
        F.array_append("prefix", F.col("first.feature_id")).alias("prefix"),
        (F.col("expected") * F.col("first.share")).alias("expected"),
        F.col("second").alias("last"),
    )


def _ordered_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into pairs: ``first``, a later ``second`` and the latter's 1-based position ``place``."""
    with_first = df.select("*", F.posexplode(array_col).alias("index", "first"))
    suffix = F.slice(array_col, F.col("index") + 2, F.size(array_col))
    pairs = with_first.select("*", F.posexplode(suffix).alias("offset", "second"))
    return pairs.withColumn("place", F.col("index") + F.col("offset") + 2).drop(
        array_col, "index", "offset"
    )


def _prefix_filter_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``set_id, other_set_id`` pairs of different sets that pass the prefix and size filters.

    If a set of ``n`` features must share ``m`` with another, the two rarest shared features are among its
    ``n - m + 2`` rarest. The larger of two similar sets shares at least ``threshold`` of its features,
    and the smaller at least ``2 * threshold / (1 + threshold)``.
    """

    def prefix_length(min_overlap: Fraction) -> Column:
        return (
            F.col("size")
            - F.ceil(
                F.col("size") * min_overlap.numerator / min_overlap.denominator
            ).cast("int")
            + 2
        )

    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("holders", "feature_id"))),
        1,
        prefix_length(threshold),
    )
    prefixes = set_entries(sets).groupBy("set_id", "size").agg(rarest.alias("prefix"))
    signatures = materialize(
        _ordered_pairs(prefixes, "prefix")
        .where(F.col("first.holders") > 1)
        .select(
            "set_id",
            "size",
            "place",
            F.xxhash64("first.feature_id", "second.feature_id").alias("signature"),
        )
    )
    smaller_set_signatures = signatures.where(
        F.col("place") <= prefix_length(2 * threshold / (1 + threshold))
    ).select(
        "signature",
        F.col("set_id").alias("other_set_id"),
        F.col("size").alias("other_size"),
    )
    size = F.col("size")
    other_size = F.col("other_size")
    is_larger = (size > other_size) | (
        (size == other_size) & (F.col("set_id") > F.col("other_set_id"))
    )
    passes_size_filter = (
        other_size * threshold.denominator >= size * threshold.numerator
    )
    pairs = tiled_join(signatures, smaller_set_signatures, "signature").where(
        is_larger & passes_size_filter
    )
    return pairs.select("set_id", "other_set_id").distinct()
