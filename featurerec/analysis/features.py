"""Per-feature analysis: join fan-out, removal impact and suggestions for missing features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.features import KEY_FEATURES, feature_set
from featurerec.functions.lists import LIST_LENGTH, list_order, order_key
from featurerec.functions.scoring import DEFAULT_WEIGHTS, Scorer, count_term
from featurerec.matching.cohorts import split_by_fanout
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.matching.tally import count_candidates
from featurerec.operators.candidates import count_items_per_feature
from featurerec.operators.catalog import feature_postings
from featurerec.operators.scoring import with_pair_features
from featurerec.plans.scratch import materialize
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import lookup, top_per_group

_IMPACT_COLUMNS = ["pairs_lost", "first_changed", "stranded"]


def feature_fanout(postings: DataFrame, feature_names: DataFrame) -> DataFrame:
    """Return ``feature_id, is_defined, holders, pair_rows, running_share`` for every used or defined feature.

    ``running_share`` is the cumulative fraction of all pairs generated by this feature and the more frequent ones.
    """
    defined = feature_names.select("feature_id", F.lit(True).alias("is_defined"))
    item_count = F.col("holders")
    feature_stats = (
        count_items_per_feature(postings)
        .join(defined, "feature_id", "full")
        .fillna({"is_defined": False, "holders": 0})
        .withColumns(
            {"pair_rows": item_count * (item_count - 1), "rarity": -item_count}
        )
    )
    by_frequency = Sequences.of(feature_stats, [], ["rarity", "feature_id"])
    # Sum as decimal because the total pair count of a large catalog can overflow 64 bits.
    pair_rows = F.col("pair_rows").cast("decimal(20, 0)")
    total = by_frequency.rows.agg(F.sum(pair_rows).cast("double")).first()[0]
    cumsum = (F.col("earlier_pairs") + pair_rows).cast("double")
    return by_frequency.sum_before("earlier_pairs", pair_rows).rows.select(
        "feature_id",
        "is_defined",
        "holders",
        "pair_rows",
        F.try_divide(cumsum, F.lit(total)).alias("running_share"),
    )


def feature_removal_impact(catalog: DataFrame) -> DataFrame:
    """Measure the impact of excluding each feature from matching (leave-one-out ablation).

    Returns ``feature_id, holders``, ``pairs_lost`` (ordered pairs that share only this feature),
    ``first_changed`` (items with the feature whose top recommendation would change or disappear) and
    ``stranded`` (items with the feature whose list would become empty).
    """
    catalog = materialize(catalog)
    postings = feature_postings(catalog)
    feature_stats = materialize(
        postings.groupBy("feature_id").agg(
            F.count("*").alias("holders"), F.max("feature_rank").alias("last_rank")
        )
    )
    low_fanout_join, hot_join = split_by_fanout(FeatureJoin(postings, postings))
    impact = _removal_impact_from_matches(low_fanout_join)
    if hot_join is not None:
        impact = impact.unionByName(
            _removal_impact_for_hot_items(hot_join, catalog, feature_stats)
        )
    totals = impact.groupBy("feature_id").agg(
        *(F.sum(name).alias(name) for name in _IMPACT_COLUMNS)
    )
    return (
        feature_stats.join(totals, "feature_id", "left")
        .drop("last_rank")
        .fillna(0, _IMPACT_COLUMNS)
    )


def suggest_missing_features(
    catalog: DataFrame, arity: int = KEY_FEATURES, length: int = LIST_LENGTH
) -> DataFrame:
    """Suggest features for items that have fewer than ``arity``, based on their top recommendations.

    Returns ``item_id, feature_id, weight, position``. A feature's weight is the total score of the recommended
    items that have it. Only features with a positive weight are suggested.
    """
    missing_count = arity - F.array_size(feature_set(F.col("features")))
    join = FeatureJoin(
        feature_postings(catalog.where(missing_count > 0)), feature_postings(catalog)
    )
    new_features = F.array_except(feature_set(F.col("other_features")), "features")
    candidates = (
        with_pair_features(top_matches(join, length), catalog)
        .select(
            "item_id",
            missing_count.alias("missing"),
            "score",
            F.explode(new_features).alias("feature_id"),
        )
        .groupBy("item_id", "missing", "feature_id")
        .agg(F.sum("score").alias("weight"))
        .where(F.col("weight") > 0)
    )
    top_candidates = top_per_group(
        candidates, ["item_id"], list_order("weight", "feature_id"), arity
    )
    return top_candidates.where(F.col("position") <= F.col("missing")).drop("missing")


def _removal_impact_from_matches(join: FeatureJoin) -> DataFrame:
    """Compute the removal impact per source item and ``feature_id`` within the stage that explodes the matches.

    Candidates that match on the same single feature are kept or dropped together, so only the best is considered.
    """
    pair_window = Window.partitionBy("item_id", "other_id")
    is_sole = F.col("is_sole")
    entry = order_key(F.col("other_id"), F.col("score"))
    by_feature = (
        join.matches()
        .where(join.is_other())
        .select(
            "item_id", "other_id", "feature_id", join.terms()["score"].alias("points")
        )
        .withColumns(
            {
                "score": F.sum("points").over(pair_window),
                "is_sole": F.count("*").over(pair_window) == 1,
            }
        )
        .groupBy(
            "item_id",
            "feature_id",
            "points",
            "score",
            "is_sole",
            F.when(~is_sole, F.col("other_id")),
        )
        .agg(
            F.min("other_id").alias("other_id"), F.count_if(is_sole).alias("pairs_lost")
        )
        .groupBy("item_id", "feature_id")
        .agg(
            F.sum("pairs_lost").alias("pairs_lost"),
            F.min(
                F.when(
                    ~is_sole,
                    order_key(F.col("other_id"), F.col("score") - F.col("points")),
                )
            ).alias("weakened"),
            F.array_append(
                F.collect_list(F.when(~is_sole, entry)), F.min(F.when(is_sole, entry))
            ).alias("sharing"),
        )
    )
    candidates = F.flatten(
        F.collect_list(F.array_compact("sharing")).over(Window.partitionBy("item_id"))
    )
    top_unaffected_id = F.get(
        F.array_except("contenders.other_id", "sharing.other_id"), 0
    )
    top_unaffected = F.get(
        "contenders",
        F.array_position("contenders.other_id", top_unaffected_id).cast("int") - 1,
    )
    outcomes = by_feature.withColumn(
        "contenders", F.sort_array(candidates)
    ).withColumns(
        {
            "first_id": F.col("contenders")[0]["other_id"],
            "other_id": F.least("weakened", top_unaffected)["other_id"],
        }
    )
    return outcomes.select("feature_id", "pairs_lost", *_first_entry_impact_columns())


def _removal_impact_for_hot_items(
    hot_join: FeatureJoin, catalog: DataFrame, feature_stats: DataFrame
) -> DataFrame:
    """Compute the removal impact for source items with too many matches to enumerate."""
    losses = _count_single_feature_pairs(
        feature_postings(catalog), hot_join.asking.select("item_id").distinct()
    )
    outcomes = _first_entries_after_removal(
        hot_join, catalog, feature_stats
    ).withColumnRenamed("removed", "feature_id")
    return losses.unionByName(
        outcomes.select("feature_id", *_first_entry_impact_columns()),
        allowMissingColumns=True,
    )


def _first_entry_impact_columns() -> list[Column]:
    is_changed = ~F.equal_null("first_id", "other_id")
    is_empty = F.isnull("other_id")
    return [
        is_changed.cast("long").alias("first_changed"),
        is_empty.cast("long").alias("stranded"),
    ]


def _count_single_feature_pairs(
    postings: DataFrame, source_items: DataFrame
) -> DataFrame:
    """Return ``feature_id, pairs_lost``. When a pair shares exactly one feature, the rank sum identifies it."""
    scorer = Scorer(
        {"shared": count_term, "rank_sum": lambda posting, _: posting["feature_rank"]}
    )
    pair_counts = count_candidates(postings, scorer, source_items).where(
        F.col("shared") == 1
    )
    with_feature = pair_counts.withColumnRenamed("rank_sum", "feature_rank").join(
        postings, ["item_id", "feature_rank"]
    )
    return with_feature.groupBy("feature_id").agg(
        F.sum("candidates").alias("pairs_lost")
    )


def _first_entries_after_removal(
    join: FeatureJoin, catalog: DataFrame, feature_stats: DataFrame
) -> DataFrame:
    """Return ``item_id, removed, first_id, other_id``: the top recommendation before and after removing a feature.

    Only removals that can change the result are evaluated: either the top recommendation has the feature, or
    the feature can contribute negative points, so removing it raises another candidate's score.
    """
    postings = feature_postings(catalog)
    top_recs = with_pair_features(top_matches(join, 1), catalog)
    removals = lookup(
        feature_postings(top_recs, ["item_id", "other_id", "other_features"]),
        feature_stats,
        "feature_id",
    )

    def points(other_rank: Column) -> Column:
        return DEFAULT_WEIGHTS.points(F.col("feature_rank"), other_rank)

    can_be_negative = (F.col("holders") > 1) & (
        F.least(points(F.lit(1)), points(F.col("last_rank"))) < 0
    )
    removals = materialize(
        removals.where(
            F.array_contains("other_features", F.col("feature_id")) | can_be_negative
        ).select(
            "item_id",
            F.col("feature_id").alias("removed"),
            F.col("other_id").alias("first_id"),
        )
    )
    remaining = (
        removals.drop("first_id")
        .join(postings, "item_id")
        .where(F.col("feature_id") != F.col("removed"))
    )
    return removals.join(
        top_matches(FeatureJoin(remaining, postings), 1), ["item_id", "removed"], "left"
    )
