"""Diversity re-ranking, so that lists cover different features of an item instead of repeating its lead actor."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.lists import list_order
from featurerec.functions.numbers import array_sum_by
from featurerec.functions.scoring import Scorer, points_term
from featurerec.matching.cohorts import split_by_fanout
from featurerec.matching.contenders import prune_top_k_matches
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.catalog import feature_postings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup, top_per_group

# One point of novelty outweighs any difference in the full score, so the full score only breaks ties.
_NOVELTY_WEIGHT = 2**31


def _novelty_term(posting: Column, other_rank: Column) -> Column:
    return F.when(posting["is_fresh"], points_term()(posting, other_rank)).otherwise(0)


_NOVELTY_SCORER = Scorer(
    {"whole_score": points_term(), "fresh_score": _novelty_term},
    inputs=("is_fresh",),
    total=lambda: F.col("fresh_score") * _NOVELTY_WEIGHT + F.col("whole_score"),
)


def diversify(catalog: DataFrame, length: int = 5) -> DataFrame:
    """Greedily select ``length`` entries from each item's full recommendation list.

    Each iteration selects the entry with the highest novelty (``fresh_score``): the points for shared features
    that no earlier selection covers. Ties are broken by list order. The output columns are ``item_id, position,
    other_id, score, fresh_score``.
    """
    catalog = materialize(catalog.select("item_id", "features"))
    postings = feature_postings(catalog)
    regular, hot = split_by_fanout(FeatureJoin(postings, postings))
    selected = _select_from_matches(regular, length)
    return (
        selected
        if hot is None
        else selected.unionByName(_select_by_search(hot, catalog, length))
    )


def _select_from_matches(join: FeatureJoin, length: int) -> DataFrame:
    """Run all greedy iterations in the stage that explodes the matches.

    Entries that share the same single feature, or the same features with the same points, keep their relative
    order whichever features are covered. Only the top ``length`` entries per such signature can be selected.
    """
    points = join.terms()["score"].alias("points")
    shared = F.sort_array(F.collect_list(F.struct("feature_rank", points))).alias(
        "shared"
    )
    signature = F.struct(
        "shared.feature_rank", F.when(F.size("shared") > 1, F.col("shared.points"))
    )
    entries = (
        prune_top_k_matches(join, length, [join.scorer.terms["score"]])
        .groupBy("item_id", "other_id")
        .agg(shared, F.sum(points).alias("score"))
        .withColumn("kind", signature)
    )
    pruned = top_per_group(entries, ["item_id", "kind"], list_order(), length)
    lists = pruned.groupBy("item_id").agg(
        F.collect_list(F.struct("other_id", "score", "shared")).alias("entries")
    )

    def select_best(candidates: Column, covered: Column) -> Column:
        def novelty_points(feature: Column) -> Column:
            return F.when(
                F.array_contains(covered, feature["feature_rank"]), 0
            ).otherwise(feature["points"])

        def to_sort_key(entry: Column) -> Column:
            return F.struct(
                (-array_sum_by(entry["shared"], novelty_points)).alias("minus_fresh"),
                (-entry["score"]).alias("minus_score"),
                entry["other_id"].alias("other_id"),
                entry["shared"]["feature_rank"].alias("ranks"),
            )

        return F.slice(F.sort_array(F.transform(candidates, to_sort_key)), 1, 1)

    def select_next(state: Column) -> Column:
        remaining = F.filter(
            "entries",
            lambda entry: ~F.array_contains(state["picked"], entry["other_id"]),
        )
        return select_best(remaining, state["covered"])

    def append_next(acc: Column, _: Column) -> Column:
        # Passing the state as a lambda argument evaluates it once per iteration instead of once per entry.
        state = F.struct(
            acc["other_id"].alias("picked"), F.flatten(acc["ranks"]).alias("covered")
        )
        return F.concat(acc, F.flatten(F.transform(F.array(state), select_next)))

    initial = select_best(F.col("entries"), F.array().cast("array<int>"))
    selected = F.aggregate(F.array_repeat(F.lit(0), length - 1), initial, append_next)
    return lists.select("item_id", F.posexplode(selected).alias("turn", "pick")).select(
        "item_id",
        (F.col("turn") + 1).alias("position"),
        "pick.other_id",
        (-F.col("pick.minus_score")).alias("score"),
        (-F.col("pick.minus_fresh")).alias("fresh_score"),
    )


def _select_by_search(hot: FeatureJoin, catalog: DataFrame, length: int) -> DataFrame:
    """Run one search per greedy iteration for items with too many matches to enumerate."""
    postings = materialize(hot.asking)

    def materialize_selection(entries: DataFrame, position: int) -> DataFrame:
        with_features = lookup(
            entries, catalog.toDF("other_id", "other_features"), "other_id"
        )
        return materialize(with_features.withColumn("position", F.lit(position)))

    join = FeatureJoin(
        postings.withColumn("is_fresh", F.lit(True)), hot.offered, _NOVELTY_SCORER
    )
    selected = materialize_selection(top_matches(join, 1), 1)
    is_uncovered = ~F.array_contains("covered", F.col("feature_id")).eqNullSafe(True)
    for position in range(2, length + 1):
        covered = selected.groupBy("item_id").agg(
            F.flatten(F.collect_list("other_features")).alias("covered")
        )
        query_postings = (
            postings.join(covered, "item_id")
            .withColumn("is_fresh", is_uncovered)
            .drop("covered")
        )
        # Only previously selected entries can outrank the next selection.
        candidates = top_matches(
            replace(join, asking=query_postings, measured=join.fan_out), position
        )
        remaining = candidates.join(selected, ["item_id", "other_id"], "left_anti")
        selected = selected.unionByName(
            materialize_selection(
                top_per_group(remaining, ["item_id"], list_order(), 1), position
            )
        )
    return selected.select(
        "item_id",
        "position",
        "other_id",
        F.col("whole_score").alias("score"),
        "fresh_score",
    )
