"""Selection of cold-start items to ask new viewers about, using greedy maximum coverage of the catalog.

An item's marginal gain can only decrease as others are selected. Selection can therefore continue within a shortlist
of the top candidates for as long as its best member beats the upper bound of the best excluded item.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featurerec.functions.lists import list_order
from featurerec.functions.scoring import Scorer
from featurerec.matching.tally import count_candidates
from featurerec.operators.candidates import (
    count_items_per_feature,
    filter_postings_by_features,
)
from featurerec.plans.scratch import IterationCheckpointer, materialize, scratch_scope
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import tiled_join

STARTERS = 20


@scratch_scope()
def select_starters(
    postings: DataFrame, count: int = STARTERS, shortlist: int = 1024
) -> DataFrame:
    """Select up to ``count`` starter items and return ``position, item_id, gained, covered``.

    An item covers itself and every item that shares a feature with it. Each iteration selects the item that covers
    the most uncovered items, breaking ties by lowest id, until no item adds coverage. The ``shortlist`` size limits
    how many rows are collected to the driver and does not affect the result.
    """
    postings = materialize(postings.select("item_id", "feature_id"))
    uncovered, checkpointer, selected = postings, IterationCheckpointer(), []
    while len(selected) < count and not uncovered.isEmpty():
        # If the cheap upper bounds are too loose to select an item, exact gains always select at least one.
        for gain_fn in (_gain_upper_bounds, _exact_gains):
            candidates = _top_by_gain(gain_fn(postings, uncovered), shortlist + 1)
            if batch := _select_greedily(
                postings, uncovered, candidates, shortlist, count - len(selected)
            ):
                break
        selected += batch
        if len(selected) < count:
            covered = filter_postings_by_features(
                uncovered, _filter_postings_by_items(postings, batch)
            )
            uncovered = checkpointer.advance(
                uncovered.join(covered, "item_id", "left_anti")
            )

    totals = accumulate(item.gain for item in selected)
    rows = [
        (position, *item, total)
        for position, (item, total) in enumerate(zip(selected, totals, strict=True), 1)
    ]
    id_type = postings.schema["item_id"].dataType.simpleString()
    schema = f"position int, item_id {id_type}, gained bigint, covered bigint"
    return postings.sparkSession.createDataFrame(rows, schema)


def _gain_upper_bounds(postings: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Compute an upper bound on each item's ``gain`` by counting uncovered items once per shared feature."""
    with_counts = lookup(postings, count_items_per_feature(uncovered), "feature_id")
    return with_counts.groupBy("item_id").agg(F.sum("holders").alias("gain"))


def _exact_gains(postings: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Compute each item's exact ``gain``, where positive. A rank of 1 flags the uncovered candidates to count."""
    flags = uncovered.select("item_id", F.lit(1).alias("feature_rank")).distinct()
    flagged = (
        filter_postings_by_features(postings, uncovered)
        .join(flags, "item_id", "left")
        .fillna({"feature_rank": 0})
    )
    counts = count_candidates(
        flagged, Scorer({"score": lambda _, other_rank: other_rank})
    )
    uncovered_counts = counts.where(F.col("score") > 0).select("item_id", "candidates")
    return (
        uncovered_counts.union(flags)
        .groupBy("item_id")
        .agg(F.sum("candidates").alias("gain"))
    )


def _select_greedily(
    postings: DataFrame,
    uncovered: DataFrame,
    candidates: list[Row],
    shortlist: int,
    limit: int,
) -> list[Row]:
    """Select ``candidates`` while provably the best choice. One beyond the shortlist bounds all excluded items."""
    candidate_postings = materialize(_filter_postings_by_items(postings, candidates))
    # Items matching the candidates on the same features are covered together, so a genre collapses to a few groups.
    groups = materialize(
        filter_postings_by_features(uncovered, candidate_postings)
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list("feature_id")).alias("features"))
        .groupBy("features")
        .agg(F.min("item_id").alias("group"), F.count("*").alias("size"))
        .select("group", "size", F.explode("features").alias("feature_id"))
    )
    by_group = tiled_join(groups, candidate_postings, "feature_id").groupBy(
        "group", "size"
    )
    coverage = materialize(by_group.agg(F.collect_set("item_id").alias("covered_by")))

    selected = []
    while len(selected) < limit:
        group_gains = coverage.select(F.explode("covered_by").alias("item_id"), "size")
        best = _top_by_gain(
            group_gains.groupBy("item_id").agg(F.sum("size").alias("gain")), 1
        )
        if not best or any(
            _gain_sort_key(bound) < _gain_sort_key(best[0])
            for bound in candidates[shortlist:]
        ):
            break
        selected += best
        coverage = coverage.where(~F.array_contains("covered_by", best[0].item_id))
    return selected


def _top_by_gain(gains: DataFrame, limit: int) -> list[Row]:
    return gains.orderBy(*list_order("gain", "item_id")).take(limit)


def _gain_sort_key(item: Row) -> tuple:
    return -item.gain, item.item_id


def _filter_postings_by_items(postings: DataFrame, items: list[Row]) -> DataFrame:
    return postings.where(F.col("item_id").isin([item.item_id for item in items]))
