"""Incrementally refresh top-k lists, recomputing only what changed items can affect."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH, list_order
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.catalog import feature_postings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup

_SCORE_COLUMNS = ["item_id", "other_id", "score"]


@dataclass(frozen=True)
class Lookups:
    """Functions that fetch the stored rows for a DataFrame of ids, so a refresh reads only what it needs.

    ``lists`` and the new ``catalog`` are looked up by ``item_id``, and the new ``postings`` by ``feature_id``.
    """

    lists: Callable[[DataFrame], DataFrame]
    catalog: Callable[[DataFrame], DataFrame]
    postings: Callable[[DataFrame], DataFrame]


def compute_refresh_diff(
    lookups: Lookups,
    changed_ids: DataFrame,
    old_features: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the diff between the stored lists and the new catalog's top-k lists (see :func:`diff_lists`).

    ``changed_ids`` holds each ``item_id`` inserted, updated or deleted since the lists were computed, and
    ``old_features`` each ``feature_id`` those items had at that time. Lists that belong to or contain a changed
    item are fully recomputed. All other lists keep their entries unless a changed item outranks them, so they
    are only matched against the changed items.
    """
    old_neighbours = materialize(
        lookups.postings(old_features).select("item_id").distinct()
    )
    stale_entries = lookup(
        lookups.lists(old_neighbours),
        changed_ids.toDF("other_id"),
        "other_id",
        "left_semi",
    )
    stale_ids = materialize(
        changed_ids.union(stale_entries.select("item_id")).distinct()
    )

    stale_postings = materialize(feature_postings(lookups.catalog(stale_ids)))
    candidate_postings = materialize(
        lookups.postings(stale_postings.select("feature_id"))
    )
    recomputed_matches = top_matches(
        FeatureJoin(stale_postings, candidate_postings), length
    )

    changed_postings = materialize(
        stale_postings.join(changed_ids, "item_id", "left_semi")
    )
    non_stale_postings = materialize(
        candidate_postings.join(stale_ids, "item_id", "left_anti")
    )
    incremental_matches = top_matches(
        FeatureJoin(non_stale_postings, changed_postings), length
    )

    new_entries = materialize(
        recomputed_matches.select(_SCORE_COLUMNS).union(
            incremental_matches.select(_SCORE_COLUMNS)
        )
    )
    old_entries = lookups.lists(stale_ids.union(new_entries.select("item_id")))
    return diff_lists(_rerank_entries(old_entries, new_entries, stale_ids, length))


def diff_lists(entries: DataFrame) -> DataFrame:
    """Return the entries that were added, removed, moved or rescored between two sets of lists.

    ``entries`` has ``item_id, other_id, score`` with an ``old_position``, a ``new_position`` or both. The
    result has ``item_id, other_id, old_score, old_position, new_score, new_position``. The ``old_*`` columns
    are null for added entries, and the ``new_*`` columns for removed ones.
    """

    def build_aggs(prefix: str) -> list[Column]:
        position = F.col(f"{prefix}_position")
        score = F.when(position.isNotNull(), F.col("score"))
        return [
            F.max(score).alias(f"{prefix}_score"),
            F.max(position).alias(f"{prefix}_position"),
        ]

    comparison = entries.groupBy("item_id", "other_id").agg(
        *build_aggs("old"), *build_aggs("new")
    )
    is_unchanged = F.equal_null("old_score", "new_score") & F.equal_null(
        "old_position", "new_position"
    )
    return comparison.where(~is_unchanged)


def _rerank_entries(
    old_entries: DataFrame, new_entries: DataFrame, stale_ids: DataFrame, length: int
) -> DataFrame:
    """Return the union of ``old_entries`` and ``new_entries`` with their old and new list positions.

    An item has at most ``length`` rows from each input. Items in ``stale_ids`` also get a tombstone row that
    invalidates their old entries. This lets one shuffle by item serve both the ranking and the diff.
    """
    entries = (
        old_entries.select(*_SCORE_COLUMNS, F.col("position").alias("old_position"))
        .unionByName(new_entries, allowMissingColumns=True)
        .unionByName(stale_ids, allowMissingColumns=True)
    )
    item_window = Window.partitionBy("item_id")
    is_entry = F.col("other_id").isNotNull()
    is_eligible = is_entry & (
        F.isnull("old_position") | F.bool_and(is_entry).over(item_window)
    )
    rank = F.row_number().over(item_window.orderBy(F.desc("competes"), *list_order()))
    ranked = entries.withColumn("competes", is_eligible).withColumn("place", rank)
    return ranked.withColumn(
        "new_position",
        F.when(F.col("competes") & (F.col("place") <= length), F.col("place")),
    )
