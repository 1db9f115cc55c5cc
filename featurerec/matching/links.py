"""Build the graph of pairs that score highly in both directions, without enumerating every edge of its cliques."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.scoring import DEFAULT_WEIGHTS, Scorer, points_term
from featurerec.matching.cohorts import HotFeatureSplit, split_hot_features
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import search_by_threshold
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup, top_per_group
from featurerec.plans.tiles import tiled_join

_MUTUAL_SCORER = Scorer(
    {
        "forward": points_term(),
        "backward": lambda posting, other_rank: DEFAULT_WEIGHTS.points(
            other_rank, posting["feature_rank"]
        ),
    },
    total=lambda: F.least("forward", "backward"),
)


@dataclass(frozen=True)
class LinkGraph:
    """``degrees`` has ``item_id, links``. ``edges`` has enough links to preserve the connected components."""

    degrees: DataFrame
    edges: DataFrame


def find_mutual_links(postings: DataFrame, threshold: int) -> LinkGraph:
    """Link the items that score at least ``threshold`` for each other."""
    join = FeatureJoin.within(postings, _MUTUAL_SCORER)
    split = split_hot_features(join)
    if split is not None:
        return _find_cohort_links(split, threshold)
    edges = materialize(
        join.scores().where(F.col("score") >= threshold).select("item_id", "other_id")
    )
    return LinkGraph(edges.groupBy("item_id").agg(F.count("*").alias("links")), edges)


def _find_cohort_links(split: HotFeatureSplit, threshold: int) -> LinkGraph:
    """Build the graph from cohort-level links and per-pair corrections.

    All members of two linked cohorts are linked, except for near pairs that negative points put below the
    threshold. If no item has more than ``b`` such removed links, any two members of one cohort have a common
    neighbour among the first ``2b + 1`` members of the other. Edges to those preserve the connected components.
    """
    pair_key = ["item_id", "other_id"]
    is_linked = (F.col("score") >= threshold).cast("int")
    is_linked_by_hot_features = F.zeroifnull(
        (F.least("hot.forward", "hot.backward") >= threshold).cast("int")
    )
    near_deltas = split.near_pairs().select(
        *pair_key, (is_linked - is_linked_by_hot_features).alias("links")
    )
    corrections = materialize(
        near_deltas.union(
            split.plain_askers.scores().select(*pair_key, is_linked)
        ).where(F.col("links") != 0)
    )
    added_links = corrections.where(F.col("links") > 0)
    removed_links = corrections.where(F.col("links") < 0)

    members = split.asking.members.select("item_id", "cohort")
    cohorts = split.asking.cohorts
    cohort_join = replace(
        split.cohort_join,
        asking=split.cohort_join.asking.withColumnRenamed("cohort", "source"),
    )
    targets = cohorts.select(
        F.col("first_id").alias("other_id"), F.col("cohort").alias("target"), "size"
    )
    cohort_links = materialize(
        lookup(search_by_threshold(cohort_join, threshold), targets, "other_id").select(
            F.col("source").alias("cohort"), "target", "size"
        )
    )
    neighbour_count = F.col("size") - (F.col("cohort") == F.col("target")).cast("int")
    far_degrees = lookup(
        members,
        cohort_links.groupBy("cohort").agg(F.sum(neighbour_count).alias("links")),
        "cohort",
    )
    degrees = (
        far_degrees.select("item_id", "links")
        .union(corrections.select("item_id", "links"))
        .groupBy("item_id")
        .agg(F.sum("links").alias("links"))
        .where(F.col("links") > 0)
    )

    max_removed_links = (
        removed_links.groupBy("item_id").count().agg(F.max("count")).first()[0] or 0
    )
    representatives = top_per_group(
        members, ["cohort"], ["item_id"], 2 * max_removed_links + 1
    ).select(F.col("cohort").alias("target"), F.col("item_id").alias("other_id"))
    far_edges = tiled_join(
        members,
        lookup(cohort_links, representatives, "target").select("cohort", "other_id"),
        "cohort",
    )
    return LinkGraph(
        degrees,
        far_edges.join(removed_links, pair_key, "left_anti")
        .select(*pair_key)
        .union(added_links.select(*pair_key)),
    )
