"""Graph traversals over top-N recommendations: BFS from the front page and autoplay cycle detection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup

_HOPS_PER_PASS = 4
# The visited set gains one union per iteration, so compact it into a single table after this many hops.
_HOPS_PER_COMPACTION = 16 * _HOPS_PER_PASS


def browse_distance(
    items: DataFrame, recommendations: DataFrame, front_page: list
) -> DataFrame:
    """Compute each item's shortest click distance from the ``front_page`` ids using multi-source BFS.

    Returns ``item_id, hops, start_id``, where ``start_id`` is the nearest front page id (the lowest on ties).
    ``hops`` and ``start_id`` are null for unreachable items. Each iteration expands the frontier by several hops.
    Edges into visited items are pruned, so the input shrinks and iterations never scan the visited set.
    """
    start_items = items.where(F.col("item_id").isin(front_page))
    visited = materialize(
        start_items.select(
            "item_id", F.lit(0).alias("hops"), F.col("item_id").alias("start_id")
        )
    )
    checkpointer = IterationCheckpointer()
    edges = recommendations.select("item_id", "other_id")
    reached = visited
    hops = 0
    while not (frontier := reached.where(F.col("hops") == hops)).isEmpty():
        edges = checkpointer.advance(
            lookup(
                edges,
                reached.select("item_id").toDF("other_id"),
                "other_id",
                "left_anti",
            )
        )
        reached = materialize(_expand_frontier(frontier, edges))
        visited = visited.union(reached)
        hops = hops + _HOPS_PER_PASS
        if hops % _HOPS_PER_COMPACTION == 0:
            visited = materialize(visited)
    return items.select("item_id").join(visited, "item_id", "left")


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    frontiers = []
    for _ in range(_HOPS_PER_PASS):
        by_target = edges.join(frontier, "item_id").groupBy(
            F.col("other_id").alias("item_id")
        )
        frontier = by_target.agg(
            (F.min("hops") + 1).alias("hops"), F.min("start_id").alias("start_id")
        )
        frontiers.append(frontier)
    shortest_path = F.min(F.struct("hops", "start_id")).alias("earliest")
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("item_id")
        .agg(shortest_path)
        .select("item_id", "earliest.*")
    )


def autoplay_loops(successors: DataFrame) -> DataFrame:
    """Find the cycle each item reaches by repeatedly following ``item_id`` to ``other_id``.

    Returns ``item_id``, ``loop_id`` (the cycle's minimum id), ``loop_length`` and ``lead_in`` (the number of hops
    to the cycle). Every successor must itself have a successor. Pointer jumping doubles the distance covered
    in each iteration, so the iteration count is logarithmic in the length of the longest path.
    """
    successors = materialize(
        successors.select("item_id", F.col("other_id").alias("ahead"))
    )
    cycle_members = _find_cycle_members(successors)
    cycle_lengths = cycle_members.groupBy("loop_id").agg(
        F.count("*").cast("int").alias("loop_length")
    )

    # Repeat the traversal with cycle members pointing to themselves, so walks stop on entering a cycle.
    is_in_cycle = F.col("loop_id").isNotNull()
    checkpointer = IterationCheckpointer()
    walks = checkpointer.advance(
        successors.join(cycle_members, "item_id", "left").select(
            "item_id",
            F.when(is_in_cycle, F.col("item_id"))
            .otherwise(F.col("ahead"))
            .alias("ahead"),
            (~is_in_cycle).cast("int").alias("lead_in"),
            "loop_id",
        )
    )
    hops_to_cycle = (F.col("lead_in") + F.col("then.lead_in")).alias("lead_in")
    while not walks.where(~is_in_cycle).isEmpty():
        walks = checkpointer.advance(
            _join_next_walk(walks).select(
                "item_id", "then.ahead", hops_to_cycle, "then.loop_id"
            )
        )
    return lookup(walks, cycle_lengths, "loop_id").select(
        "item_id", "loop_id", "loop_length", "lead_in"
    )


def _find_cycle_members(successors: DataFrame) -> DataFrame:
    """Return ``item_id, loop_id`` for every item that is part of a cycle.

    Each iteration keeps only the items that are the endpoint of a walk. Once the row count is stable, only
    cycles remain. Once no walk finds a lower id either, every walk holds its cycle's minimum id.
    """
    checkpointer = IterationCheckpointer()
    walks = successors.withColumn("lowest", F.col("item_id"))
    row_count = None
    while True:
        endpoints = walks.select(F.col("ahead").alias("item_id")).distinct()
        walks = checkpointer.advance(
            _join_next_walk(walks.join(endpoints, "item_id", "left_semi")).select(
                "item_id",
                "then.ahead",
                F.least("lowest", "then.lowest").alias("lowest"),
                (F.col("then.lowest") < F.col("lowest")).alias("improved"),
            )
        )
        previous_count, (row_count, improved_count) = (
            row_count,
            walks.agg(F.count("*"), F.count_if("improved")).first(),
        )
        if row_count == previous_count and not improved_count:
            return walks.select("item_id", F.col("lowest").alias("loop_id"))


def _join_next_walk(walks: DataFrame) -> DataFrame:
    """Self-join ``walks`` to add a ``then`` struct holding the walk that starts at each walk's endpoint."""
    return lookup(
        walks,
        walks.select(F.col("item_id").alias("ahead"), F.struct("*").alias("then")),
        "ahead",
    )
