"""Random walks on the recommendation graph, with transition probabilities proportional to score."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.numbers import array_sum_by
from featurerec.plans import settings
from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup, with_group_size
from featurerec.plans.tiles import estimate_partitions

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of PageRank iterations between convergence checks.
_STEPS_PER_CHECK = 6
# Rank by reach rounded to nine decimals, so floating-point summation order cannot affect the ranking.
_REACH_RESOLUTION = 10**9
_WALK_BATCH_SIZE = 1 << 17


def build_transitions(recommendations: DataFrame) -> DataFrame:
    """Build weighted adjacency lists as ``item_id, targets, pulls, total``.

    ``pulls`` holds the edge weights: the scores, with negative values clipped to 0. A target's transition
    probability is its weight divided by ``total``.
    """
    edges = F.collect_list(
        F.struct("other_id", F.greatest("score", F.lit(0)).alias("pull"))
    )
    adjacency = recommendations.groupBy("item_id").agg(
        edges["other_id"].alias("targets"), edges["pull"].alias("pulls")
    )
    return adjacency.withColumn(
        "total",
        F.greatest(array_sum_by(F.col("pulls"), lambda weight: weight), F.lit(1)),
    )


def pagerank(
    items: DataFrame,
    recommendations: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute PageRank as ``item_id, visit_share``, with every share within ``tolerance`` of its true value.

    A walk follows a recommendation with probability ``damping`` and otherwise teleports to a random item. Solving
    ``visits = 1 - damping + damping * inflow`` and normalizing also accounts for dangling nodes. If an iteration
    changes the values by between ``min_delta`` and ``max_delta`` times ``1 - damping``, each value is between
    ``1 - max_delta`` and ``1 - min_delta`` times its limit, which bounds the error of the shares.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance positive."
        )
    graph = materialize(
        items.select("item_id").join(
            build_transitions(recommendations), "item_id", "left"
        )
    )
    inflow = F.zeroifnull(F.sum(F.col("visits") * (F.col("pulls") / F.col("total"))))
    updated_visits = (1 - damping + damping * inflow).alias("visits")
    previous_visits = F.max(
        F.when(F.col("item_id") == F.col("targets"), F.col("visits"))
    ).alias("before")
    # A zero-weight self-loop preserves the rows of items with no incoming edges.
    self_loop = F.struct(F.col("item_id").alias("targets"), F.lit(0).alias("pulls"))
    out_edges = F.concat(
        F.coalesce(F.arrays_zip("targets", "pulls"), F.array()), F.array(self_loop)
    )

    def run_iteration(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
        contributions = graph.join(visits, "item_id").select(
            "item_id", "visits", "total", F.inline(out_edges)
        )
        return contributions.groupBy(F.col("targets").alias("item_id")).agg(
            updated_visits, *extra_aggs
        )

    checkpointer, visits = IterationCheckpointer(), graph.select(
        "item_id", F.lit(1.0).alias("visits")
    )
    delta = (F.col("visits") - F.col("before")) / (1 - damping)
    while True:
        for _ in range(_STEPS_PER_CHECK - 1):
            visits = run_iteration(visits)
        visits = checkpointer.advance(run_iteration(visits, previous_visits))
        min_delta, max_delta, total_visits = visits.agg(
            F.min(delta), F.max(delta), F.sum("visits")
        ).first()
        if total_visits is None or 1 - min(min_delta, 0) <= (1 + tolerance) * (
            1 - max(max_delta, 0)
        ):
            return visits.select(
                "item_id", (F.col("visits") / F.lit(total_visits)).alias("visit_share")
            )


def discoveries(
    recommendations: DataFrame, hops: int = 3, length: int = 5
) -> DataFrame:
    """Find the items most visited by walks of ``hops`` steps from each item, excluding its direct recommendations.

    Returns ``item_id, other_id, reach, position``, where ``reach`` is the exact expected number of
    visits. Recommendation lists must be short, because each item has ``list length ** hops`` possible walks.

    Walks are never shuffled. Neighbouring items are assigned to the same block, which fetches each reachable
    adjacency list once and computes the walks locally.
    """
    if hops < 2:
        raise ValueError("It takes at least two hops to leave an item's own list.")
    graph = materialize(build_transitions(recommendations))
    num_items, max_degree = graph.agg(
        F.count("*"), F.coalesce(F.max(F.size("targets")), F.lit(1))
    ).first()
    num_blocks = estimate_partitions(
        graph.sparkSession, num_items * max_degree ** (hops - 1)
    )
    block_items = _partition_by_neighbourhood(graph, num_blocks).withColumn(
        "is_start", F.lit(True)
    )
    for _ in range(hops - 1):
        next_id = F.explode(F.array_append("targets", F.col("item_id"))).alias(
            "next_id"
        )
        reached = lookup(block_items, graph, "item_id").select(
            *block_items.columns, next_id
        )
        is_start = F.bool_or(F.col("is_start") & (F.col("item_id") == F.col("next_id")))
        block_items = (
            reached.groupBy("block", "next_id")
            .agg(is_start)
            .toDF("block", "item_id", "is_start")
        )

    id_type = dict(recommendations.dtypes)["other_id"]
    batch_size = max(_WALK_BATCH_SIZE // max_degree**hops, 1)
    schema = f"item_id {id_type}, other_id {id_type}, reach double, position int"
    by_block = (
        lookup(block_items, graph, "item_id")
        .repartitionById(num_blocks, "block")
        .groupBy("block")
    )
    return by_block.applyInArrow(
        lambda block: _walk_block(block, hops, length, batch_size), schema
    )


def _partition_by_neighbourhood(graph: DataFrame, num_blocks: int) -> DataFrame:
    """Assign neighbouring items to the same block and return ``block, item_id``.

    The partition key, ``home``, is found by moving twice to the minimum id among an item and its targets.
    Items with the same key reach mostly the same adjacency lists, so they are co-located. Large groups are salted.
    """
    parents = graph.select(
        "item_id", F.least("item_id", F.array_min("targets")).alias("via")
    )
    keyed_items = lookup(
        parents, parents.toDF("via", "home"), "via", "left"
    ).withColumn("home", F.coalesce("home", "via"))
    salt = F.pmod(
        F.xxhash64("item_id"),
        F.ceil(F.col("size") / settings.tile_rows(graph.sparkSession)),
    )
    block = F.pmod(F.xxhash64("home", salt), F.lit(num_blocks)).cast("int")
    return with_group_size(keyed_items, "home", "size").select(
        block.alias("block"), "item_id"
    )


def _walk_block(block: pa.Table, hops: int, length: int, batch_size: int) -> pa.Table:
    """Compute :func:`discoveries` for a block's start items, ``batch_size`` items at a time.

    Each key encodes a (start item, visited item) pair as a single integer.
    """
    adjacency = block["targets"].combine_chunks()
    ids = pc.unique(
        pa.chunked_array(
            [
                adjacency.flatten(),
                *block["item_id"].cast(adjacency.type.value_type).chunks,
            ]
        )
    ).sort()
    sources, targets = (
        pc.index_in(column, ids).to_numpy()
        for column in (block["item_id"], adjacency.flatten())
    )
    degrees, offsets = np.zeros((2, len(ids)), np.int64)
    degrees[sources] = adjacency.value_lengths().to_numpy()
    offsets[sources] = degrees[sources].cumsum() - degrees[sources]
    probabilities = block["pulls"].combine_chunks().flatten().to_numpy() / block[
        "total"
    ].to_numpy().repeat(degrees[sources])

    def advance_walks(
        keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = keys % len(ids)
        fanout = degrees[nodes]
        edge_indices = (offsets[nodes] + fanout - fanout.cumsum()).repeat(
            fanout
        ) + np.arange(fanout.sum())
        return (keys - nodes).repeat(fanout) + targets[edge_indices], weights.repeat(
            fanout
        ) * probabilities[edge_indices]

    def rank_batch(starts: np.ndarray) -> pa.Table:
        start_keys = np.arange(len(starts)) * len(ids) + starts
        keys = np.empty(0, np.int64)
        reach = np.empty(0)
        # Visits within n + 1 steps come from advancing both the start and the visits within n steps by one step.
        for _ in range(hops):
            next_keys, weights = advance_walks(
                np.append(start_keys, keys), np.append(np.ones(len(starts)), reach)
            )
            keys, indices = np.unique(next_keys, return_inverse=True)
            reach = np.bincount(indices, weights)
        excluded_keys = np.append(
            start_keys, advance_walks(start_keys, np.ones(len(starts)))[0]
        )
        indices = np.searchsorted(keys, excluded_keys).clip(max=len(keys) - 1)
        reach[indices[keys[indices] == excluded_keys]] = 0
        (start_idx, other_idx), reach = (
            np.divmod(keys[reach > 0], len(ids)),
            reach[reach > 0],
        )
        rounded_reach = np.floor(reach * _REACH_RESOLUTION + 0.5).astype(np.int64)
        position = (
            np.arange(len(start_idx))
            - np.searchsorted(start_idx, np.arange(len(starts)))[start_idx]
            + 1
        )
        top_idx = np.argsort(
            start_idx * (hops + 1) * _REACH_RESOLUTION - rounded_reach, kind="stable"
        )[position <= length]
        pairs = {
            "item_id": ids.take(starts[start_idx[top_idx]]),
            "other_id": ids.take(other_idx[top_idx]),
        }
        return pa.table(
            {
                **pairs,
                "reach": reach[top_idx],
                "position": position[position <= length].astype(np.int32),
            }
        )

    starts = sources[block["is_start"].to_numpy()]
    return pa.concat_tables(
        map(rank_batch, np.split(starts, range(batch_size, len(starts), batch_size)))
    ).combine_chunks()
