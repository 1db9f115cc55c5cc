"""Community detection on the top-N recommendation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.lists import list_order
from featurerec.plans import settings
from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup, top_per_group, with_group_size
from featurerec.plans.tiles import estimate_partitions

# Iterations per query plan. Iterations in the same plan reuse one shuffle of the graph.
_PASSES_PER_PLAN = 5


def propagate_labels(
    items: DataFrame, recommendations: DataFrame, passes: int = 10
) -> DataFrame:
    """Run synchronous label propagation and return ``item_id, community_id, community_size``.

    Two items are neighbours if either recommends the other. In each iteration, every item takes the most frequent
    label among itself and its neighbours; ties go to the lowest label. Each vote is shuffled once per iteration.
    If a high-degree node has too many votes for one task, votes are pre-aggregated before the shuffle to avoid skew.
    """
    self_loops = items.select("item_id", F.col("item_id").alias("voter"))
    symmetric_edges = recommendations.select(
        F.stack(F.lit(2), "item_id", "other_id", "other_id", "item_id")
    )
    spark = items.sparkSession
    edges = materialize(self_loops.union(symmetric_edges).distinct())
    salt = F.pmod(
        F.xxhash64("item_id"), F.ceil(F.col("degree") / settings.tile_rows(spark))
    ).alias("strip")
    by_voter = with_group_size(edges, "voter", "degree").groupBy(
        "voter", "degree", salt
    )
    adjacency = materialize(
        by_voter.agg(F.sort_array(F.collect_list("item_id")).alias("neighbours"))
    )
    num_votes, max_degree = (
        count or 0
        for count in adjacency.agg(F.sum(F.size("neighbours")), F.max("degree")).first()
    )

    checkpointer = IterationCheckpointer()
    labels = self_loops.toDF("item_id", "community_id")
    for iteration in range(1, passes + 1):
        labelled = lookup(
            adjacency, labels.withColumnRenamed("item_id", "voter"), "voter"
        )
        votes = labelled.select(
            F.explode("neighbours").alias("item_id"), "community_id"
        )
        if max_degree <= settings.gather_rows(spark):
            votes = votes.repartition(estimate_partitions(spark, num_votes), "item_id")
        vote_counts = votes.groupBy("item_id", "community_id").count()
        top_labels = top_per_group(
            vote_counts, ["item_id"], list_order("count", "community_id"), 1
        )
        labels = top_labels.select("item_id", "community_id")
        if iteration % _PASSES_PER_PLAN == 0 or iteration == passes:
            labels = checkpointer.advance(labels)
    return with_group_size(labels, "community_id", "community_size").select(
        "item_id", "community_id", "community_size"
    )
