"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.matching.links import find_mutual_links
from featurerec.operators.catalog import feature_postings
from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup

# The score, in both directions, of two items that have the same first three features.
FRANCHISE_SCORE = 33


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node with an edge. Nodes share a root if and only if they are connected.

    ``edges`` are undirected ``item_id, other_id`` rows. Each iteration merges every node into a nearby node
    with a low random priority. This removes a constant fraction of the nodes regardless of their ids, so even a
    long chain needs only a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer()
    root_mappings = []
    edges = checkpointer.advance(_normalize_edges(edges))
    for seed in count():
        root_mappings.append(materialize(_choose_roots(edges, seed)))
        edges = checkpointer.advance(
            _normalize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "item_id", root_mappings[-1]),
                    "other_id",
                    root_mappings[-1],
                )
            )
        )
        if edges.isEmpty():
            break
    # Later mappings cover fewer nodes, so composing them in reverse keeps the joins small.
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = _replace_with_roots(mapping, "root", roots)
    return roots


def connected_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``item_id, component_id, component_size`` for ``items``. A component's id is its minimum item id."""
    singletons = items.select("item_id", F.col("item_id").alias("root"))
    labels = materialize(
        _replace_with_roots(singletons, "root", component_roots(edges))
    )
    components = labels.groupBy("root").agg(
        F.min("item_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(labels, components, "root").drop("root")


def related_components(catalog: DataFrame) -> DataFrame:
    """Return the :func:`connected_components` of the graph that links items sharing a feature."""
    postings = feature_postings(catalog)
    # Linking each item to the feature's minimum item id gives the same connectivity as linking all pairs.
    min_item_per_feature = postings.groupBy("feature_id").agg(
        F.min("item_id").alias("other_id")
    )
    return connected_components(
        catalog, lookup(postings, min_item_per_feature, "feature_id")
    )


def franchise_clusters(
    postings: DataFrame, threshold: int = FRANCHISE_SCORE
) -> DataFrame:
    """Cluster items connected by high mutual scores and return ``item_id, links, cluster_id, cluster_size``."""
    links = find_mutual_links(postings, threshold)
    clusters = connected_components(links.degrees, links.edges).toDF(
        "item_id", "cluster_id", "cluster_size"
    )
    return links.degrees.join(clusters, "item_id")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where(F.col("item_id") != F.col("other_id")).select(
        F.least("item_id", "other_id").alias("item_id"),
        F.greatest("item_id", "other_id").alias("other_id"),
    )
    return canonical_edges.distinct()


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, root`` by moving twice to the lowest-priority node among the current node and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), column).alias("priority"),
                F.col(column).alias("root"),
            )
            for column in edges.columns
        )
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), F.explode(F.array(*edges.columns)).alias("node")
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["root"].alias("root"))
    return _replace_with_roots(parents, "root", parents)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmapped nodes unchanged."""
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("_moved"))
    return (
        lookup(df, mapping, column, "left")
        .withColumn(column, F.coalesce("_moved", column))
        .select(*df.columns)
    )
