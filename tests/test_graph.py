"""Tests for graph algorithms on long chains and cycles, which need the most iterations."""

import pytest

from featurerec.graph.browsing import autoplay_loops, browse_distance
from featurerec.graph.components import connected_components
from featurerec.graph.walks import pagerank
from featurerec.recommenders.allocation import cap_exposure
from tests import brute_force
from tests.support import assert_same_rows, table

EDGES_SCHEMA = "item_id long, other_id long"


def items(spark, count):
    return spark.range(count).toDF("item_id")


def test_long_chain_and_large_star_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(499)]
        + [(999, node) for node in range(500, 999)]
        + [(1000, 1000)]
    )
    actual = connected_components(items(spark, 1002), table(spark, edges, EDGES_SCHEMA))
    assert_same_rows(actual, brute_force.components(range(1002), edges))


def test_cycle_detection_is_exact_for_long_tails_and_cycles(spark):
    successors = {node: node + 1 for node in range(150)} | {150: 80}
    successors |= {200 + node: 200 + (node + 5) % 16 for node in range(16)} | {
        -1: -2,
        -2: -1,
        -3: 207,
    }
    actual = autoplay_loops(table(spark, list(successors.items()), EDGES_SCHEMA))
    assert_same_rows(actual, brute_force.find_cycles(successors))


def test_browse_distance_follows_directed_edges_and_breaks_ties_by_lowest_source(spark):
    edges = [(node, node + 1) for node in range(20)] + [(21, 3)]
    actual = browse_distance(
        items(spark, 22), table(spark, edges, EDGES_SCHEMA), front_page=[21, 2]
    )
    reachable = [(node, node - 2, 2) for node in range(2, 21)]
    assert_same_rows(
        actual, [(0, None, None), (1, None, None), (21, 0, 21), *reachable]
    )


def test_cap_exposure_resolves_cascading_rejections(spark):
    recs = [
        (page, page + step, 100 - 2 * page - step)
        for page in range(1, 6)
        for step in (0, 1)
    ] + [(0, 1, 100)]
    actual = cap_exposure(
        table(spark, recs, f"{EDGES_SCHEMA}, score long"), per_page=1, per_item=1
    )
    assert_same_rows(
        actual.select("item_id", "other_id"), [(page, page + 1) for page in range(6)]
    )


def test_pagerank_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(
            items(spark, 2),
            table(spark, [(0, 1, 5)], f"{EDGES_SCHEMA}, score long"),
            damping=1,
        )
