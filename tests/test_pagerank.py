"""Tests for the PageRank graph representation."""

from featurerec.graph.walks import pagerank, build_transitions
from tests.support import assert_same_rows, rows, table


def test_transitions_are_stored_as_flat_integer_arrays(spark):
    edges = table(
        spark, [(0, 1, 6), (1, 0, -2)], "item_id long, other_id long, score long"
    )
    assert sorted(rows(build_transitions(edges))) == [
        (0, [1], [6], 6),
        (1, [0], [0], 1),
    ]
    assert_same_rows(
        pagerank(spark.range(3).toDF("item_id"), edges),
        [(0, 1 / 3.85), (1, 1.85 / 3.85), (2, 1 / 3.85)],
    )
