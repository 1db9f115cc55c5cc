"""Tests for random-walk recommendations against a brute-force enumeration of all walks."""

import random
from collections import Counter

import pytest

from featurerec.graph.walks import discoveries
from tests.support import assert_same_rows, final_plan, create_session, table


def iter_visit_probabilities(adjacency, item_id, probability, hops):
    edge_weights = {
        other_id: score
        for other_id, score in adjacency.get(item_id, {}).items()
        if score > 0
    }
    for other_id, weight in edge_weights.items() if hops else ():
        next_probability = probability * weight / sum(edge_weights.values())
        yield other_id, next_probability
        yield from iter_visit_probabilities(
            adjacency, other_id, next_probability, hops - 1
        )


@pytest.mark.parametrize("hops", [2, 4])
def test_discoveries_match_brute_force_without_shuffling_walks(spark, hops):
    rng = random.Random(5)
    adjacency = {
        n: {
            other_id: rng.randint(-2, 9)
            for other_id in {0, *rng.sample(range(70), 3)} - {n}
        }
        for n in range(60)
    }
    expected = []
    for item_id, neighbors in adjacency.items():
        visit_scores = Counter()
        for other_id, probability in iter_visit_probabilities(
            adjacency, item_id, 1.0, hops
        ):
            visit_scores[other_id] += probability
        top_five = sorted(
            (-round(visit_scores[other_id], 9), other_id)
            for other_id in visit_scores.keys() - {item_id, *neighbors}
        )[:5]
        expected += [
            (item_id, other_id, visit_scores[other_id], position)
            for position, (_, other_id) in enumerate(top_five, 1)
        ]

    edges = [
        (item_id, *entry)
        for item_id, neighbors in adjacency.items()
        for entry in neighbors.items()
    ]
    result_df = discoveries(
        table(
            create_session(spark, "cohorts"),
            edges,
            "item_id long, other_id long, score long",
        ),
        hops,
    )
    assert_same_rows(result_df, expected)
    plan = final_plan(result_df)
    assert "reach#" not in plan[plan.index("Exchange") :]
