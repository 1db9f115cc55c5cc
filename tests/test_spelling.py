"""Tests for formatting full recommendation lists as text lines."""

import pytest
from featurerec.operators.recommend import recommendation_lines
from tests.support import create_catalog_df, generate_dense_catalog, final_plan

CATALOG = generate_dense_catalog(60) | {
    -(2**63): [1],
    -1: [2, 1],
    2**63 - 1: [1, 2],
    16**8: [3],
    70: [70],
    71: None,
}


def format_line(item_id, entries):
    return (
        f"{item_id % 2**64:08x} => ["
        + ",".join(f"{other_id % 2**64:08x}={score}" for other_id, score in entries)
        + "]"
    )


def test_recommendation_lines_does_not_explode_matches(spark):
    assert "Generate" not in final_plan(
        recommendation_lines(create_catalog_df(spark, CATALOG))
    )
