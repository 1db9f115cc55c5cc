"""Tests for task sizing when updating and matching taste profiles."""

import pytest

from featurerec import feature_postings
from featurerec.plans import tiles
from featurerec.plans.settings import GATHER_ROWS
from featurerec.streaming import likes
from tests.support import assert_same_rows, create_catalog_df, table


def test_aggregation_parallelism_scales_with_batch_size(spark, tmp_path, monkeypatch):
    partition_counts = []
    original_materialize = likes.materialize
    monkeypatch.setattr(
        likes,
        "materialize",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_materialize(df),
    )
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 100)
    job = likes.TasteProfiles(
        str(tmp_path), create_catalog_df(spark, {0: [7, 8], 1: [8]})
    )
    job.apply(
        spark.range(200).selectExpr("id div 2 AS viewer_id", "id % 2 AS item_id"), 1
    )
    assert_same_rows(
        job.result(), [(viewer_id, [8, 7], [9, 5]) for viewer_id in range(100)]
    )
    assert partition_counts[0] >= 10
