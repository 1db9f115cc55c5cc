"""Tests for the utilities that bound task size and for the main operators' physical plans."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import featurerec as fr
from featurerec.matching.join import FeatureJoin
from featurerec.plans import settings
from featurerec.plans.scratch import (
    CHECKPOINT_DIR,
    IterationCheckpointer,
    materialize,
    scratch_scope,
)
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import top_per_group, top_per_group_except, with_group_size
from featurerec.plans.tiles import BLOCK, FanOut, join_blocks, tiled_join
from featurerec.sources.tables import MOVIES
from tests.support import (
    assert_same_rows,
    create_catalog_df,
    final_plan,
    rows,
    create_session,
    table,
)


def skewed_rows(spark, num_rows, value_col):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(value_col))


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_tiled_join_matches_regular_join(spark):
    session = create_session(spark, "cohorts")
    left = skewed_rows(session, 200, "a")
    right = skewed_rows(session, 90, "b").where("key != 3")
    assert_same_rows(tiled_join(left, right, "key"), left.join(right, "key"))


def test_hot_key_is_distributed_across_partitions_in_bounded_blocks(spark):
    session = create_session(spark, "cohorts")
    left = skewed_rows(session, 600, "a")
    right = skewed_rows(session, 600, "b")
    blocks = join_blocks(
        left, right, "key", FanOut.measure(left, right, "key"), partitions=8
    )
    block_size = F.size(f"{BLOCK}.b")
    partition_stats = rows(
        blocks.groupBy(F.spark_partition_id()).agg(F.sum(block_size), F.max(block_size))
    )
    pair_counts = [pair_count for _, pair_count, _ in partition_stats]
    assert max(pair_counts) < 2 * sum(pair_counts) / 8
    assert max(
        max_block_size for *_, max_block_size in partition_stats
    ) <= 2 * settings.tile_rows(session)


def test_tiled_join_tiles_only_hot_keys(spark):
    session = create_session(spark, "cohorts")
    left = skewed_rows(session, 200, "a")
    right = skewed_rows(session, 200, "b")
    plan = final_plan(tiled_join(left, right, "key"))
    assert "LeftOuter" not in plan
    assert plan.count("LeftAnti") == 2


def test_aqe_splits_skewed_join_with_aggregated_lookup(spark):
    session = create_session(spark, "cohorts")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    assert "skew=true" in final_plan(
        with_group_size(skewed_rows(session, 20_000, "a"), "key", "size")
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, limit):
    top = top_per_group(skewed_rows(spark, 3000, "a"), ["key"], [F.desc("a")], limit)
    assert_same_rows(
        top.where("key = 0"),
        [(0, 3000 - 2 * position, position) for position in range(1, limit + 1)],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = final_plan(top_per_group(skewed_rows(spark, 100, "a"), ["key"], ["a"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_excluded_rows_do_not_count_toward_limit(spark):
    excluded = table(
        spark, [(0, 0), (0, 0), (0, 4), (0, 5), (1, 1), (1, 51)], "key long, a long"
    )
    top = top_per_group_except(
        skewed_rows(spark, 100, "a"), ["key"], ["a"], 2, excluded
    )
    assert_same_rows(
        top.where("key < 4"), [(0, 2, 1), (0, 6, 2), (3, 3, 1), (3, 53, 2)]
    )


@pytest.mark.parametrize("gather", [None, lambda df: df.repartition(2, "key")])
def test_ignores_null_exclusions_and_keeps_duplicate_rows(spark, gather):
    df = table(
        spark,
        [(0, None), (0, 1), (0, 1), (0, 2), (0, 2), (0, 3), (None, 1)],
        "key long, a long",
    )
    excluded = table(spark, [(0, None), (0, 1), (None, 1), (5, 5)], "key long, a long")
    top = top_per_group_except(df, ["key"], ["a"], 3, excluded, gather)
    assert_same_rows(top, [(0, None, 1), (0, 2, 2), (0, 2, 3), (None, 1, 1)])


def test_sequences_propagate_values_across_partitions_of_large_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "9")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    owners = [1, 2, 2, 2, 2, 3]
    events = [
        (rng.choice(owners), time, time if rng.random() < 0.06 else None)
        for time in range(200)
    ]
    sequences = Sequences.of(
        table(session, events, "owner int, time int, value int"), ["owner"], ["time"]
    )
    assert len(sequences.rows.inputFiles()) == 9

    expected = []
    for owner, time, value in events:
        earlier = [v for o, t, v in events if o == owner and t < time and v is not None]
        later = [v for o, t, v in events if o == owner and t > time and v is not None]
        expected.append(
            (
                owner,
                time,
                value,
                sum(earlier),
                max(earlier, default=None),
                min(later, default=None),
            )
        )
    value = F.col("value")
    actual = (
        sequences.sum_before("sum", value)
        .last_before("last", value)
        .first_after("next", value)
    )
    assert_same_rows(actual.rows, expected)


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = get_input_dir(materialize(outer_df))
        assert scoped_dir.is_relative_to(spark.conf.get(CHECKPOINT_DIR))
    assert not scoped_dir.exists()
    assert outer_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first = checkpointer.advance(spark.range(3))
    first_dir = get_input_dir(first)
    second = checkpointer.advance(first.withColumn("id", F.col("id") + 1))
    assert not first_dir.exists()
    assert_same_rows(second, [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    "operator", [fr.recommend, fr.recommend_all, fr.top_recommendations]
)
def test_pairs_are_exploded_aggregated_and_ranked_in_one_stage(
    spark, awkward_dir, operator
):
    plan = final_plan(operator(fr.load_catalog(MOVIES.load(spark, awkward_dir))))
    assert plan.index("Generate inline") < plan.index("Exchange")
    assert (
        "ReadSchema: struct<item_id:bigint,feature_id:bigint,feature_rank:int>" in plan
    )
    assert "features:array" not in plan
    assert not any(
        unwanted in plan
        for unwanted in ("Cartesian", "Broadcast", "Python", "SinglePartition")
    )


@pytest.mark.parametrize(("limit", "is_gathered"), [(60, True), (59, False)])
def test_item_matches_are_colocated_only_if_total_fan_out_is_within_limit(
    spark, limit, is_gathered
):
    session = spark.newSession()
    session.conf.set(settings.GATHER_ROWS, limit)
    catalog = (
        {0: list(range(1, 31))} | {item: [item] for item in range(1, 31)} | {99: [99]}
    )
    plan = final_plan(
        FeatureJoin.within(
            fr.feature_postings(create_catalog_df(session, catalog))
        ).scores()
    )
    assert (plan.index("Generate inline") < plan.index("Exchange")) == is_gathered
