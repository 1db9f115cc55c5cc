"""Compute each item's best position across the full ranked lists of the items with a hot feature.

Every cohort has one *far list*: all items with any of its hot features, ranked by those features alone. A
member's own list differs from it by a few *moves*: the member itself is removed, and each near candidate is
removed from its far position, if it has one, and inserted at its true position. Between two moves, far entries
keep their order and are shifted by a constant.

The cohort sizes give a lower and an upper bound on every position. A far list is expanded only down to its
*floor*: the lowest score at which, by those bounds, some item may still reach its best position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.numbers import bit_length
from featurerec.matching.cohorts import HotFeatureSplit, profile_sums
from featurerec.plans.scratch import materialize
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import tiled_join

# Tie-break order for rows with the same score and id: insertion, then removal, then the far entry.
_ENTERS, _LEAVES, _FAR_ENTRY = 0, 1, 2
_SORT_COLUMNS = ["complement", "other_id", "event"]

# Long intervals are distributed across the cluster in chunks of this many slots before they are exploded.
_CHUNK_SIZE = 4096


def compute_best_positions(split: HotFeatureSplit) -> DataFrame:
    """Return ``item_id, best_position`` for every item in a hot query's list. ``split`` must come from a self-join."""
    near = get_near_entries(split)
    prefixes, min_scores = get_far_list_prefixes(split, near)
    events = Sequences.of(
        prefixes.unionByName(_build_move_events(split, near, min_scores)),
        ["cohort"],
        _SORT_COLUMNS,
    )
    is_far_entry = F.col("event") == _FAR_ENTRY
    indexed_events = materialize(
        events.sum_before("slot", is_far_entry.cast("int")).rows
    )
    far_entries = indexed_events.where(is_far_entry)
    lengths = far_entries.groupBy("cohort").agg(F.count("*").alias("length"))

    item_window = Window.partitionBy("item_id").orderBy(*_SORT_COLUMNS)
    is_insertion = F.col("event") == _ENTERS
    moves = lookup(
        indexed_events.where(~is_far_entry), lengths, "cohort", "left"
    ).withColumns(
        {
            "shift": F.sum(F.when(is_insertion, 1).otherwise(-1)).over(item_window),
            "is_first": F.row_number().over(item_window) == 1,
            "next_slot": F.coalesce(
                F.lead("slot").over(item_window), "length", F.lit(0)
            ),
        }
    )
    moves = materialize(moves)
    near = moves.where(is_insertion).select(
        "other_id", (F.col("slot") + F.col("shift")).alias("position")
    )

    start = F.col("slot") + (~is_insertion).cast("int")
    intervals = moves.select(
        "cohort", start.alias("start"), F.col("next_slot").alias("end"), "shift"
    ).union(moves.where("is_first").select("cohort", F.lit(0), "slot", F.lit(0)))
    far = far_entries.join(_min_shift_per_slot(intervals), ["cohort", "slot"]).select(
        "other_id", F.col("slot") + 1 + F.col("shift")
    )
    positions_by_item = near.union(far).groupBy(F.col("other_id").alias("item_id"))
    return positions_by_item.agg(F.min("position").cast("int").alias("best_position"))


def get_far_list_prefixes(
    split: HotFeatureSplit, near: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of every far list down to its score floor, and the floors as ``cohort, floor``."""
    cohort_sizes = split.offered.cohorts.select("first_id", "cohort", "size").toDF(
        "other_id", "other_cohort", "size"
    )
    far = materialize(
        lookup(split.cohort_join.scores(), cohort_sizes, "other_id").drop("other_id")
    )
    right_members = split.offered.members.select("item_id", "cohort").toDF(
        "other_id", "other_cohort"
    )
    bounds = _compute_position_bounds(split, far, near)
    bounds_key = ["cohort", "score"]
    bounded_far = lookup(far, bounds, bounds_key)
    bounded_near = lookup(near, bounds, bounds_key)

    # A cohort's last member is guaranteed a position if some other item counted in `steady` ranks it there or better.
    is_guaranteed = F.col("steady") > (F.col("cohort") == F.col("other_cohort")).cast(
        "int"
    )
    cohort_upper_bounds = (
        bounded_far.where(is_guaranteed)
        .groupBy("other_cohort")
        .agg(F.min("latest").alias("assured"))
    )
    item_upper_bounds = (
        bounded_near.select("other_id", F.col("latest").alias("assured"))
        .unionByName(
            lookup(right_members, cohort_upper_bounds, "other_cohort").drop(
                "other_cohort"
            )
        )
        .groupBy("other_id")
        .agg(F.min("assured").alias("assured"))
    )
    eligible_far = lookup(
        bounded_far, cohort_upper_bounds, "other_cohort", "left"
    ).where(
        F.isnull("assured")
        | (F.col("earliest") + F.col("size") - 1 <= F.col("assured"))
    )
    eligible_near = lookup(bounded_near, item_upper_bounds, "other_id").where(
        F.col("earliest") <= F.col("assured")
    )
    eligible_scores = eligible_far.select(bounds_key).union(
        eligible_near.select(bounds_key)
    )
    min_scores = materialize(
        eligible_scores.groupBy("cohort").agg(F.min("score").alias("floor"))
    )

    top_cohort_pairs = materialize(
        lookup(far, min_scores, "cohort").where(F.col("score") >= F.col("floor"))
    )
    prefixes = tiled_join(top_cohort_pairs, right_members, "other_cohort")
    return (
        prefixes.select(
            _event_columns(F.lit(None), "other_id", F.col("score"), _FAR_ENTRY)
        ),
        min_scores,
    )


def get_near_entries(split: HotFeatureSplit) -> DataFrame:
    """Return ``cohort, item_id, other_id, score`` for the near pairs, with their ``far_score`` if they have one."""
    pairs = split.near_pairs().select(
        "item_id", "other_id", "score", F.col("hot.score").alias("far_score")
    )
    return materialize(
        pairs.join(split.asking.members.select("item_id", "cohort"), "item_id")
    )


def _compute_position_bounds(
    split: HotFeatureSplit, far: DataFrame, near: DataFrame
) -> DataFrame:
    """Compute the ``earliest`` and ``latest`` possible position of each ``score`` in the lists of a ``cohort``.

    ``steady`` counts the members whose lists have no far entry demoted by negative points.
    """
    item_move_counts = near.groupBy("item_id").agg(
        F.count("*").alias("entering"),
        F.count_if(F.col("score") < F.col("far_score")).alias("sinking"),
    )
    cohort_move_stats = (
        split.asking.members.join(item_move_counts, "item_id", "left")
        .fillna(0, ["entering", "sinking"])
        .groupBy("cohort")
        .agg(F.max("entering"), F.max("sinking"), F.count_if(F.col("sinking") == 0))
        .toDF("cohort", "entering", "sinking", "steady")
    )
    scores = far.select("cohort", "score", "size").union(
        near.select("cohort", "score", F.lit(0))
    )
    score_counts = scores.groupBy("cohort", "score").agg(F.sum("size").alias("tied"))
    cumulative_count = F.sum("tied").over(
        Window.partitionBy("cohort").orderBy(F.desc("score"))
    )
    earliest = cumulative_count - F.col("tied") - F.col("sinking")
    latest = cumulative_count + F.col("entering")
    bounds = score_counts.join(cohort_move_stats, "cohort").withColumns(
        {"earliest": earliest, "latest": latest}
    )
    return materialize(bounds.select("cohort", "score", "earliest", "latest", "steady"))


def _event_columns(
    item_id: Column, other_id: str, score: Column, event: int | Column
) -> list[Column]:
    """Return the column expressions for a row of a cohort's event sequence."""
    return [
        F.col("cohort"),
        item_id.alias("item_id"),
        F.col(other_id).alias("other_id"),
        F.bitwise_not(score).alias("complement"),
        F.lit(event).alias("event"),
    ]


def _build_move_events(
    split: HotFeatureSplit, near: DataFrame, min_scores: DataFrame
) -> DataFrame:
    members = split.asking.members
    item_id = F.col("item_id")
    self_score = profile_sums(split.join.scorer, F.col("profile"), F.col("profile"))[
        "score"
    ]
    event_scores = F.create_map(F.lit(_ENTERS), "score", F.lit(_LEAVES), "far_score")
    moves = (
        lookup(near, min_scores, "cohort")
        .select(
            "cohort",
            "item_id",
            "other_id",
            "floor",
            F.explode(event_scores).alias("event", "place"),
        )
        .where(F.col("place") >= F.col("floor"))
    )
    return moves.select(
        _event_columns(item_id, "other_id", F.col("place"), F.col("event"))
    ).union(members.select(_event_columns(item_id, "item_id", self_score, _LEAVES)))


def _min_shift_per_slot(intervals: DataFrame) -> DataFrame:
    """For each ``cohort, slot``, return the minimum ``shift`` of the intervals ``[start, end)`` that contain it.

    Each interval is split into dyadic intervals (aligned, with power-of-two widths). The many intervals of a
    large cohort are then deduplicated to a few dyadic ones before any is exploded into slots.
    """

    def aggregate_min_shift(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy("cohort", *group_columns).agg(F.min("shift").alias("shift"))

    start = F.col("start")
    end = F.col("end")
    width = F.col("width")
    levels = F.sequence(F.lit(0), bit_length(end - start) - 1)
    first = start + F.pmod(-start, width)
    last = end - F.pmod(end, width) - width
    # The first or last dyadic interval is needed if its sibling would extend beyond the original interval.
    boundary_starts = F.array(
        F.when(first % (2 * width) != 0, first), F.when(last % (2 * width) == 0, last)
    )
    dyadic_intervals = (
        intervals.where(start < end)
        .withColumn("level", F.explode(levels))
        .withColumn(
            "width", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level"))
        )
        .where(first <= last)
        .select("cohort", "shift", "width", F.explode(boundary_starts).alias("start"))
        .where(start.isNotNull())
    )
    chunks = aggregate_min_shift(dyadic_intervals, "start", "width").select(
        "cohort",
        "shift",
        F.least(width, F.lit(_CHUNK_SIZE)).alias("width"),
        F.explode(F.sequence(start, start + width - 1, F.lit(_CHUNK_SIZE))).alias(
            "start"
        ),
    )
    slots = aggregate_min_shift(chunks, "start", "width").withColumn(
        "slot", F.explode(F.sequence(start, start + width - 1))
    )
    return aggregate_min_shift(slots, "slot")
