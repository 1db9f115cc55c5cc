"""Score-weighted random sampling of recommendations, so that long-tail items get shown and tested."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.chance import random_below, random_fraction
from featurerec.functions.features import shared_ranks
from featurerec.functions.numbers import truncating_divide, array_sum_by
from featurerec.functions.scoring import DEFAULT_WEIGHTS
from featurerec.operators.catalog import feature_postings
from featurerec.operators.scoring import score_pairs, with_pair_features
from featurerec.plans.scratch import materialize
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import lookup, top_per_group
from featurerec.plans.tiles import tiled_join

_PROPOSALS_PER_DRAW = 4
_PAIR_KEY = ["item_id", "other_id"]
_DRAW_COLUMNS = ["item_id", "draw", "other_id", "score"]


def sample_recommendations(
    catalog: DataFrame, draws: int = 3, seed: int = 42
) -> DataFrame:
    """Sample each item's positively scored candidates in proportion to score, without replacement.

    The output columns are ``item_id, draw, other_id, score``. Rejection sampling avoids enumerating full lists. A
    *cell* is the set of items with a given feature at a given rank. Its members all contribute the same points to
    an item, which serve as their proposal weight. The few items that run out of proposals fall back to an
    exponential race over their remaining candidates. An item's sample depends only on the seed and its own list.
    """
    catalog = materialize(catalog.select("item_id", "features"))
    postings = feature_postings(catalog)
    cell_members = postings.select(
        F.struct("feature_id", "feature_rank").alias("cell"),
        F.col("item_id").alias("other_id"),
    )
    cell_slots = materialize(
        Sequences.of(cell_members, ["cell"], ["other_id"])
        .sum_before("slot", F.lit(1))
        .rows
    )
    cell_sizes = (
        cell_slots.groupBy("cell")
        .count()
        .withColumn("feature_id", F.col("cell.feature_id"))
    )
    cells = materialize(
        lookup(postings, cell_sizes, "feature_id")
        .withColumn(
            "points",
            DEFAULT_WEIGHTS.points(F.col("feature_rank"), F.col("cell.feature_rank")),
        )
        .where(F.col("points") > 0)
    )
    proposals = lookup(
        _sample_slots(cells, draws * _PROPOSALS_PER_DRAW, seed),
        cell_slots,
        ["cell", "slot"],
    )
    sampled = materialize(_accept_proposals(proposals, catalog, draws, seed))

    complete = sampled.where(F.col("draw") == draws)
    incomplete = materialize(
        cells.join(complete, "item_id", "left_anti").select("item_id", "cell")
    )
    remaining = (
        tiled_join(incomplete, cell_slots, "cell")
        .select(_PAIR_KEY)
        .distinct()
        .join(sampled, _PAIR_KEY, "left_anti")
    )
    fallback = _sample_by_exponential_race(
        score_pairs(remaining.where(F.col("item_id") != F.col("other_id")), catalog),
        draws,
        seed,
    )
    combined = sampled.withColumn("turn", F.col("draw")).union(
        fallback.withColumn("turn", F.col("draw") + draws)
    )
    return top_per_group(combined, ["item_id"], ["turn"], draws, "draw").select(
        _DRAW_COLUMNS
    )


def _sample_by_exponential_race(scores: DataFrame, draws: int, seed: int) -> DataFrame:
    """Give each candidate an exponential random key with rate ``score`` and keep the ``draws`` smallest per item."""
    sort_key = -F.log(random_fraction(seed, *_PAIR_KEY)) / F.col("score")
    sampled = top_per_group(
        scores.where(F.col("score") > 0),
        ["item_id"],
        [sort_key, "other_id"],
        draws,
        "draw",
    )
    return sampled.select(_DRAW_COLUMNS)


def _sample_slots(cells: DataFrame, attempts: int, seed: int) -> DataFrame:
    """Sample one cell member per item and attempt, weighted by points, as ``item_id, attempt, cell, slot``."""
    item_window = Window.partitionBy("item_id")
    cell_weight = F.col("count") * F.col("points")
    random_value = random_below(
        F.col("all_tickets"), seed, F.lit("ticket"), "item_id", "attempt"
    )
    offset = random_value - F.col("first_ticket")
    return (
        cells.withColumn(
            "first_ticket",
            F.sum(cell_weight).over(item_window.orderBy("cell")) - cell_weight,
        )
        .withColumn("all_tickets", F.sum(cell_weight).over(item_window))
        .withColumn("attempt", F.explode(F.sequence(F.lit(1), F.lit(attempts))))
        .where((offset >= 0) & (offset < cell_weight))
        .select(
            "item_id",
            "attempt",
            "cell",
            truncating_divide(offset, F.col("points")).alias("slot"),
        )
    )


def _accept_proposals(
    proposals: DataFrame, catalog: DataFrame, draws: int, seed: int
) -> DataFrame:
    """Accept each proposal with probability equal to its net score divided by the sum of its positive points."""
    points = F.transform(
        shared_ranks(F.col("features"), F.col("other_features")),
        lambda shared: DEFAULT_WEIGHTS.points(
            shared["item_rank"], shared["other_rank"]
        ),
    )
    random_value = random_fraction(seed, F.lit("accept"), "item_id", "attempt")
    accepted = (
        with_pair_features(
            proposals.where(F.col("item_id") != F.col("other_id")), catalog
        )
        .withColumn("points", points)
        .withColumn("score", array_sum_by(F.col("points"), lambda x: x))
        .where(
            random_value * array_sum_by(F.col("points"), _positive_part)
            < F.col("score")
        )
        .groupBy(*_PAIR_KEY, "score")
        .agg(F.min("attempt").alias("attempt"))
    )
    return top_per_group(accepted, ["item_id"], ["attempt"], draws, "draw").select(
        _DRAW_COLUMNS
    )


def _positive_part(points: Column) -> Column:
    return F.greatest(points, F.lit(0))
