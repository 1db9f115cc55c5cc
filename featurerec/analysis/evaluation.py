"""Offline evaluation of recommendation scores against observed viewer behavior."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.scoring import score_pairs
from featurerec.plans.sequences import Sequences


def evaluate_next_like(
    postings: DataFrame, likes: DataFrame, cutoffs: Sequence[int] = (1, 5, 10, 50)
) -> DataFrame:
    """Measure how often a viewer's next like is among the top recommendations for their previous like.

    Returns ``cutoff, trials, hits, hit_rate`` and ``mrr`` (mean reciprocal rank) for each cutoff.
    """
    top_recs = top_matches(FeatureJoin.within(postings), max(cutoffs))
    outcomes = count_like_transitions(likes).join(
        top_recs, ["item_id", "other_id"], "left"
    )

    def build_metrics(cutoff: int) -> Column:
        hits = F.when(F.col("position") <= cutoff, F.col("trials"))
        total_trials = F.zeroifnull(F.sum("trials"))
        total_hits = F.zeroifnull(F.sum(hits))
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            total_trials.alias("trials"),
            total_hits.alias("hits"),
            F.try_divide(total_hits, total_trials).alias("hit_rate"),
            F.try_divide(
                F.zeroifnull(F.sum(hits / F.col("position"))), total_trials
            ).alias("mrr"),
        )

    return outcomes.agg(F.array(*map(build_metrics, cutoffs)).alias("measures")).select(
        F.inline("measures")
    )


def count_like_transitions(likes: DataFrame) -> DataFrame:
    """Count consecutive likes as ``item_id, other_id, trials``, using each viewer's first like of each item."""
    first_likes = (
        likes.dropna(subset=["viewer_id", "item_id", "liked_at"])
        .groupBy("viewer_id", F.col("item_id").alias("other_id"))
        .agg(F.min(F.struct("liked_at", "like_id")).alias("first"))
        .select("viewer_id", "other_id", "first.*")
    )
    histories = Sequences.of(first_likes, ["viewer_id"], ["liked_at", "like_id"])
    transitions = histories.last_before("item_id", F.col("other_id")).rows.dropna(
        subset=["item_id"]
    )
    return transitions.groupBy("item_id", "other_id").agg(F.count("*").alias("trials"))


def click_counts(impressions: DataFrame) -> DataFrame:
    """Aggregate impressions into ``item_id, other_id, slot, shown, n_clicked`` after dropping nulls and duplicates."""
    valid_impressions = (
        impressions.select("impression_id", "item_id", "other_id", "slot", "clicked")
        .dropna()
        .distinct()
    )
    return valid_impressions.groupBy("item_id", "other_id", "slot").agg(
        F.count("*").alias("shown"), F.count_if("clicked").alias("n_clicked")
    )


def click_rate_by_score(catalog: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return ``score, slot, shown, n_clicked, click_rate`` for impressions of items in the catalog."""
    scored = score_pairs(click_counts(impressions), catalog).dropna(subset=["score"])
    totals = scored.groupBy("score", "slot").agg(
        F.sum("shown").alias("shown"), F.sum("n_clicked").alias("n_clicked")
    )
    return totals.withColumn("click_rate", F.col("n_clicked") / F.col("shown"))
