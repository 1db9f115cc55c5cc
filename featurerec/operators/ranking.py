"""Rank recommendations by descending score, breaking ties by ascending id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import collect_recs, list_order


def rank_recommendations(scores: DataFrame) -> DataFrame:
    """Add each entry's ``position`` in its item's list. Flat rows can spill to disk, so this suits very long lists."""
    rank_window = Window.partitionBy("item_id").orderBy(*list_order())
    return scores.withColumn("position", F.row_number().over(rank_window))


def collect_recommendations(scores: DataFrame) -> DataFrame:
    """Aggregate each item's scores into ``recs``, dropping duplicates and entries with a null id or score."""
    is_complete = F.col("other_id").isNotNull() & F.col("score").isNotNull()
    return (
        scores.select("item_id", "other_id", "score")
        .distinct()
        .groupBy("item_id")
        .agg(collect_recs(is_complete))
    )


def merge_recommendations(partial_recs: DataFrame, recs_col: str = "recs") -> DataFrame:
    """Merge each item's partial lists into one ``recs`` array, which is empty if all of them are empty.

    Scores are never summed: identical entries are deduplicated, and an id with two different scores appears twice.
    """
    valid_recs = partial_recs.where(F.col("item_id").isNotNull())
    return collect_recommendations(
        valid_recs.select("item_id", F.inline_outer(recs_col))
    )


def flatten_recommendations(recs: DataFrame) -> DataFrame:
    """Explode ``recs`` into ``item_id, other_id, score, position`` rows."""
    entries = recs.select("item_id", F.posexplode("recs").alias("index", "entry"))
    return entries.select(
        "item_id",
        "entry.other_id",
        "entry.score",
        (F.col("index") + 1).alias("position"),
    )
