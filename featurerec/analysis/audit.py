"""Validation of exported recommendation lists against the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import order_key
from featurerec.functions.scoring import DEFAULT_WEIGHTS, Weights, pair_score
from featurerec.operators.candidates import count_related
from featurerec.operators.catalog import feature_postings
from featurerec.operators.scoring import with_pair_features
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.sources.lines import parse_recommendation_lines


def audit_lines(
    lines: DataFrame, catalog: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Validate each ``line_id, line`` row against the catalog.

    Returns ``line_id, item_id, correct, wrong_score, missing, surplus, in_order``. Each true candidate of the
    line's item counts as ``missing`` if absent, otherwise as ``correct`` or ``wrong_score`` based on its first
    entry. All other entries (duplicates and non-candidates) count as ``surplus``. ``in_order`` indicates whether
    the entries were exported in list order. For a malformed line, every column except ``line_id`` is null.

    Only the exported pairs are scored. Missing pairs are counted without being enumerated.
    """
    catalog = materialize(catalog)
    line_stats = materialize(
        _audit_entries(parse_recommendation_lines(lines), catalog, weights)
    )
    related_counts = count_related(
        feature_postings(catalog), line_stats.select("item_id").distinct()
    )
    missing = F.col("related_count") - F.col("correct") - F.col("wrong_score")
    audit = lookup(line_stats, related_counts, "item_id", "left").withColumn(
        "missing", missing
    )
    is_parsed = F.col("item_id").isNotNull()
    metrics = ("correct", "wrong_score", "missing", "surplus", "in_order")
    return audit.select(
        "line_id",
        "item_id",
        *(F.when(is_parsed, F.col(name)).alias(name) for name in metrics)
    )


def _audit_entries(
    entries: DataFrame, catalog: DataFrame, weights: Weights
) -> DataFrame:
    """Compute the per-line audit metrics that can be derived from the line's own entries."""
    sort_key = order_key(F.col("other_id"), F.col("score"))
    previous_key = F.lag(sort_key).over(
        Window.partitionBy("line_id").orderBy("position")
    )
    pairs = (
        entries.withColumn(
            "in_order", F.coalesce(previous_key <= sort_key, F.lit(True))
        )
        .groupBy("line_id", "item_id", "other_id")
        .agg(
            F.min_by("score", "position").alias("score"),
            F.count("other_id").alias("entries"),
            F.bool_and("in_order").alias("in_order"),
        )
    )
    is_candidate = F.arrays_overlap("features", "other_features") & (
        F.col("other_id") != F.col("item_id")
    )
    has_correct_score = F.col("score") == pair_score(
        F.col("features"), F.col("other_features"), weights
    )
    by_line = with_pair_features(pairs, catalog).groupBy("line_id", "item_id")
    return by_line.agg(
        F.count_if(is_candidate & has_correct_score).alias("correct"),
        F.count_if(is_candidate & ~has_correct_score).alias("wrong_score"),
        (F.sum("entries") - F.count_if(is_candidate)).alias("surplus"),
        F.bool_and("in_order").alias("in_order"),
    )
