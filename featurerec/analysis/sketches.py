"""Approximate distinct counts using HyperLogLog sketches, which can be merged without enumerating their members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.times import utc_week
from featurerec.plans.skew import lookup

# 2**12 registers: at most about 2 KB per sketch, for a standard error of 1.6%. Nearly exact at low cardinality.
PRECISION = 12


def approx_related_counts(postings: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Estimate the length of each item's full recommendation list, as ``item_id, related_estimate``."""
    feature_sketches = postings.groupBy("feature_id").agg(
        F.hll_sketch_agg("item_id", precision).alias("holders")
    )
    estimate_with_self = F.hll_sketch_estimate(F.hll_union_agg("holders"))
    by_item = lookup(postings, feature_sketches, "feature_id").groupBy("item_id")
    return by_item.agg(
        F.greatest(estimate_with_self - 1, F.lit(0)).alias("related_estimate")
    )


def approx_feature_audience(
    postings: DataFrame, likes: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Estimate the distinct viewers who liked an item with each feature, as ``feature_id, period, audience_estimate``.

    ``period`` is the Monday of a UTC week, or ``all``. Likes are pre-aggregated into per-item sketches before
    the join with the postings, so even a very popular item contributes only one row per week.
    """
    item_sketches = (
        likes.dropna(subset=["viewer_id", "item_id", "liked_at"])
        .groupBy("item_id", utc_week(F.col("liked_at")).alias("week"))
        .agg(F.hll_sketch_agg("viewer_id", precision).alias("viewers"))
    )
    periods = F.array(F.col("week").cast("string"), F.lit("all"))
    return (
        item_sketches.join(postings, "item_id")
        .select("feature_id", "viewers", F.explode(periods).alias("period"))
        .groupBy("feature_id", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("audience_estimate")
        )
    )
