"""Lookup joins and top-k selection for heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_TAG = "_key_tag"
_SALT = "_salt"
_SALTS = 256

Repartitioner = Callable[[DataFrame], DataFrame]


def lookup(
    facts: DataFrame, details: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to ``details``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``details`` if it is small, and otherwise splits the skewed
    partitions of ``facts``. AQE only splits a join that has its own shuffle on both sides and whose output
    partitioning nothing else relies on. That is not the case if, for example, ``details`` was just grouped by
    the same key. Adding a tag derived from the key to the join keys guarantees the required plan shape.
    The tag is the same for nearly all keys, so it adds almost nothing to a compressed shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    tagged_facts, tagged_details = (
        df.withColumn(_KEY_TAG, F.xxhash64(*join_keys) == 0) for df in (facts, details)
    )
    return tagged_facts.join(tagged_details, [*join_keys, _KEY_TAG], how).drop(_KEY_TAG)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each partition before shuffling, so no task receives a large group in full.
    This only applies to limits up to ``windowGroupLimitThreshold``; above it, salted subgroups are limited first.
    """

    def keep_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.where(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn(_SALT, F.pmod(F.xxhash64(*df.columns), F.lit(_SALTS)))
        df = keep_top_k(salted, [*group_cols, _SALT]).drop(_SALT, rank_col)
    return keep_top_k(df, group_cols)


def top_per_group_except(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    excluded: DataFrame,
    repartitioner: Repartitioner | None = None,
) -> DataFrame:
    """Apply :func:`top_per_group` after removing the rows that match a row of ``excluded`` on all its columns.

    A group with ``n`` exclusions needs only its top ``limit + n`` rows. The rest are pruned within each
    partition, so they are never shuffled. If ``repartitioner`` co-locates each group, the same tasks both apply
    the exclusions and rank the remaining rows.
    """
    exclusion_counts = excluded.groupBy(*group_cols).agg(
        F.count("*").alias("_exclusions")
    )
    candidates = (
        df.withColumn(_SALT, F.spark_partition_id())
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*group_cols, _SALT).orderBy(*order_by)
            ),
        )
        .join(exclusion_counts, list(group_cols), "left")
        .where(F.col("_place") <= limit + F.zeroifnull("_exclusions"))
    )
    # Unlike an anti-join, a window needs no extra shuffle once the data is partitioned by group.
    exclusion_markers = excluded.dropna().withColumn("_vetoed", F.lit(True))
    combined = candidates.select(*df.columns).unionByName(
        exclusion_markers, allowMissingColumns=True
    )
    partitioned = combined if repartitioner is None else repartitioner(combined)
    flagged = partitioned.withColumn(
        "_vetoed", F.bool_or("_vetoed").over(Window.partitionBy(*excluded.columns))
    )
    eligible = flagged.where(F.col("_vetoed").isNull()).select(*df.columns)
    return top_per_group(eligible, group_cols, order_by, limit)


def with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add each group's row count as ``output_col``, without shuffling an entire group to one task."""
    return lookup(
        df, df.groupBy(group_col).agg(F.count("*").alias(output_col)), group_col
    )
