"""List order (score descending, then id ascending) and aggregations for lists of ``(other_id, score)`` entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of recommendations shown on a page.
LIST_LENGTH = 10


def list_order(score_col: str = "score", tie_break: str = "other_id") -> list[Column]:
    """Return the sort expressions for a recommendation list."""
    return [F.desc(score_col), F.asc(tie_break)]


def order_key(other_id: Column, score: Column, *payload: Column) -> Column:
    """Build a struct that sorts ascending in list order. Uses bitwise NOT because negation can overflow."""
    return F.struct(
        F.bitwise_not(score).alias("complement"), other_id.alias("other_id"), *payload
    )


def collect_in_order(value: Column, condition: Column) -> Column:
    """Collect the ``other_id, score`` rows matching ``condition`` into ``(other_id, value)`` structs in list order."""
    sort_key = order_key(F.col("other_id"), F.col("score"), value.alias("value"))
    return F.sort_array(F.collect_list(F.when(condition, sort_key)))


def collect_recs(condition: Column) -> Column:
    """Collect the ``other_id, score`` rows matching ``condition`` into the ``recs`` array, which may be empty."""
    entries = collect_in_order(F.col("score"), condition)
    return F.arrays_zip(
        entries["other_id"].alias("other_id"), entries["value"].alias("score")
    ).alias("recs")
