"""Allocation of featured recommendations, with a cap on how many pages may show the same item."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.lists import list_order
from featurerec.operators.ranking import rank_recommendations
from featurerec.plans.scratch import IterationCheckpointer, materialize
from featurerec.plans.skew import lookup, top_per_group

_SCORE_COLUMNS = ["item_id", "other_id", "score"]


def cap_exposure(lists: DataFrame, per_page: int = 3, per_item: int = 5) -> DataFrame:
    """Select up to ``per_page`` entries from each list, selecting no item more than ``per_item`` times.

    This is equivalent to a greedy scan of all entries by score descending, then page, then item, that
    accepts each one while capacity remains. An entry ranked within the remaining capacity of both its page
    and its item would be accepted regardless of the others. Each iteration therefore accepts all such
    entries at once, then drops the entries of pages and items that have reached capacity.
    """
    page_rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(*list_order())
    )
    page_order = list_order(tie_break="item_id")
    within_capacity = (F.col("item_place") <= F.col("item_room")) & (
        F.col("page_place") <= F.col("page_room")
    )
    has_capacity = F.least("page_room", "item_room") > 0

    checkpointer = IterationCheckpointer()
    accepted = [lists.select(_SCORE_COLUMNS).limit(0)]
    entries = lists.select(
        *_SCORE_COLUMNS,
        F.lit(per_page).alias("page_room"),
        F.lit(per_item).alias("item_room"),
    )
    while not (
        pending := checkpointer.advance(
            entries.where(has_capacity).withColumn("page_place", page_rank)
        )
    ).isEmpty():
        candidates = top_per_group(
            pending, ["other_id"], page_order, per_item, "item_place"
        )
        accepted.append(
            materialize(candidates.where(within_capacity).select(_SCORE_COLUMNS))
        )
        entries = _consume_capacity(pending, accepted[-1])
    return rank_recommendations(reduce(DataFrame.union, accepted))


def _consume_capacity(pending: DataFrame, accepted: DataFrame) -> DataFrame:
    """Remove the accepted entries and deduct them from the remaining page and item capacity."""
    pages_by_item = accepted.groupBy("other_id").agg(
        F.collect_list("item_id").alias("pages")
    )
    is_accepted = F.array_contains("pages", F.col("item_id")).eqNullSafe(True)
    capacity = {
        "page_room": F.col("page_room")
        - F.count_if(is_accepted).over(Window.partitionBy("item_id")),
        "item_room": F.col("item_room") - F.zeroifnull(F.array_size("pages")),
    }
    return (
        lookup(pending, pages_by_item, "other_id", "left")
        .withColumns(capacity)
        .where(~is_accepted)
        .drop("pages")
    )
