"""Derive the latest state, full history and point-in-time state of a catalog from its change log.

A change record is ``change_id, item_id, deleted, features, changed_at``. It upserts an item's entire feature list
or deletes the item. Changes are applied by ``changed_at``, then ``change_id``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.operators.scoring import score_if_known
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import top_per_group


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each item."""
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return top_per_group(changes, ["item_id"], newest_first, 1).select(*changes.columns)


def as_changes(catalog: DataFrame) -> DataFrame:
    """Convert a catalog to change records with a null change id and timestamp, so they sort before real changes."""
    return catalog.select(
        "item_id",
        "features",
        F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
    )


def build_catalog_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of feature lists: ``item_id, version, features, valid_from, valid_to``.

    ``valid_from`` is inclusive and null for the initial state. ``valid_to`` is exclusive and null for
    the current state. No-op changes do not create a new version.
    """
    deduplicated = top_per_group(
        _build_timeline(catalog, changes),
        ["item_id", "changed_at"],
        [F.desc("change_id")],
        1,
    )
    states = deduplicated.select(
        "item_id", "changed_at", _state_struct().alias("state")
    )
    state = F.col("state")
    previous = F.col("previous")
    periods = (
        Sequences.of(states, ["item_id"], ["changed_at"])
        .last_before("previous", state)
        .where(F.when(previous.isNull(), state["present"]).otherwise(state != previous))
        .sum_before("earlier_versions", state["present"].cast("int"))
        .first_after("valid_to", F.col("changed_at"))
    )
    return periods.rows.where(state["present"]).select(
        "item_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "state.features",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def score_as_of(
    pairs: DataFrame,
    key_col: str,
    timestamp_col: str,
    catalog: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Score ``item_id, other_id`` pairs using both items' features as of ``timestamp_col``.

    Returns ``key_col`` and ``score``, which is null if either item did not exist at that time.
    Rows with the same ``key_col`` value must be exact duplicates.
    """
    item_by_side = F.create_map(F.lit(True), "item_id", F.lit(False), "other_id")
    # Queries sort after changes with the same timestamp, so the as-of lookup is inclusive.
    queries = (
        pairs.select(
            key_col, F.col(timestamp_col).alias("changed_at"), "item_id", "other_id"
        )
        .distinct()
        .select(
            key_col,
            "changed_at",
            F.lit(True).alias("asks"),
            F.explode(item_by_side).alias("is_source", "item_id"),
        )
    )
    change_events = _build_timeline(catalog, changes).select(
        "item_id",
        "changed_at",
        F.lit(False).alias("asks"),
        F.col("change_id").alias(key_col),
        _state_struct().alias("state"),
    )
    events = change_events.distinct().unionByName(queries, allowMissingColumns=True)
    with_state = Sequences.of(
        events, ["item_id"], ["changed_at", "asks", key_col]
    ).last_before("seen", F.col("state"))

    features = F.when(F.col("seen.present"), F.coalesce("seen.features", F.array()))
    pair_features = (
        with_state.rows.where("asks")
        .groupBy(key_col)
        .agg(
            F.max(F.when(F.col("is_source"), features)).alias("features"),
            F.max(F.when(~F.col("is_source"), features)).alias("other_features"),
        )
    )
    return pair_features.select(key_col, score_if_known().alias("score"))


def _build_timeline(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    snapshot = as_changes(catalog)
    return snapshot.union(changes.select(*snapshot.columns))


def _state_struct() -> Column:
    is_present = ~F.col("deleted")
    return F.struct(
        is_present.alias("present"),
        F.when(is_present, F.col("features")).alias("features"),
    )
