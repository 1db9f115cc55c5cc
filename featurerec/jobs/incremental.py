"""Incremental upserts into a stored catalog, and incremental refresh of its derived tables.

The catalog stores each movie's latest change, including deletes, so stale and redelivered changes have
no effect. A derived table commits under the catalog version it reflects. If a run is interrupted, the next
run uses that version to find the movies that still need processing.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.candidates import inverted_index
from featurerec.operators.catalog import feature_postings, load_catalog
from featurerec.operators.changes import as_changes, get_latest_changes
from featurerec.operators.refresh import Lookups, compute_refresh_diff
from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.sources.store import TOMBSTONE, KeyedTable
from featurerec.sources.tables import (
    CATALOG_SCHEMA,
    CHANGES,
    LISTS_SCHEMA,
    MOVIES,
    POSTINGS_SCHEMA,
)


class StoredCatalog:
    """The current catalog, stored in ``catalog`` under ``folder`` and initialized from ``movies`` if new."""

    def __init__(self, folder: str, movies: DataFrame) -> None:
        schema = (
            f"{CATALOG_SCHEMA}, deleted boolean, changed_at timestamp, change_id bigint"
        )
        self.table = KeyedTable(
            movies.sparkSession, f"{folder}/catalog", schema, ["item_id"]
        )
        self.table.replace(as_changes(load_catalog(movies)), version=0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes that are newer than the stored rows. Skip the write if there are none."""
        existing = self.table.read(among=changes.select("item_id"))
        sequence_key = F.struct("changed_at", "change_id")
        stored_sequences = existing.where(F.col("change_id").isNotNull()).select(
            "item_id", sequence_key.alias("stored")
        )
        incoming = get_latest_changes(changes.select(*existing.columns)).join(
            stored_sequences, "item_id", "left"
        )
        updates = materialize(
            incoming.where(F.isnull("stored") | (sequence_key > F.col("stored"))).drop(
                "stored"
            )
        )
        if not updates.isEmpty():
            self.table.merge(updates)

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return ``item_id, features`` and the last applied ``change_id``, which is null for an unchanged movie."""
        return (
            self.table.read(as_of, among)
            .where(~F.col("deleted"))
            .select("item_id", "features", "change_id")
        )


class DerivedTable(ABC):
    """Base class for tables that are derived from a stored catalog and refreshed incrementally."""

    def __init__(self, catalog: StoredCatalog, table: KeyedTable) -> None:
        self.catalog = catalog
        self.table = table
        if not table.versions():
            table.replace(self._build(), catalog.table.versions()[-1])

    def catch_up(self) -> DataFrame:
        """Apply all catalog changes since the last refresh and return the changed rows."""
        synced_version = self.table.versions()[-1]
        catalog_version = self.catalog.table.versions()[-1]
        if synced_version < catalog_version:
            changed_ids = materialize(
                self.catalog.table.added_after(synced_version)
                .select("item_id")
                .distinct()
            )
            self.table.merge(self._edits(changed_ids, synced_version), catalog_version)
        return self.table.added_after(synced_version)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table in its consumer-facing schema."""

    @abstractmethod
    def _build(self) -> DataFrame:
        """Build the full table from the current catalog."""

    @abstractmethod
    def _edits(self, changed_ids: DataFrame, synced_version: int) -> DataFrame:
        """Return the rows to merge, given the movies changed since catalog version ``synced_version``."""


class StoredLists(DerivedTable):
    """Every movie's top-N recommendations, stored in ``recommendations`` under ``folder``.

    Changed rows also record their ``old_score`` and ``old_position`` for downstream serving stores. A
    :class:`StoredIndex` in the same folder is used to find the lists that a changed movie can affect.
    """

    def __init__(
        self, folder: str, catalog: StoredCatalog, length: int = LIST_LENGTH
    ) -> None:
        self.length = length
        self.index = StoredIndex(folder, catalog)
        schema = f"{LISTS_SCHEMA}, old_score bigint, old_position int"
        table = KeyedTable(
            catalog.table.spark,
            f"{folder}/recommendations",
            schema,
            ["item_id", "other_id"],
        )
        super().__init__(catalog, table)

    def read(self) -> DataFrame:
        """Return the recommendations as ``item_id, other_id, score, position``."""
        return self.table.read().drop("old_score", "old_position")

    def _build(self) -> DataFrame:
        self.index.catch_up()
        postings = self.index.table.read()
        return top_matches(FeatureJoin(postings, postings), self.length)

    def _edits(self, changed_ids: DataFrame, synced_version: int) -> DataFrame:
        self.index.catch_up()
        lookups = Lookups(
            lists=lambda items: self.table.read(among=items),
            catalog=lambda items: self.catalog.read(among=items),
            postings=lambda features: self.index.table.read(among=features),
        )
        old_features = materialize(
            feature_postings(self.catalog.read(synced_version, changed_ids)).select(
                "feature_id"
            )
        )
        diff = compute_refresh_diff(lookups, changed_ids, old_features, self.length)
        updates = diff.withColumnsRenamed(
            {"new_score": "score", "new_position": "position"}
        )
        return updates.withColumn(TOMBSTONE, F.isnull("score"))


class StoredIndex(DerivedTable):
    """An inverted index from features to items, stored in ``index`` under ``folder``.

    It has one row per posting, so an update doesn't rewrite the whole list of a common feature such as a genre.
    """

    def __init__(self, folder: str, catalog: StoredCatalog) -> None:
        key_columns = ["feature_id", "item_id"]
        super().__init__(
            catalog,
            KeyedTable(
                catalog.table.spark, f"{folder}/index", POSTINGS_SCHEMA, key_columns
            ),
        )

    def read(self) -> DataFrame:
        """Return the index as ``feature_id, items, holders``, where ``holders`` is the item count."""
        return inverted_index(self.table.read()).withColumn(
            "holders", F.size("items").cast("long")
        )

    def _build(self) -> DataFrame:
        return feature_postings(self.catalog.read())

    def _edits(self, changed_ids: DataFrame, synced_version: int) -> DataFrame:
        old_postings = feature_postings(
            self.catalog.read(synced_version, changed_ids)
        ).withColumnRenamed("feature_rank", "old_rank")
        joined = feature_postings(self.catalog.read(among=changed_ids)).join(
            old_postings, self.table.key, "full"
        )
        updates = joined.where(~F.equal_null("feature_rank", "old_rank")).drop(
            "old_rank"
        )
        return updates.withColumn(TOMBSTONE, F.isnull("feature_rank"))


def split_by_arrival(changes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split a change log into batches of roughly equal size, ordered by ``received_at``."""
    quantiles = [i / batches for i in range(1, batches)]
    cutoffs = (
        changes.agg(
            F.percentile_approx(F.unix_micros("received_at"), quantiles)
        ).first()[0]
        if quantiles
        else None
    )
    for cutoff in cutoffs or []:
        is_in_batch = F.col("received_at") <= F.timestamp_micros(F.lit(cutoff))
        yield changes.where(is_in_batch)
        changes = changes.where(~is_in_batch)
    yield changes


@scratch_scope()
def upsert_changes(
    spark: SparkSession,
    movies_path: str,
    changes_path: str,
    output: str,
    batches: int = 3,
) -> DataFrame:
    """Upsert a change log into the stored catalog in batches and return the catalog."""
    catalog = StoredCatalog(output, MOVIES.read(spark, movies_path))
    for batch in split_by_arrival(CHANGES.read(spark, changes_path), batches):
        catalog.merge(batch)
    return catalog.read()


@scratch_scope()
def refresh_lists(
    spark: SparkSession,
    movies_path: str,
    changes_path: str,
    output: str,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Refresh the stored top-N recommendations from a change log and return the changed rows.

    The output columns are ``item_id, other_id, old_score, old_position, new_score, new_position``.
    """
    catalog = StoredCatalog(output, MOVIES.read(spark, movies_path))
    stored_lists = StoredLists(output, catalog, length)
    catalog.merge(CHANGES.read(spark, changes_path))
    updates = stored_lists.catch_up().withColumnsRenamed(
        {"score": "new_score", "position": "new_position"}
    )
    return updates.select(
        "item_id", "other_id", "old_score", "old_position", "new_score", "new_position"
    )
