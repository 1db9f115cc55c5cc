"""Streaming jobs that consume catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.features import is_well_formed
from featurerec.functions.lists import LIST_LENGTH
from featurerec.jobs.incremental import (
    DerivedTable,
    StoredCatalog,
    StoredIndex,
    StoredLists,
)
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators.catalog import feature_postings, load_catalog
from featurerec.plans.scratch import materialize
from featurerec.sources.store import Table
from featurerec.sources.tables import CHANGES, LISTS_SCHEMA, POSTINGS_SCHEMA
from featurerec.streaming.job import StreamJob, deduplicate_stream


class CatalogUpserts(StreamJob):
    """Applies deletes and valid upserts to a stored catalog. Invalid changes go to ``quarantine`` exactly once."""

    logs = (CHANGES,)

    def __init__(self, folder: str, movies: DataFrame) -> None:
        super().__init__(movies.sparkSession, folder)
        self.catalog = StoredCatalog(folder, movies)
        self.quarantine = Table(self.spark, f"{folder}/quarantine", CHANGES.schema)

    def prepare(self, changes: DataFrame) -> DataFrame:
        return deduplicate_stream(changes, "change_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        is_valid = F.col("deleted") | is_well_formed(F.col("features"))
        self.quarantine.append(batch.where(~is_valid), version)
        self.catalog.merge(batch.where(is_valid))

    def result(self) -> DataFrame:
        """Return the current catalog as ``item_id, features, change_id``."""
        return self.catalog.read()


class _DerivedTableJob(StreamJob):
    """Applies every change to a stored catalog, and incrementally refreshes a derived table after each batch."""

    logs = (CHANGES,)

    def __init__(self, folder: str, derived_table: DerivedTable) -> None:
        super().__init__(derived_table.table.spark, folder)
        self.follower = derived_table

    def apply(self, batch: DataFrame, version: int) -> None:
        self.follower.catalog.merge(batch)
        self.follower.catch_up()

    def result(self) -> DataFrame:
        return self.follower.read()


class IndexUpdates(_DerivedTableJob):
    """Maintains the inverted index. The result is ``feature_id, items, holders``."""

    def __init__(self, folder: str, movies: DataFrame) -> None:
        super().__init__(folder, StoredIndex(folder, StoredCatalog(folder, movies)))


class ListRefreshes(_DerivedTableJob):
    """Maintains each movie's top recommendations. The result is ``item_id, other_id, score, position``."""

    def __init__(
        self, folder: str, movies: DataFrame, length: int = LIST_LENGTH
    ) -> None:
        super().__init__(
            folder, StoredLists(folder, StoredCatalog(folder, movies), length)
        )


class EditMatches(StreamJob):
    """Matches every non-delete change against a catalog snapshot taken on the job's first run."""

    logs = (CHANGES,)

    def __init__(
        self, folder: str, movies: DataFrame, length: int = LIST_LENGTH
    ) -> None:
        super().__init__(movies.sparkSession, folder)
        self.length = length
        self.postings = self.fixed_table(
            "postings",
            POSTINGS_SCHEMA,
            ["feature_id", "item_id"],
            lambda: feature_postings(load_catalog(movies)),
        )
        self.matches = Table(
            self.spark, f"{folder}/matches", f"change_id bigint, {LISTS_SCHEMA}"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        upserts = deduplicate_stream(changes.where(~F.col("deleted")), "change_id")
        return upserts.select("change_id", "item_id", "features")

    def apply(self, batch: DataFrame, version: int) -> None:
        query_postings = feature_postings(batch, ["change_id", "item_id"])
        candidate_postings = materialize(
            self.postings.read(among=query_postings.select("feature_id"))
        )
        self.matches.append(
            top_matches(FeatureJoin(query_postings, candidate_postings), self.length),
            version,
        )

    def result(self) -> DataFrame:
        """Return the top matches as ``change_id, item_id, other_id, score, position``."""
        return self.matches.read()
