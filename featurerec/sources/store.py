"""Versioned storage with atomic commits.

A table is a directory of versioned Parquet directories. Spark writes a version, and an empty marker file then
commits it. A partial write is therefore never read, and is overwritten by the next attempt. Writing an
already committed version is a no-op, which makes micro-batch replays idempotent. Each table supports one
writer at a time. Superseded versions are retained for readers that still use them.

Partition pruning and tiered compaction keep small batches cheap. Rows are partitioned by day or by key bucket,
and a lookup scans only the partitions that it needs. Successive versions are compacted in tiers, so both read
amplification (directories scanned) and write amplification grow logarithmically with the number of batches.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurerec.plans import settings
from featurerec.plans.skew import lookup, top_per_group
from featurerec.sources.files import Folder, safe_overwrite_writer

_log = logging.getLogger(__name__)

# Merging a row with this column set to true deletes its key from the table.
TOMBSTONE = "_removed"

_PART, _WHOLE = "part", "whole"
_COMMIT_KINDS = [_PART, *(f"tier{tier}" for tier in range(1, 64)), _WHOLE]
_COMMIT_MARKER_DIR = "_committed"
_PARTITION = "_partition"
_VERSION = "_version"
# Write tasks sort their rows, and narrow rows take about ten times their shuffle size in memory.
_WRITE_DEFAULTS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


class VersionedFolder:
    """A directory whose contents, such as a model's files or several tables, are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._markers = Folder(spark, f"{path}/{_COMMIT_MARKER_DIR}")

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        if not (names := self._markers.names()):
            raise FileNotFoundError(f"{self.path} holds nothing that was finished.")
        return f"{self.path}/{names[-1]}"

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new output path, and commit it as the latest version if the block exits without an error."""
        name = f"{len(self._markers.names()):010d}.{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        self._markers.touch(name)


class _Commit(NamedTuple):
    version: int
    tier: int

    @property
    def kind(self) -> str:
        return _COMMIT_KINDS[self.tier]

    @property
    def name(self) -> str:
        return f"{self.version:010d}.{self.kind}"


class Table:
    """A versioned table that supports overwrites and appends.

    ``partition`` is a low-cardinality integer expression, such as a day number. Every ``compact_after``
    commits in one tier are compacted into one commit in the next tier. Pass None to disable compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        compact_after: int | None = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self.compact_after = compact_after
        self._markers = Folder(spark, f"{path}/{_COMMIT_MARKER_DIR}")

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted({commit.version for commit in self._commits()})

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the given version, by default the latest. A new table is empty.

        If ``among`` is given, prune the scan to the partitions that its rows map to.
        """
        return self._scan(self._in_force(as_of), self.schema, self._touched_by(among))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. ``version`` defaults to the next version."""
        self._commit(rows, version, _WHOLE)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table. ``version`` defaults to the next version."""
        self._commit(rows, version, _PART)
        while self.compact_after is not None:
            commits = self._in_force()
            lowest_tier_commits = [
                commit for commit in commits if commit.tier == commits[-1].tier
            ]
            if len(lowest_tier_commits) < max(self.compact_after, 2):
                break
            self._combine(lowest_tier_commits)

    def added_after(self, version: int) -> DataFrame:
        """Return the rows appended or merged after ``version``."""
        deltas = [
            commit
            for commit in self._commits()
            if commit.version > version and commit.kind == _PART
        ]
        return self._scan(deltas, self.schema)

    def _combine(self, commits: Sequence[_Commit]) -> None:
        self._commit(
            self._scan(commits, self.schema),
            commits[-1].version,
            _COMMIT_KINDS[commits[-1].tier + 1],
        )

    def _commit(self, rows: DataFrame, version: int | None, kind: str) -> None:
        commit = _Commit(
            max(self.versions(), default=-1) + 1 if version is None else version,
            _COMMIT_KINDS.index(kind),
        )
        if commit in self._commits():
            return
        path = self._path_of(commit)
        if self.partition is None:
            safe_overwrite_writer(rows, path).parquet(path)
        else:
            rebalanced = rows.withColumn(_PARTITION, self.partition).hint(
                "rebalance", _PARTITION
            )
            with settings.session_defaults(rows.sparkSession, _WRITE_DEFAULTS):
                safe_overwrite_writer(rebalanced, path).partitionBy(_PARTITION).parquet(
                    path
                )
        self._markers.touch(commit.name)
        _log.info("Committed %s", path)

    def _commits(self) -> list[_Commit]:
        name_parts = (name.split(".") for name in self._markers.names())
        return sorted(
            _Commit(int(version), _COMMIT_KINDS.index(kind))
            for version, kind in name_parts
        )

    def _in_force(self, as_of: int | None = None) -> list[_Commit]:
        """Return the active commits, oldest first. Each commit supersedes earlier commits in lower tiers."""
        active: list[_Commit] = []
        for commit in self._commits():
            if as_of is None or commit.version <= as_of:
                retained = (
                    []
                    if commit.kind == _WHOLE
                    else [older for older in active if older.tier >= commit.tier]
                )
                active = [*retained, commit]
        return active

    def _path_of(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _touched_by(self, rows: DataFrame | None) -> set[str] | None:
        if rows is None or self.partition is None:
            return None
        return {
            f"{_PARTITION}={value}"
            for (value,) in rows.select(self.partition).distinct().collect()
        }

    def _scan(
        self,
        commits: Sequence[_Commit],
        schema: str,
        partitions: set[str] | None = None,
    ) -> DataFrame:
        paths = list(map(self._path_of, commits))
        if partitions is not None:
            entries = (
                (path, name)
                for path in paths
                for name in Folder(self.spark, path).names()
            )
            paths = [f"{path}/{name}" for path, name in entries if name in partitions]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``. Merges write only the changed rows, as deltas.

    Reads apply the deltas to the latest snapshot, which is rewritten once they reach half its size.
    The default ``partition`` is a hash bucket of the first key column. The bucket count is fixed when
    the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
        compact_after: int = 8,
    ) -> None:
        self.key = list(key)
        if partition is None:
            partition = F.pmod(
                F.xxhash64(self.key[0]), F.lit(_bucket_count(spark, path))
            )
        super().__init__(spark, path, schema, partition, compact_after)

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the given version, optionally filtered to rows matching the leading key columns in ``among``.

        The filter runs before the deltas are applied, so a small batch never shuffles the whole table.
        """
        if among is not None:
            # Cast to the table's types, because bucketing and lookups use type-sensitive hashes.
            table_schema = StructType.fromDDL(self.schema)
            among = among.select(
                *(
                    F.col(name).cast(table_schema[name].dataType)
                    for name in among.columns
                )
            )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if among is None
                else lookup(rows, among.distinct(), among.columns, "left_semi")
            )

        partitions, (snapshots, deltas) = self._touched_by(
            among
        ), self._copy_and_merges(as_of)
        base = self._scan(snapshots, self.schema, partitions)
        if not deltas:
            return filter_by_keys(base).select(*base.columns)
        changes = filter_by_keys(self._edits(deltas, partitions))
        latest_changes = changes if len(deltas) == 1 else self._latest(changes)
        upserts = latest_changes.where(~F.col(TOMBSTONE).eqNullSafe(True)).select(
            *base.columns
        )
        return upserts.unionByName(
            filter_by_keys(base).join(changes, self.key, "left_anti")
        )

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert or delete ``rows`` by key. Keys must be unique within ``rows``."""
        self.append(rows, version)

    def _combine(self, commits: Sequence[_Commit]) -> None:
        snapshot_bytes, delta_bytes = (
            sum(Folder(self.spark, self._path_of(commit)).size() for commit in group)
            for group in self._copy_and_merges()
        )
        version, tier = commits[-1]
        if 2 * delta_bytes >= snapshot_bytes:
            self.replace(self.read(), version)
        else:
            self._commit(
                self._latest(self._edits(commits)), version, _COMMIT_KINDS[tier + 1]
            )

    def _copy_and_merges(
        self, as_of: int | None = None
    ) -> tuple[list[_Commit], list[_Commit]]:
        commits = self._in_force(as_of)
        snapshots = [commit for commit in commits if commit.kind == _WHOLE]
        return snapshots, commits[len(snapshots) :]

    def _edits(
        self, deltas: Sequence[_Commit], partitions: set[str] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {TOMBSTONE} boolean"
        scans = (
            self._scan([delta], schema, partitions).withColumn(
                _VERSION, F.lit(delta.version)
            )
            for delta in deltas
        )
        return reduce(DataFrame.union, scans)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return top_per_group(changes, self.key, [F.desc(_VERSION)], 1, "_age").drop(
            _VERSION, "_age"
        )


def _bucket_count(spark: SparkSession, path: str) -> int:
    metadata_dir = Folder(spark, f"{path}/_buckets")
    if not metadata_dir.names():
        metadata_dir.touch(str(settings.table_buckets(spark)))
    return int(metadata_dir.names()[0])
