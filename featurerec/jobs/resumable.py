"""A resumable job that writes full recommendation lists as a nested table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.functions.lists import collect_recs
from featurerec.functions.scoring import DEFAULT_WEIGHTS
from featurerec.matching.join import as_right_side
from featurerec.operators.catalog import feature_postings, load_catalog
from featurerec.plans import settings
from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.plans.skew import lookup, with_group_size
from featurerec.plans.tiles import (
    BLOCK,
    pack_blocks,
    estimate_partitions,
    explode_blocks,
)
from featurerec.sources.files import Folder
from featurerec.sources.store import Table
from featurerec.sources.tables import MOVIES, POSTINGS_SCHEMA, RECS_SCHEMA

_COMPLETION_MARKER = "_COMPLETE"
_SHARDED_SCHEMA = f"{POSTINGS_SCHEMA}, holders bigint, strips bigint, shard int"
_BLOCKS_SCHEMA = f"feature_id bigint, strip bigint, {BLOCK} struct<other_id:array<bigint>,other_rank:array<int>>"
_STRIP_KEY_COLUMNS = ["feature_id", "strip"]


class ResumableRun:
    """A run that splits the movies into shards and commits each shard's recommendations independently.

    The first attempt snapshots the sharded catalog and packs each feature's postings into blocks of bounded size.
    Later attempts resume from that snapshot, so the output stays consistent even if the input or the arguments
    change between attempts.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, output)
        self._postings = Table(
            spark, f"{output}/postings", _SHARDED_SCHEMA, F.col("shard")
        )
        self._blocks = Table(spark, f"{output}/blocks", _BLOCKS_SCHEMA)
        self._recs = Table(spark, f"{output}/recs", RECS_SCHEMA, compact_after=None)

    @scratch_scope()
    def run(
        self, movies_path: str, shards: int, stop_after: int | None = None
    ) -> list[int]:
        """Process the pending shards, at most ``stop_after`` if given, and return the processed shard ids."""
        if shards < 1:
            raise ValueError("A run needs at least one shard.")
        self._prepare(movies_path, shards)
        postings = self._postings.read()
        match_counts = dict(postings.groupBy("shard").sum("holders").collect())
        pending_shards = sorted(match_counts.keys() - self._recs.versions())
        selected_shards = pending_shards[:stop_after]
        for shard_id in selected_shards:
            self._recs.append(
                self._lists(
                    postings.where(F.col("shard") == shard_id), match_counts[shard_id]
                ),
                shard_id,
            )
        if selected_shards == pending_shards:
            self._folder.touch(_COMPLETION_MARKER)
        return selected_shards

    def is_complete(self) -> bool:
        """Return whether every shard has been committed."""
        return _COMPLETION_MARKER in self._folder.names()

    def read(self) -> DataFrame:
        """Return ``item_id, recs`` for every movie that has recommendations. The run must be complete."""
        if not self.is_complete():
            raise RuntimeError(f"The run in {self._folder.path} has not finished.")
        return self._recs.read()

    def _prepare(self, movies_path: str, shards: int) -> None:
        if not self._postings.versions():
            postings = materialize(
                feature_postings(load_catalog(MOVIES.read(self.spark, movies_path)))
            )
            sharding_columns = {
                "strips": F.ceil(F.col("holders") / settings.tile_rows(self.spark)),
                "shard": F.pmod(F.xxhash64("item_id"), F.lit(shards)).cast("int"),
            }
            self._postings.replace(
                with_group_size(postings, "feature_id", "holders").withColumns(
                    sharding_columns
                )
            )
        if not self._blocks.versions():
            salt = F.pmod(F.xxhash64("item_id"), F.col("strips")).alias("strip")
            self._blocks.replace(
                pack_blocks(
                    as_right_side(self._postings.read(), salt), _STRIP_KEY_COLUMNS
                )
            )

    def _lists(self, postings: DataFrame, num_matches: int) -> DataFrame:
        salted_postings = postings.withColumn(
            "strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
        )
        blocks = lookup(
            salted_postings, self._blocks.read(), _STRIP_KEY_COLUMNS
        ).repartition(estimate_partitions(self.spark, num_matches), "item_id")
        score = F.sum(
            DEFAULT_WEIGHTS.points(F.col("feature_rank"), F.col("other_rank"))
        ).alias("score")
        pairs = (
            explode_blocks(blocks)
            .where(F.col("item_id") != F.col("other_id"))
            .groupBy("item_id", "other_id")
            .agg(score)
        )
        return pairs.groupBy("item_id").agg(collect_recs(F.lit(True)))


def store_lists(
    spark: SparkSession, movies_path: str, output: str, shards: int = 16
) -> DataFrame:
    """Write and return the full recommendation lists as a nested table, resuming any existing run in ``output``."""
    run = ResumableRun(spark, output)
    run.run(movies_path, shards)
    return run.read()
