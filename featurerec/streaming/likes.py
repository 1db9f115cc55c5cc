"""Streaming jobs that consume likes. Each uses a catalog snapshot taken on its first run."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.features import KEY_FEATURES
from featurerec.functions.lists import LIST_LENGTH, list_order
from featurerec.functions.times import to_micros, micros_between, utc_date
from featurerec.operators.catalog import feature_postings, load_catalog
from featurerec.operators.recommend import top_recommendations
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import Repartitioner, lookup, top_per_group
from featurerec.plans.tiles import aggregate_by_owner
from featurerec.recommenders.viewers import (
    feature_weights,
    taste_postings,
    taste_weights,
)
from featurerec.sources.store import KeyedTable, Table
from featurerec.sources.tables import LIKES, LISTS_SCHEMA, POSTINGS_SCHEMA
from featurerec.streaming.job import StreamJob, deduplicate_stream


class LikeRecommendations(StreamJob):
    """Emits the liked movie's top recommendations for each like."""

    logs = (LIKES,)

    def __init__(self, folder: str, movies: DataFrame, length: int = 3) -> None:
        super().__init__(movies.sparkSession, folder)
        self.lists = self.fixed_table(
            "lists",
            LISTS_SCHEMA,
            ["item_id", "other_id"],
            lambda: top_recommendations(load_catalog(movies), length),
        )
        schema = "like_id bigint, viewer_id bigint, other_id bigint, score bigint, position int"
        self.answers = Table(self.spark, f"{folder}/answers", schema)

    def prepare(self, likes: DataFrame) -> DataFrame:
        return deduplicate_stream(likes.dropna(subset=["item_id"]), "like_id").select(
            "like_id", "viewer_id", "item_id"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        recs = self.lists.read(among=batch.select("item_id"))
        self.answers.append(lookup(batch, recs, "item_id").drop("item_id"), version)

    def result(self) -> DataFrame:
        """Return the recommendations as ``like_id, viewer_id, other_id, score, position``."""
        return self.answers.read()


class TrendingFeatures(StreamJob):
    """Maintains running ``totals`` of feature weights per UTC day. Likes delayed beyond ``grace`` go to ``late``.

    Lateness is computed from each like's event and arrival times. A watermark would make it depend on batching.
    """

    logs = (LIKES,)

    def __init__(
        self,
        folder: str,
        movies: DataFrame,
        length: int = LIST_LENGTH,
        grace: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(movies.sparkSession, folder)
        self.length = length
        self.grace = grace
        self.postings = _postings_by_item(self, movies)
        self.late = Table(self.spark, f"{folder}/late", LIKES.schema)
        schema = "day date, feature_id bigint, weight bigint, likes bigint"
        self.totals = KeyedTable(
            self.spark,
            f"{folder}/totals",
            schema,
            ["day", "feature_id"],
            F.unix_date("day"),
        )

    def prepare(self, likes: DataFrame) -> DataFrame:
        return deduplicate_stream(likes.dropna(subset=["liked_at"]), "like_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        is_late = micros_between(F.col("liked_at"), F.col("received_at")) > to_micros(
            self.grace
        )
        self.late.append(batch.where(is_late), version)
        daily_counts = (
            batch.where(~is_late)
            .groupBy(utc_date(F.col("liked_at")).alias("day"), "item_id")
            .count()
        )
        increments = (
            daily_counts.join(
                feature_weights(self.postings.read(among=batch.select("item_id"))),
                "item_id",
            )
            .groupBy("day", "feature_id")
            .agg(
                F.sum(F.col("weight") * F.col("count")).alias("weight"),
                F.sum("count").alias("likes"),
            )
        )
        _update_running_totals(self.totals, increments, version)

    def result(self) -> DataFrame:
        """Return each day's top features by weight as ``day, feature_id, weight, likes, position``."""
        return top_per_group(
            self.totals.read(), ["day"], list_order("weight", "feature_id"), self.length
        )


class TasteProfiles(StreamJob):
    """Maintains each viewer's feature ``weights``, and their top five features as one row in ``profiles``.

    Likes are deduplicated by viewer and movie with no time limit, so no watermark applies here.
    """

    logs = (LIKES,)

    def __init__(self, folder: str, movies: DataFrame) -> None:
        super().__init__(movies.sparkSession, folder)
        self.postings = _postings_by_item(self, movies)
        weights_schema = "viewer_id bigint, feature_id bigint, weight bigint"
        self.weights = KeyedTable(
            self.spark, f"{folder}/weights", weights_schema, ["viewer_id", "feature_id"]
        )
        profiles_schema = (
            "viewer_id bigint, features array<bigint>, weights array<bigint>"
        )
        self.profiles = KeyedTable(
            self.spark, f"{folder}/profiles", profiles_schema, ["viewer_id"]
        )

    def prepare(self, likes: DataFrame) -> DataFrame:
        return deduplicate_stream(
            likes.select("viewer_id", "item_id").dropna(), "viewer_id", "item_id"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        postings = self.postings.read(among=batch.select("item_id"))
        increments = aggregate_by_owner(
            batch,
            ["viewer_id"],
            KEY_FEATURES,
            lambda df, gather: taste_weights(df, postings, gather),
        )
        updated = _update_running_totals(self.weights, increments, version)
        # Weights only increase, so the only candidates are the previous top features and those just updated.
        previous_profiles = self.profiles.read(
            version - 1, among=batch.select("viewer_id")
        )
        previous_top = previous_profiles.select(
            "viewer_id", F.inline(F.arrays_zip("features", "weights"))
        )
        self.profiles.merge(
            aggregate_by_owner(
                updated.union(previous_top), ["viewer_id"], 1, _build_profiles
            ),
            version,
        )

    def result(self) -> DataFrame:
        """Return ``viewer_id, features, weights``, with both arrays sorted by descending weight."""
        return self.profiles.read()


def _build_profiles(contenders: DataFrame, gather: Repartitioner) -> DataFrame:
    weights = (
        gather(contenders)
        .groupBy("viewer_id", "feature_id")
        .agg(F.max("weight").alias("weight"))
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("feature_rank", "feature_id", "weight"))
    )
    by_viewer = taste_postings(weights).groupBy("viewer_id")
    return by_viewer.agg(
        ranked["feature_id"].alias("features"), ranked["weight"].alias("weights")
    )


def _postings_by_item(job: StreamJob, movies: DataFrame) -> KeyedTable:
    key = ["item_id", "feature_id"]
    return job.fixed_table(
        "postings", POSTINGS_SCHEMA, key, lambda: feature_postings(load_catalog(movies))
    )


def _update_running_totals(
    totals: KeyedTable, increments: DataFrame, version: int
) -> DataFrame:
    """Add one batch's ``increments`` to a table of running totals, and return the updated rows."""
    increments = materialize(increments)
    previous = totals.read(version - 1, among=increments.select(*totals.key))
    value_columns = [name for name in increments.columns if name not in totals.key]
    joined = increments.join(
        previous.select(*totals.key, F.struct(*value_columns).alias("before")),
        totals.key,
        "left",
    )
    updated = joined.withColumns(
        {name: F.col(name) + F.zeroifnull(f"before.{name}") for name in value_columns}
    )
    totals.merge(updated.drop("before"), version)
    return totals.added_after(version - 1)
