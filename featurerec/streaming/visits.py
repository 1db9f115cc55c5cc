"""Sessionize each viewer's likes and generate one recommendation per session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.times import (
    period_day_bucket,
    to_micros,
    micros_between,
    period_number,
)
from featurerec.operators.catalog import load_catalog
from featurerec.operators.ranking import collect_recommendations
from featurerec.operators.recommend import top_recommendations
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.recommenders.viewers import combine_offers
from featurerec.sources.store import TOMBSTONE, KeyedTable, Table
from featurerec.sources.tables import LIKES, RECS_SCHEMA
from featurerec.streaming.job import StreamJob

_SESSION_KEY = ["viewer_id", "first_at"]


class ViewerSessions(StreamJob):
    """Groups each viewer's likes into sessions separated by more than ``gap`` of inactivity.

    An arbitrarily late like can extend or merge stored sessions, which rules out Spark's session windows,
    as they require a watermark. Instead, time is bucketed into periods of length ``gap``. A viewer's likes in
    one period always belong to one session, so even the most active viewer has one row per period to sort.
    """

    logs = (LIKES,)

    def __init__(
        self, folder: str, movies: DataFrame, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(movies.sparkSession, folder)
        self.gap = gap
        self.recs = self.fixed_table(
            "recs",
            RECS_SCHEMA,
            ["item_id"],
            lambda: collect_recommendations(top_recommendations(load_catalog(movies))),
        )
        day = period_day_bucket(F.col("period"), gap)
        self.likes = Table(
            self.spark,
            f"{folder}/likes",
            "viewer_id bigint, period bigint, item_id bigint",
            day,
        )
        schema = "viewer_id bigint, first_at timestamp, last_at timestamp, liked bigint, next_id bigint"
        self.visits = KeyedTable(self.spark, f"{folder}/visits", schema, _SESSION_KEY)

    def prepare(self, likes: DataFrame) -> DataFrame:
        valid_likes = likes.select("viewer_id", "item_id", "liked_at").dropna()
        return valid_likes.withColumn("period", self._period("liked_at"))

    def apply(self, batch: DataFrame, version: int) -> None:
        new_likes = batch.drop("liked_at")
        self.likes.append(new_likes, version)
        # Skip the viewer lookup for the first batch, as the table is still empty.
        stored_sessions = self.visits.read(
            version - 1, among=batch.select("viewer_id") if version > 1 else None
        )
        spans = materialize(self._spans_of_touched_visits(batch, stored_sessions))
        # Every earlier like belongs to a stored session, so read only the affected sessions' day partitions.
        earlier_likes = self.likes.read(
            version - 1, among=self._with_periods(spans.where(~F.col("is_new")))
        )
        first_spans = spans.where(F.col("first_at") == F.col("visit_start"))
        sessions = first_spans.select(
            *_SESSION_KEY, F.col("visit_end").alias("last_at")
        )
        upserts = self._described(sessions, new_likes.unionByName(earlier_likes))
        superseded = spans.where(
            ~F.col("is_new") & (F.col("first_at") != F.col("visit_start"))
        )
        tombstones = superseded.select(*_SESSION_KEY, F.lit(True).alias(TOMBSTONE))
        self.visits.merge(
            upserts.unionByName(tombstones, allowMissingColumns=True), version
        )

    def result(self) -> DataFrame:
        """Return ``viewer_id, first_at, last_at``, the ``liked`` movie count and a nullable ``next_id``."""
        return self.visits.read()

    def _period(self, timestamp_column: str) -> Column:
        return period_number(F.col(timestamp_column), self.gap)

    def _with_periods(self, spans: DataFrame) -> DataFrame:
        return spans.withColumn(
            "period",
            F.explode(F.sequence(self._period("first_at"), self._period("last_at"))),
        )

    def _spans_of_touched_visits(
        self, batch: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Return the batch's time spans and the stored sessions they merge with, adding ``visit_start, visit_end``."""
        new_spans = batch.groupBy("viewer_id", "period").agg(
            F.min("liked_at").alias("first_at"),
            F.max("liked_at").alias("last_at"),
            F.lit(True).alias("is_new"),
        )
        spans = new_spans.drop("period").union(
            stored_sessions.select(*_SESSION_KEY, "last_at", F.lit(False))
        )

        viewer_window = Window.partitionBy("viewer_id").orderBy("first_at", "is_new")
        session_window = Window.partitionBy("viewer_id", "visit_start")
        previous_end = F.max("last_at").over(
            viewer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = previous_end.isNull() | (
            micros_between(previous_end, F.col("first_at")) > to_micros(self.gap)
        )
        return (
            spans.withColumn("opening", F.when(starts_session, F.col("first_at")))
            .withColumn("visit_start", F.max("opening").over(viewer_window))
            .withColumns(
                {
                    "visit_end": F.max("last_at").over(session_window),
                    "is_touched": F.bool_or("is_new").over(session_window),
                }
            )
            .where("is_touched")
            .drop("opening", "is_touched")
        )

    def _described(self, visits: DataFrame, likes: DataFrame) -> DataFrame:
        """Return one row per session in ``visits``, with ``liked`` and ``next_id`` computed from its ``likes``."""
        session_likes = lookup(
            likes, self._with_periods(visits), ["viewer_id", "period"]
        )
        liked = materialize(session_likes.drop("period").distinct())
        # Materialize the lookup keys because they are read twice: to prune buckets and to filter rows.
        recs = self.recs.read(among=materialize(liked.select("item_id").distinct()))
        next_items = combine_offers(liked, recs, _SESSION_KEY, 1).select(
            *_SESSION_KEY, F.col("other_id").alias("next_id")
        )
        return (
            liked.groupBy(*_SESSION_KEY, "last_at")
            .agg(F.count("*").alias("liked"))
            .join(next_items, _SESSION_KEY, "left")
        )
