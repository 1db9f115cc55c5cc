"""Streaming last-touch attribution of likes to recommendation impressions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.times import (
    period_day_bucket,
    to_micros,
    micros_between,
    period_number,
)
from featurerec.operators.catalog import load_catalog
from featurerec.operators.scoring import score_pairs
from featurerec.plans.scratch import materialize
from featurerec.plans.sequences import Sequences
from featurerec.plans.skew import lookup
from featurerec.sources.store import KeyedTable, Table
from featurerec.sources.tables import CATALOG_SCHEMA, IMPRESSIONS, LIKES
from featurerec.streaming.job import StreamJob

_ATTRIBUTION_KEY = ["viewer_id", "other_id"]
_EVENTS_SCHEMA = "viewer_id bigint, other_id bigint, at timestamp, is_like boolean, event_id bigint, item_id bigint, period bigint"
_ATTRIBUTIONS_SCHEMA = "like_id bigint, impression_id bigint, item_id bigint, other_id bigint, score bigint"


class Attribution(StreamJob):
    """Attributes each like to the last impression for the same viewer and movie, at most ``window`` earlier.

    Either stream may have late events, and a late impression can replace a stored attribution. A stream-stream
    join would pair every like with every impression in its window. Instead, the events around each new event
    are sorted, and each like is compared only with the preceding impression.
    """

    logs = (LIKES, IMPRESSIONS)

    def __init__(
        self, folder: str, movies: DataFrame, window: timedelta = timedelta(hours=1)
    ) -> None:
        super().__init__(movies.sparkSession, folder)
        self.window = window
        self.catalog = self.fixed_table(
            "catalog", CATALOG_SCHEMA, ["item_id"], lambda: load_catalog(movies)
        )
        self.events = Table(
            self.spark,
            f"{folder}/events",
            _EVENTS_SCHEMA,
            period_day_bucket(F.col("period"), window),
        )
        self.credits = KeyedTable(
            self.spark, f"{folder}/credits", _ATTRIBUTIONS_SCHEMA, ["like_id"]
        )

    def prepare(self, likes: DataFrame, impressions: DataFrame) -> DataFrame:
        """Union both sources into one event stream, in which ``other_id`` is the movie shown or liked."""
        shown = impressions.select(
            "viewer_id",
            "other_id",
            "shown_at",
            F.lit(False),
            "impression_id",
            "item_id",
        )
        liked = likes.select(
            "viewer_id", "item_id", "liked_at", F.lit(True), "like_id", F.lit(None)
        )
        events = shown.union(liked).toDF(
            *_ATTRIBUTION_KEY, "at", "is_like", "event_id", "item_id"
        )
        return events.dropna(subset=[*_ATTRIBUTION_KEY, "at"]).withColumn(
            "period", period_number(F.col("at"), self.window)
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.events.append(batch, version)
        sequences = Sequences.of(
            self._events_around(batch), _ATTRIBUTION_KEY, ["at", "is_like", "event_id"]
        )
        events = sequences.last_before(
            "shown", F.when(~F.col("is_like"), F.struct("at", "event_id", "item_id"))
        ).rows
        in_window = micros_between(F.col("shown.at"), F.col("at")) <= to_micros(
            self.window
        )
        attributions = events.where(F.col("is_like") & in_window).select(
            F.col("event_id").alias("like_id"),
            F.col("shown.event_id").alias("impression_id"),
            "shown.item_id",
            "other_id",
        )
        self.credits.merge(self._scored(materialize(attributions)), version)

    def result(self) -> DataFrame:
        """Return ``like_id, impression_id`` with the impression's ``item_id, other_id, score``."""
        return self.credits.read()

    def _scored(self, pairs: DataFrame) -> DataFrame:
        item_ids = pairs.select(
            F.explode(F.array("item_id", "other_id")).alias("item_id")
        )
        return score_pairs(pairs, self.catalog.read(among=item_ids))

    def _events_around(self, batch: DataFrame) -> DataFrame:
        """Return the likes whose attribution the batch can change, and all their candidate impressions.

        Periods are one window long. A new event can affect likes in its own period and the next, and
        their lookback extends to the period before the event.
        """
        nearby_periods = materialize(
            batch.withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .groupBy(
                *_ATTRIBUTION_KEY, (F.col("period") + F.col("step")).alias("period")
            )
            .agg(F.bool_or(F.col("step") >= 0).alias("is_affected"))
        )
        stored_events = lookup(
            self.events.read(among=nearby_periods),
            nearby_periods,
            [*_ATTRIBUTION_KEY, "period"],
        )
        return (
            stored_events.where(F.col("is_affected") | ~F.col("is_like"))
            .drop("is_affected", "period")
            .distinct()
        )
