"""Join each query to every candidate item that shares a feature with it."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.scoring import Scorer, plain_scorer
from featurerec.plans import settings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import BLOCK, FanOut, join_blocks, explode_blocks


@dataclass(frozen=True, eq=False)
class FeatureJoin:
    """A join of query postings (``asking``, the left side) to candidate postings (``offered``, the right side).

    ``offered`` has ``item_id, feature_id, feature_rank``. ``asking`` has ``feature_id, feature_rank`` and
    the scorer's inputs. Its other columns form the query key, which identifies e.g. an item, a viewer or an
    edit. If the key includes ``item_id``, a query is not its own candidate.

    Set ``uneven_askers`` if the queries are skewed, i.e. one may have a large share of all postings. Pass a
    precomputed fan-out as ``measured`` to avoid counting the postings again.
    """

    asking: DataFrame
    offered: DataFrame
    scorer: Scorer = field(default_factory=plain_scorer)
    uneven_askers: bool = False
    measured: FanOut | None = None

    @classmethod
    def within(cls, postings: DataFrame, scorer: Scorer | None = None) -> "FeatureJoin":
        """Create a self-join. The postings are materialized because measuring fan-out and joining both read them."""
        materialized = materialize(postings)
        return cls(materialized, materialized, scorer or plain_scorer())

    @property
    def posting_columns(self) -> list[str]:
        """The columns of ``asking`` that are passed to the scorer."""
        return ["feature_id", "feature_rank", *self.scorer.inputs]

    @cached_property
    def key(self) -> list[str]:
        """The columns that identify a query."""
        return [
            name for name in self.asking.columns if name not in self.posting_columns
        ]

    @cached_property
    def fan_out(self) -> FanOut:
        """Statistics on the left and right row counts per feature. The first access runs a Spark job."""
        return self.measured or FanOut.measure(self.asking, self.offered, "feature_id")

    def restricted_to(self, query_keys: DataFrame) -> "FeatureJoin":
        """Return a copy of this join filtered to the given query keys."""
        return replace(
            self,
            asking=lookup(self.asking, query_keys, self.key, "left_semi"),
            measured=None,
        )

    def blocks(
        self, left: DataFrame, right: DataFrame, on: str, fan_out: FanOut
    ) -> DataFrame:
        """Join each left row to blocks of matching right rows, as input for :meth:`gathered`."""
        return join_blocks(left, right, on, fan_out, self.tile_partitions(fan_out))

    def tile_partitions(self, fan_out: FanOut) -> int:
        """Return the number of tasks that build blocks. They also explode any blocks that are not repartitioned."""
        return (
            fan_out.block_partitions
            if self._can_gather(fan_out)
            else fan_out.pair_partitions
        )

    def gathered(self, blocks: DataFrame, fan_out: FanOut) -> DataFrame:
        """Repartition blocks by query key, so that pairs are aggregated and ranked without another shuffle.

        This is skipped if it could overload a task. The pairs are then shuffled individually.
        """
        if not self._can_gather(fan_out):
            return blocks
        # Blocks are far fewer than pairs, and sorting them leaves the pairs nearly sorted, which makes ranking cheap.
        return blocks.repartition(
            fan_out.pair_partitions, *self.key
        ).sortWithinPartitions(*self.key)

    def gathered_blocks(self, *extra_columns: Column) -> DataFrame:
        """Join each left posting to blocks of its feature's items: ``other_id, other_rank`` and ``extra_columns``."""
        blocks = self.blocks(
            self.asking,
            as_right_side(self.offered, *extra_columns),
            "feature_id",
            self.fan_out,
        )
        return self.gathered(blocks, self.fan_out)

    def matches(self, *extra_columns: Column) -> DataFrame:
        """Return one row per left posting and item with the same feature, including self-matches."""
        return explode_blocks(self.gathered_blocks(*extra_columns))

    def terms(self) -> dict[str, Column]:
        """Return the scorer's term expressions for a row of :meth:`matches`."""
        posting = F.struct(*self.posting_columns)
        return {
            name: term(posting, F.col("other_rank"))
            for name, term in self.scorer.terms.items()
        }

    def sums(self, matches: DataFrame) -> DataFrame:
        """Aggregate ``matches`` to one row per pair: the query key, ``other_id``, the scorer's sums and ``score``."""
        agg_exprs = [F.sum(term).alias(name) for name, term in self.terms().items()]
        return self.with_score(matches.groupBy(*self.key, "other_id").agg(*agg_exprs))

    def scores(self) -> DataFrame:
        """Return the :meth:`sums` for every query-candidate pair, excluding self-matches."""
        return self.sums(self.matches().where(self.is_other()))

    def match_arrays(self) -> DataFrame:
        """Return each query key with the arrays ``other_ids`` and ``points``, including self-matches.

        An id may occur several times, and its points sum to its score. ``score`` must be one of the scorer's terms.
        """
        if not self._can_gather(self.fan_out):
            entries = F.collect_list(
                F.struct(
                    F.col("other_id").alias("other_ids"), F.col("score").alias("points")
                )
            )
            aggregated = (
                self.sums(self.matches())
                .groupBy(*self.key)
                .agg(entries.alias("entries"))
            )
            return aggregated.select(*self.key, "entries.other_ids", "entries.points")
        posting = F.struct(*self.posting_columns)
        term = self.scorer.terms["score"]
        points = F.transform(
            f"{BLOCK}.other_rank", lambda other_rank: term(posting, other_rank)
        )
        scored_blocks = F.collect_list(
            F.struct(
                F.col(f"{BLOCK}.other_id").alias("other_ids"), points.alias("points")
            )
        )
        by_query = (
            self.gathered_blocks().groupBy(*self.key).agg(scored_blocks.alias("parts"))
        )
        return by_query.select(
            *self.key,
            *(
                F.flatten(f"parts.{name}").alias(name)
                for name in ("other_ids", "points")
            ),
        )

    def with_score(self, sums: DataFrame) -> DataFrame:
        """Derive ``score`` from the sums, unless it is already one of them."""
        return (
            sums
            if self.scorer.total is None
            else sums.withColumn("score", self.scorer.total())
        )

    def is_other(self, other_id: Column | None = None) -> Column:
        """Return a predicate that excludes self-matches, where ``other_id`` is the query item."""
        other_id = F.col("other_id") if other_id is None else other_id
        return F.col("item_id") != other_id if "item_id" in self.key else F.lit(True)

    def _can_gather(self, fan_out: FanOut) -> bool:
        return not (
            self.uneven_askers
            or fan_out.exceeds(
                settings.gather_rows(self.asking.sparkSession), *self.key
            )
        )


def as_right_side(postings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the posting columns under the names used on the right side of the join."""
    return postings.select(
        "feature_id",
        F.col("item_id").alias("other_id"),
        F.col("feature_rank").alias("other_rank"),
        *extra_columns,
    )
