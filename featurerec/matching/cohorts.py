"""Handle join skew from hot features by grouping items into cohorts.

A feature that occurs in ``n`` items generates ``n * n`` pairs. It is *hot* if enumerating them would dominate the job.
An item's *profile* is its hot features with their ranks, and items with the same profile form a *cohort*.
Items without a hot feature use a regular join. The remaining items have two kinds of pairs:

* *Near* pairs share an ordinary (non-hot) feature. There are few per item, so they are enumerated.
* *Far* pairs share only hot features. Their score depends only on the two cohorts.

Cohorts are usually few enough to be joined directly. Otherwise, they are joined on the non-empty subsets
(*parts*) of their profiles: among the cohorts whose overlap with a query is exactly a given subset,
only their ranks on that subset matter. See ``docs/scaling.md`` for a worked example.
"""

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.functions.numbers import truncating_divide
from featurerec.functions.scoring import Scorer, Term
from featurerec.matching.join import FeatureJoin, as_right_side
from featurerec.plans import settings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup
from featurerec.plans.tiles import FanOut, explode_blocks

_log = logging.getLogger(__name__)

# A profile with more features than this is wide: it has too many subsets, and is always joined directly.
MAX_FEATURES_TO_SPLIT = 8

# Setting up cohorts costs about as much as enumerating the pairs of this many features at the hot threshold,
# plus this fraction of the pairs that are enumerated anyway.
_SETUP_COST_FEATURES = 128
_SETUP_COST_FRACTION = 0.25


@dataclass(frozen=True, eq=False)
class JoinSide:
    """One side of a join. ``key`` identifies the entity a posting belongs to, and profiles contain ``fields``."""

    postings: DataFrame
    key: list[str]
    fields: list[str]
    hot_features: DataFrame

    @cached_property
    def ordinary(self) -> DataFrame:
        """The postings of non-hot features."""
        return lookup(self.postings, self.hot_features, "feature_id", "left_anti")

    @cached_property
    def members(self) -> DataFrame:
        """The key, ``profile`` and ``cohort`` of every entity with a hot feature."""
        return materialize(
            lookup(self.postings, self.hot_features, "feature_id", "left_semi")
            .groupBy(*self.key)
            .agg(F.sort_array(F.collect_list(F.struct(*self.fields))).alias("profile"))
            .withColumn("cohort", F.unhex(F.sha2(F.to_json("profile"), 256)))
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        """One row per cohort, with ``cohort, profile, size`` and ``first_id``, the minimum member id."""
        by_cohort = self.members.groupBy("cohort", "profile")
        return materialize(
            by_cohort.agg(
                F.count("*").alias("size"), F.min(self.key[0]).alias("first_id")
            )
        )

    def with_profiles(self, postings: DataFrame, how: str) -> DataFrame:
        """Add ``profile`` to a subset of this side's postings by joining on the key."""
        return lookup(postings, self.members.drop("cohort"), self.key, how)


class HotFeatureSplit:
    """A feature join that uses cohorts for features occurring in more than ``hot_threshold`` items."""

    def __init__(self, join: FeatureJoin, hot_threshold: int) -> None:
        _log.info(
            "Features with more than %d holders are hot; the largest has %d",
            hot_threshold,
            join.fan_out.most_right_rows,
        )
        self.join = join
        self._ordinary_fan_out = join.fan_out.up_to(hot_threshold)
        hot_features = materialize(
            join.fan_out.counts.where(F.col("right_rows") > hot_threshold).select(
                "feature_id"
            )
        )
        self.asking = self.offered = JoinSide(
            join.asking, join.key, join.posting_columns, hot_features
        )
        if join.offered is not join.asking:
            self.offered = JoinSide(
                join.offered, ["item_id"], ["feature_id", "feature_rank"], hot_features
            )

    @property
    def plain_askers(self) -> FeatureJoin:
        """The join for queries without a hot feature, whose pairs can all be enumerated."""
        query_postings = lookup(
            self.asking.ordinary, self.asking.members, self.join.key, "left_anti"
        )
        return replace(
            self.join,
            asking=query_postings,
            offered=self.offered.ordinary,
            measured=self._ordinary_fan_out,
        )

    @property
    def has_plain_askers(self) -> bool:
        """Whether any query has no hot features."""
        return self.near_fan_out.left_rows < self._ordinary_fan_out.left_rows

    @property
    def hot_askers(self) -> FeatureJoin:
        """The join for hot queries, meaning those with at least one hot feature."""
        return self.join.restricted_to(self.asking.members)

    @cached_property
    def _near_postings(self) -> tuple[DataFrame, DataFrame]:
        """The hot queries' non-hot postings with their ``profile``, and the matching candidate postings."""
        queries = materialize(self.asking.with_profiles(self.asking.ordinary, "inner"))
        return queries, lookup(
            self.join.offered,
            queries.select("feature_id").distinct(),
            "feature_id",
            "left_semi",
        )

    @cached_property
    def near_fan_out(self) -> FanOut:
        """The fan-out of the join that produces the near pairs."""
        return FanOut.measure(*self._near_postings, "feature_id")

    def near_blocks(self, *extra_cols: Column) -> DataFrame:
        """Return blocks for the hot queries' non-hot features, with ``profile``, ``other_profile`` and ``extra_cols``."""
        queries, matched = self._near_postings
        candidates = as_right_side(
            self.offered.with_profiles(matched, "left"),
            F.col("profile").alias("other_profile"),
            *extra_cols,
        )
        return self.join.blocks(queries, candidates, "feature_id", self.near_fan_out)

    def sum_blocks(self, blocks: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate gathered blocks per pair, summing over both hot and non-hot features.

        ``hot`` is a struct of the sums over the hot features alone, or null if the pair shares none. An
        entry with a null ``other_rank`` represents a far pair.
        """
        # Explode each entry into one row per hot feature of the query, which supports codegen, unlike a loop
        # over the profile. A pair's hot features are therefore counted once per entry.
        is_entry = F.col("index") == 0
        hot_posting = F.col("hot_posting")
        hot_rank = F.col("hot_rank")
        exploded = (
            explode_blocks(blocks)
            .select("*", F.posexplode("profile").alias("index", "hot_posting"))
            .withColumn(
                "hot_rank", _rank_in_profile(F.col("other_profile"), hot_posting)
            )
            .where(is_entry | hot_rank.isNotNull())
        )
        is_near = is_entry & F.col("other_rank").isNotNull()
        non_hot_sums = {
            name: F.sum(F.when(is_near, term).otherwise(0))
            for name, term in self.join.terms().items()
        }
        hot_sums = {
            name: truncating_divide(
                F.sum(F.when(hot_rank.isNotNull(), term(hot_posting, hot_rank))),
                F.count_if(is_entry),
            )
            for name, term in self.join.scorer.terms.items()
        }
        pair_sums = exploded.groupBy(*self.join.key, "other_id", *extra_keys).agg(
            *(
                (non_hot_sums[name] + F.zeroifnull(hot_sums[name])).alias(name)
                for name in hot_sums
            ),
            F.when(
                F.count(hot_rank) > 0,
                F.struct(*(hot_sums[name].alias(name) for name in hot_sums)),
            ).alias("hot"),
        )
        return self.join.with_score(pair_sums)

    def near_pairs(self) -> DataFrame:
        """Return the hot queries' near pairs, excluding self-matches, with the columns of :meth:`sum_blocks`."""
        return self.sum_blocks(
            self.join.gathered(self.near_blocks(), self.near_fan_out)
        ).where(self.join.is_other())

    @cached_property
    def cohort_join(self) -> FeatureJoin:
        """The join of query cohorts, keyed by ``cohort``, with candidate cohorts, identified by ``first_id``."""
        return self._join_cohorts(self.asking.cohorts, self.offered.cohorts)

    @cached_property
    def needs_parts(self) -> bool:
        """Whether there are too many cohorts to join them all directly."""
        return _compute_hot_threshold(self.cohort_join) is not None

    def direct_cohort_pairs(self) -> DataFrame:
        """Score the cohort pairs that are joined directly rather than on profile subsets."""
        if not self.needs_parts:
            return self.cohort_join.scores()
        is_wide = F.size("profile") > MAX_FEATURES_TO_SPLIT
        wide_query_join = self._join_cohorts(
            self.asking.cohorts.where(is_wide), self.offered.cohorts
        )
        narrow_query_join = self._join_cohorts(
            self.asking.cohorts.where(~is_wide), self.offered.cohorts.where(is_wide)
        )
        return wide_query_join.scores().unionByName(narrow_query_join.scores())

    def _join_cohorts(
        self, query_cohorts: DataFrame, candidate_cohorts: DataFrame
    ) -> FeatureJoin:
        return FeatureJoin(
            query_cohorts.select("cohort", F.inline("profile")),
            candidate_cohorts.select(
                F.col("first_id").alias("item_id"), F.inline("profile")
            ),
            self.join.scorer,
        )


def split_hot_features(
    join: FeatureJoin, spare_pairs_per_posting: int = 0
) -> HotFeatureSplit | None:
    """Split a join by its hot features, or return None if it has none."""
    hot_threshold = _compute_hot_threshold(join, spare_pairs_per_posting)
    return None if hot_threshold is None else HotFeatureSplit(join, hot_threshold)


def split_by_fanout(join: FeatureJoin) -> tuple[FeatureJoin, FeatureJoin | None]:
    """Return one join for queries whose pairs can all be enumerated, and one for the hot queries, if any."""
    split = split_hot_features(join)
    return (join, None) if split is None else (split.plain_askers, split.hot_askers)


def explode_subsets(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Return one row per non-empty subset of the array ``input_col``, with the subset in ``output_col``."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size(input_col)).cast("int") - 1)
    subset = F.filter(input_col, lambda _, index: F.bit_get("_mask", index) == 1)
    return (
        df.withColumn("_mask", F.explode(masks))
        .withColumn(output_col, subset)
        .drop("_mask")
    )


def explode_profile_subsets(cohorts: DataFrame) -> DataFrame:
    """Return one row per subset (``part``) of each narrow profile. ``part_features`` holds only its feature ids."""
    narrow_cohorts = cohorts.where(F.size("profile") <= MAX_FEATURES_TO_SPLIT)
    return explode_subsets(narrow_cohorts, "profile", "part").withColumn(
        "part_features", F.col("part.feature_id")
    )


def profile_sums(
    scorer: Scorer, profile: Column, other_profile: Column
) -> dict[str, Column]:
    """Sum each scorer term over the features that two profiles share. The sums are null if they share none."""

    def sum_term(term: Term) -> Column:
        def accumulate(acc: Column, posting: Column) -> Column:
            other_rank = _rank_in_profile(other_profile, posting)
            return F.when(other_rank.isNull(), acc).otherwise(
                F.coalesce(acc, F.lit(0)) + term(posting, other_rank)
            )

        return F.aggregate(profile, F.lit(None).cast("long"), accumulate)

    return {name: sum_term(term) for name, term in scorer.terms.items()}


def _rank_in_profile(profile: Column, posting: Column) -> Column:
    """Return the rank of a posting's feature in another profile, or null if the feature is absent."""
    position = F.array_position(profile["feature_id"], posting["feature_id"]).cast(
        "int"
    )
    return F.get(profile, position - 1)["feature_rank"]


def _compute_hot_threshold(
    join: FeatureJoin, spare_pairs_per_posting: int = 0
) -> int | None:
    """Return the item count above which a feature is hot, or None if all pairs fit within the cost budget.

    Features are classified as non-hot in ascending order of frequency until their pairs cost more than cohorts would.
    """
    configured_threshold = settings.hot_holders(join.asking.sparkSession)
    bands = join.fan_out.bands
    budget = _SETUP_COST_FEATURES * configured_threshold**2
    budget += (1 + _SETUP_COST_FRACTION) * sum(
        band.pairs for band in bands if band.most_right_rows <= configured_threshold
    )
    budget += sum(
        band.right_rows + spare_pairs_per_posting * band.left_rows for band in bands
    )
    hot_threshold = 0
    for band in bands:
        budget -= band.pairs
        if budget < 0:
            return hot_threshold
        hot_threshold = band.most_right_rows
    return None
