"""The best candidates of every asker: exact, and linear in the catalog even if some features are hot.

Near pairs compete with a shortlist of far candidates. If the shortlist's cut marker is among an asker's
winners, something better may have been missed, and that asker alone is searched again, more deeply.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.functions.lists import LIST_LENGTH, list_order
from featurerec.matching.cohorts import HotFeatureSplit, split_hot_features
from featurerec.matching.contenders import prune_top_k_matches
from featurerec.matching.join import FeatureJoin
from featurerec.matching.shortlist import CUTOFF_MARKER, build_shortlist
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import Repartitioner, top_per_group, top_per_group_except
from featurerec.plans.tiles import FanOut

# How far the first shortlist reaches beyond the wanted length, and how fast later ones grow.
_DEPTH_MARGIN = 6
_DEPTH_GROWTH_FACTOR = 16


def top_matches(
    join: FeatureJoin,
    length: int = LIST_LENGTH,
    excluded: DataFrame | None = None,
    gather: Repartitioner | None = None,
) -> DataFrame:
    """The first ``length`` rows of each asker's list, with the columns of ``join.scores`` and ``position``.

    ``excluded`` has the asker's key and the ``other_id`` of entries to take out of the whole lists first.
    ``gather`` deals the askers to the tasks that do so.
    """
    if length < 1:
        raise ValueError("A list must have room for at least one entry.")

    def best(pairs: DataFrame) -> DataFrame:
        if excluded is None:
            return top_per_group(pairs, join.key, list_order(), length)
        real_entries = excluded.withColumn(CUTOFF_MARKER, F.lit(False))
        return top_per_group_except(
            pairs, join.key, list_order(), length, real_entries, gather
        )

    def contenders(listable: FeatureJoin) -> DataFrame:
        return listable.sums(
            prune_top_k_matches(listable, length, [join.scorer.terms["score"]])
        )

    # Exclusions may take out any number of leaders, and a derived score need not follow one term.
    can_trim = excluded is None and join.scorer.total is None
    return search(
        join,
        best,
        length + _DEPTH_MARGIN,
        contenders if can_trim else FeatureJoin.scores,
    )


def search_by_threshold(join: FeatureJoin, threshold: int) -> DataFrame:
    """The rows of ``join.scores`` whose score is at least ``threshold``."""
    return search(join, lambda pairs: pairs.where(F.col("score") >= threshold))


def search(
    join: FeatureJoin,
    keep: Callable[[DataFrame], DataFrame],
    depth: int = LIST_LENGTH + _DEPTH_MARGIN,
    scores: Callable[[FeatureJoin], DataFrame] = FeatureJoin.scores,
) -> DataFrame:
    """The same rows as ``keep(join.scores())``.

    ``keep`` must choose a leading stretch of each asker's list, such as the first ten entries or all
    above a threshold, and must pass on every column. ``scores`` lists the pairs of a join without hot features,
    and may leave out those that ``keep`` would not choose.
    """

    def from_all_pairs(listable: FeatureJoin) -> DataFrame:
        return keep(scores(listable).withColumn(CUTOFF_MARKER, F.lit(False)))

    settled, tried = [], 0
    while (
        split := split_hot_features(join, spare_pairs_per_posting=tried)
    ) is not None:
        if split.has_plain_askers:
            settled.append(from_all_pairs(split.plain_askers))
        kept = materialize(keep(_generate_candidates(split, depth)))
        unsettled = kept.where(CUTOFF_MARKER).select(*join.key)
        if unsettled.isEmpty():
            break
        settled.append(kept.join(unsettled, join.key, "left_anti"))
        join = join.restricted_to(unsettled)
        tried = depth
        depth = depth * _DEPTH_GROWTH_FACTOR
    else:
        kept = from_all_pairs(join)
    return reduce(DataFrame.unionByName, settled, kept).drop(CUTOFF_MARKER)


def _generate_candidates(split: HotFeatureSplit, depth: int) -> DataFrame:
    """The near pairs, shortlisted far pairs and cut marker of every hot asker, each pair once."""
    join = split.join
    no_rank = F.lit(None).cast("int").alias("other_rank")
    listed = materialize(build_shortlist(split, depth)).select(
        "cohort", "other_id", no_rank, "other_profile", CUTOFF_MARKER
    )
    far_fan_out = FanOut.measure(split.asking.members, listed, "cohort")
    far = join.blocks(split.asking.members, listed, "cohort", far_fan_out).drop(
        "cohort"
    )
    near = split.near_blocks(F.lit(False).alias(CUTOFF_MARKER))
    both_fan_outs = replace(
        split.near_fan_out, bands=[*split.near_fan_out.bands, *far_fan_out.bands]
    )
    blocks = join.gathered(
        near.unionByName(far, allowMissingColumns=True), both_fan_outs
    )
    return (
        split.sum_blocks(blocks, CUTOFF_MARKER)
        .drop("hot")
        .where(F.col(CUTOFF_MARKER) | join.is_other())
    )
