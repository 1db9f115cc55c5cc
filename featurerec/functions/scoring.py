"""Recommendation scoring. A pair's score is the sum of points over the features that both items share."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurerec.functions.features import shared_ranks
from featurerec.functions.numbers import array_sum_by


@dataclass(frozen=True)
class Weights:
    """Scoring coefficients. With the defaults, two related five-feature items score 1 to 45 points.

    ``base`` is the base value of a shared feature, ``rank`` is the penalty per position in the source item's
    list, and ``gap`` is the penalty per unit of rank difference between the two items. The rank penalty applies
    only to the source item, so scores are asymmetric. Low-ranked features in a long list contribute negative points.
    """

    base: int = 15
    rank: int = 2
    gap: int = 1

    def points(self, item_rank: Column, other_rank: Column) -> Column:
        """Return one shared feature's contribution to the score."""
        return (
            self.base - self.rank * item_rank - self.gap * F.abs(item_rank - other_rank)
        ).cast("long")


DEFAULT_WEIGHTS = Weights()

Term = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Scorer:
    """Specification of the aggregates that a feature join computes for each pair.

    Each function in ``terms`` maps the source posting (a struct of ``feature_id``, ``feature_rank`` and the
    ``inputs`` columns) and the other item's rank to an integer. The results are summed over the shared
    features into a column named after the term. Pairs are ordered by ``score``, which is either one of those
    sums or, if ``total`` is given, derived from them.
    """

    terms: Mapping[str, Term]
    inputs: tuple[str, ...] = ()
    total: Callable[[], Column] | None = None


def points_term(weights: Weights = DEFAULT_WEIGHTS) -> Term:
    """Build the term that computes each shared feature's contribution to the score."""
    return lambda posting, other_rank: weights.points(
        posting["feature_rank"], other_rank
    )


def count_term(_posting: Column, _other_rank: Column) -> Column:
    """Return 1 per match, so that the sum is the number of shared features."""
    return F.lit(1)


def plain_scorer(weights: Weights = DEFAULT_WEIGHTS) -> Scorer:
    """Build a scorer that computes only ``score``."""
    return Scorer({"score": points_term(weights)})


# Multiplies each feature's points by the ``weight`` column of the source posting.
WEIGHTED_SCORER = Scorer(
    {
        "score": lambda posting, other_rank: posting["weight"]
        * points_term()(posting, other_rank)
    },
    inputs=("weight",),
)


def pair_score(
    features: Column, other_features: Column, weights: Weights = DEFAULT_WEIGHTS
) -> Column:
    """Score ``other_features`` as a recommendation for ``features``. Returns 0 if no features are shared."""
    return array_sum_by(
        shared_ranks(features, other_features),
        lambda shared: weights.points(shared["item_rank"], shared["other_rank"]),
    )
