"""A weakly supervised quality classifier that needs no manual labels (data programming; Ratner et al., 2016).

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their accuracies from
their agreements and disagreements. The posterior labels then train a linear scorer over hashed features, which
generalizes to documents where the labelling functions abstain or conflict.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import (
    Words,
    hash_to_buckets,
    distinct,
    parent_indices,
    segment_sums,
    string_bytes,
    hash_strings,
)
from featurerec.llm.fitting import (
    Adam,
    SampleSize,
    sample_key_columns,
    sample_texts,
    sigmoid,
)
from featurerec.llm.tasks import (
    expand_struct,
    map_texts,
    broadcast_model,
    slice_texts,
    struct_array,
)
from featurerec.plans.scratch import materialize

GOOD, BAD = 1, -1
THRESHOLD = 0.5
DEFAULT_SAMPLE_SIZE = SampleSize(rows=4096, text_bytes=16 << 20)

_SIGNALS = (
    "words plain capitals short loose_marks mark_runs symbols echoes sentences closed distinct_words distinct_pairs"
).split()
_MAX_LABELLERS = 20
_FEATURE_BITS = 18
# The prior favours good quality, and smoothing shrinks the scores of short texts towards it.
_PRIOR_LOG_ODDS = 2.0
_SMOOTHING_WORDS = 4
_EPOCHS = 60
_RIDGE = 1e-5


@dataclass(frozen=True)
class Labeller:
    """A labelling function that emits ``vote`` when its SQL ``condition`` on the :func:`text_signals` is true."""

    name: str
    vote: int
    condition: str


LABELLERS = (
    Labeller("symbol_heavy", BAD, "symbols > 0.08 AND words >= 3"),
    Labeller("few_plain_words", BAD, "plain < 0.65 AND words >= 3"),
    Labeller("separated_list", BAD, "loose_marks > 0.2"),
    Labeller("runs_of_marks", BAD, "mark_runs > 0.3 AND words >= 3"),
    Labeller("shouting", BAD, "capitals > 0.4 AND words >= 3"),
    Labeller("stutter", BAD, "echoes > 0.3 AND words >= 6"),
    Labeller(
        "small_vocabulary", BAD, "distinct_words < 2 * sqrt(words) AND words >= 12"
    ),
    Labeller("recycled_phrases", BAD, "distinct_pairs < 0.3 * words"),
    Labeller("no_function_words", BAD, "short < 0.06 AND words >= 30"),
    Labeller("running_prose", GOOD, "plain - echoes >= 0.85"),
    Labeller(
        "whole_sentences",
        GOOD,
        "closed = 1 AND sentences >= 0.02 AND symbols < 0.01 AND echoes < 0.1",
    ),
    Labeller(
        "varied_grammar",
        GOOD,
        "short BETWEEN 0.2 AND 0.7 AND distinct_pairs >= 0.8 * words AND plain >= 0.8",
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labeller and the weights of the scorer trained on their labels."""

    accuracies: dict[str, float]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality, or 0 for a text with no words."""
        words = Words.of(texts)
        weight_sums = sum(
            segment_sums(self.weights.take(features), words.bounds)
            for features in _hashed_features(words)
        )
        return np.where(
            words.sizes > 0,
            sigmoid(_PRIOR_LOG_ODDS + weight_sums / (words.sizes + _SMOOTHING_WORDS)),
            0.0,
        )


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: SampleSize = DEFAULT_SAMPLE_SIZE,
) -> QualityModel:
    """Estimate labeller accuracies on all documents, then fit the scorer on a sample of the labelled ones.

    Only one count per vote combination is collected to the driver, so at most 20 labellers are supported.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"There must be from 1 to {_MAX_LABELLERS} labellers.")
    votes = F.array(
        *(
            F.when(F.expr(labeller.condition), labeller.vote).otherwise(0)
            for labeller in labellers
        )
    )
    signals = documents.select(*sample_key_columns(), expand_struct(text_signals()))
    document_votes = materialize(signals.withColumn("votes", votes).drop(*_SIGNALS))
    pattern_counts = sorted(document_votes.groupBy("votes").count().collect())
    accuracies = estimate_labeller_accuracies(
        np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(labellers)),
        np.array([n for _, n in pattern_counts]),
    )
    vote_weights = np.log(accuracies / (1 - accuracies)).tolist()
    log_odds = sum(
        F.col("votes")[index] * weight for index, weight in enumerate(vote_weights)
    )
    labelled = document_votes.where(log_odds != 0).withColumn(
        "target", 1 / (1 + F.exp(-log_odds))
    )
    accuracy_by_name = {
        labeller.name: accuracy
        for labeller, accuracy in zip(labellers, accuracies.tolist(), strict=True)
    }
    return QualityModel(
        accuracy_by_name, _fit_scorer(*sample_texts(documents, labelled, sample_size))
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, score, keep`` for each input row, fitting a model on the documents if none is given.

    ``threshold`` is inclusive. Null and blank texts score 0. Duplicate rows and rows with a null ID are scored
    like any other. If no labeller votes ``BAD`` on any document, every text with words is kept.
    """
    scored = documents.select(
        "doc_id", expand_struct(F.struct(_score(documents, model).alias("score")))
    )
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` keeps, without shuffling them."""
    return documents.where(_score(documents, model) >= threshold)


def estimate_labeller_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy when it votes, from vote rows (1, -1, or 0 to abstain) and their counts.

    The E step computes each row's posterior probability of being good, and the M step counts each labeller's
    expected agreement with it. A weak prior that labellers beat chance breaks the label-flipping symmetry.
    """
    prior, prior_strength = 0.8, 5.0
    accuracies = np.full(votes.shape[1], prior)
    while True:
        expected_labels = 2 * sigmoid(votes @ np.log(accuracies / (1 - accuracies))) - 1
        num_votes = counts @ np.abs(votes)
        expected_correct = (num_votes + (counts * expected_labels) @ votes) / 2
        previous = accuracies
        accuracies = (expected_correct + prior * prior_strength) / (
            num_votes + prior_strength
        )
        if np.abs(accuracies - previous).max() < 1e-7:
            return accuracies


def text_signals() -> Column:
    """Return a struct of language-agnostic quality signals for ``text``.

    Counts are ``words``, ``distinct_words`` and ``distinct_pairs`` (bigrams). Fractions of the word count are
    ``plain`` (letters, not all uppercase, with ordinary punctuation), ``capitals``, ``short`` (plain, with up to
    three letters), ``loose_marks`` (only punctuation), ``mark_runs``, ``echoes`` (repeats of the previous word) and
    ``sentences`` (sentence-ending words). ``symbols`` is the fraction of characters that are unusual punctuation,
    and ``closed`` is 1 if the last word ends a sentence.
    """
    return map_texts(_compute_signals, ", ".join(f"{name} double" for name in _SIGNALS))


class _WordShapes:
    """Word shape features for a vocabulary. A word's *core* is the word with surrounding punctuation stripped."""

    def __init__(self, vocabulary: pa.Array) -> None:
        self.cores = pc.ascii_trim(vocabulary, string.punctuation)
        self.chars, self.core_chars = (
            pc.utf8_length(words).to_numpy() for words in (vocabulary, self.cores)
        )
        data, offsets = string_bytes(vocabulary)
        last_byte = data[offsets[1:] - 1]
        self.last_mark = np.where(
            np.isin(last_byte, list(string.punctuation.encode())), last_byte, 0
        )
        self.closes = np.isin(last_byte, list(b".!?"))
        # Quotes, parentheses and one clause-ending mark count as ordinary punctuation.
        unquoted_chars = pc.utf8_length(pc.ascii_trim(vocabulary, "\"'()")).to_numpy()
        ends_clause = np.isin(last_byte, list(b".,;:!?\"')")) & (self.core_chars > 0)
        self.odd_marks = np.maximum(unquoted_chars - self.core_chars - ends_clause, 0)
        is_lower, is_title, is_upper, is_alpha = (
            predicate(self.cores).to_numpy(zero_copy_only=False)
            for predicate in (
                pc.utf8_is_lower,
                pc.utf8_is_title,
                pc.utf8_is_upper,
                pc.utf8_is_alpha,
            )
        )
        self.title, self.capitals = is_title, is_upper & (self.core_chars > 1)
        self.lettered = is_lower | is_title | is_alpha

    @property
    def shapes(self) -> np.ndarray:
        """A bit-packed encoding of each word's case, length bucket and punctuation."""
        flags = (
            self.lettered,
            self.title,
            self.capitals,
            self.core_chars > 0,
            self.core_chars > 3,
        )
        shapes = self.last_mark.astype(np.int64) << 2 | np.minimum(self.odd_marks, 3)
        for flag in flags:
            shapes = shapes << 1 | flag
        return shapes


def _lag_within_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value for each word, or -1 at the start of a text."""
    previous = np.roll(values, 1)
    previous[words.bounds[:-1][words.sizes > 0]] = -1
    return previous


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_shapes = _WordShapes(words.vocabulary)
    previous_ids = _lag_within_text(words.ids, words)
    is_plain = (
        word_shapes.lettered & ~word_shapes.capitals & (word_shapes.odd_marks == 0)
    )
    num_words = np.maximum(words.sizes, 1)
    has_words = words.sizes > 0
    text_prefixes = parent_indices(words.bounds) << 32
    ends_sentence = np.zeros(len(texts))
    ends_sentence[has_words] = word_shapes.closes[
        words.ids[words.bounds[1:][has_words] - 1]
    ]

    def count_distinct(keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            distinct(text_prefixes | keys) >> 32, minlength=len(texts)
        ).astype(float)

    return struct_array(
        words=words.sizes.astype(float),
        plain=words.total(is_plain) / num_words,
        capitals=words.total(word_shapes.capitals) / num_words,
        short=words.total(is_plain & (word_shapes.core_chars <= 3)) / num_words,
        loose_marks=words.total(word_shapes.core_chars == 0) / num_words,
        mark_runs=words.total(
            (word_shapes.odd_marks > 0)
            & (word_shapes.chars - word_shapes.core_chars > 1)
        )
        / num_words,
        symbols=words.total(word_shapes.odd_marks)
        / np.maximum(words.total(word_shapes.chars), 1),
        echoes=segment_sums(words.ids == previous_ids, words.bounds) / num_words,
        sentences=words.total(word_shapes.closes) / num_words,
        closed=ends_sentence,
        distinct_words=count_distinct(words.ids),
        distinct_pairs=count_distinct(
            hash_to_buckets(previous_ids.astype(np.int64) << 32 | words.ids, 31)
        ),
    )


def _hashed_features(words: Words) -> list[np.ndarray]:
    """Return each word's hashed features: its core, shape, shape bigram and whether it repeats the previous word."""
    word_shapes = _WordShapes(words.vocabulary)
    shapes = word_shapes.shapes.take(words.ids)
    is_repeat = words.ids == _lag_within_text(words.ids, words)
    cores = hash_to_buckets(
        hash_strings(pc.utf8_lower(word_shapes.cores)), _FEATURE_BITS
    ).take(words.ids)
    raw_features = (
        shapes,
        _lag_within_text(shapes, words) << 16 | shapes,
        is_repeat.astype(np.int64),
    )
    return [
        cores,
        *(
            hash_to_buckets(values << 2 | kind, _FEATURE_BITS)
            for kind, values in enumerate(raw_features)
        ),
    ]


def _fit_scorer(texts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on soft targets, using feature counts normalized by each text's word count."""
    entries, row_offset = [], 0
    for batch in slice_texts(texts):
        words = Words.of(batch)
        for features in _hashed_features(words):
            keys, counts = np.unique(
                parent_indices(words.bounds) << _FEATURE_BITS | features,
                return_counts=True,
            )
            rows, columns = np.divmod(keys, 1 << _FEATURE_BITS)
            entries.append(
                (
                    row_offset + rows,
                    columns,
                    counts / (words.sizes[rows] + _SMOOTHING_WORDS),
                )
            )
        row_offset += len(batch)
    rows, columns, frequencies = map(np.concatenate, zip(*entries, strict=True))
    weights = np.zeros(1 << _FEATURE_BITS)
    optimizer = Adam({"weights": weights})
    for epoch in range(_EPOCHS if len(targets) else 0):
        errors = (
            sigmoid(
                _PRIOR_LOG_ODDS
                + np.bincount(rows, frequencies * weights[columns], len(targets))
            )
            - targets
        )
        gradient = (
            np.bincount(columns, frequencies * errors[rows], len(weights))
            / len(targets)
            + _RIDGE * weights
        )
        optimizer.step({"weights": gradient}, 0.5 * (1 - epoch / _EPOCHS))
    return weights.astype(np.float32)


def _score(documents: DataFrame, model: QualityModel | None) -> Column:
    model_broadcast = broadcast_model(
        documents.sparkSession, model or fit_quality_model(documents)
    )
    return map_texts(
        lambda texts: pa.array(model_broadcast.value.score(texts)), "double"
    )
