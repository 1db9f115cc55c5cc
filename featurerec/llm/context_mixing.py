"""Online logistic mixing of bit predictors, as in the PAQ compressors (Mahoney, 2005), vectorized across texts.

Each hashed context predicts the next bit from training corpus counts. A mixer computes a weighted sum of their
log-odds, using the weight set selected by a gate, and takes a gradient step after every predicted bit.
An adaptive probability map (APM) then calibrates the mixed prediction. Both keep adapting throughout each text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from featurerec.llm.contexts import (
    CONTEXTS,
    STEP,
    STEPS,
    Contexts,
    bit_log_odds,
    text_stream,
)
from featurerec.llm.excerpts import Cells, ExcerptedTexts
from featurerec.llm.fitting import sigmoid

_LANES = 768
# Lanes advance this many nibbles at a time.
_LANE_STRIDE = 16
# The mixer and the APM alternate in blocks of this many strides, so each one's tables stay in the CPU cache.
_TURN = 16
_NIBBLE_BATCH_SIZE = 1 << 14
# The gate combines the bit's position in its nibble with the depth into the word, in two-byte buckets.
_DEPTHS = 5
_LEARNING_RATE = 0.01
_LEVELS = 2 * STEPS + 1
_CORRECTIONS = (
    _LEARNING_RATE * STEP * sigmoid(np.arange(STEPS, -STEPS - 1, -1) * STEP)
).astype(np.float32)
_MIN_PROBABILITY = sigmoid(-STEPS * STEP)
_MAP_PRIOR = 50
_MAP_RATE = 1 / 256
# A bit's pattern is its gate plus its per-context log-odds, each rounded to a bin this many steps wide.
_ODDS_BIN_WIDTH = 6
_MIDDLE_ODDS_BIN = round(STEPS / _ODDS_BIN_WIDTH)
_PATTERN_SHAPE = (_DEPTHS, 4, *[2 * _MIDDLE_ODDS_BIN + 1] * CONTEXTS)
PATTERNS = math.prod(_PATTERN_SHAPE)
_WEIGHT_PRIOR = 10
_NEWTON_STEPS = 40
_MAX_STEP_SIZE = 0.1


@dataclass(frozen=True)
class ContextMixer:
    """A trained context-mixing model.

    ``votes`` holds the :func:`bit_log_odds` of the corpus, and ``weights[context, depth, bit]`` are the initial
    mixer weights. ``costs[level]`` is the APM's initial code length for a bit at that quantized log-odds level.
    """

    contexts: Contexts
    votes: np.ndarray
    weights: np.ndarray
    costs: np.ndarray

    @classmethod
    def fit(
        cls, contexts: Contexts, counts: np.ndarray, warmup_stream: np.ndarray
    ) -> "ContextMixer":
        """Build a model from corpus ``counts``, fitting the mixer and APM on a stream included in those counts.

        Each nibble is predicted from leave-one-out counts, so the mixer learns how reliable each context is
        on unseen text.
        """
        pattern_counts = count_patterns(
            contexts, bit_log_odds(counts, left_out=1), warmup_stream
        )
        return cls.of_patterns(contexts, bit_log_odds(counts), pattern_counts)

    @classmethod
    def of_patterns(
        cls, contexts: Contexts, log_odds: np.ndarray, pattern_counts: np.ndarray
    ) -> "ContextMixer":
        """Build a model by fitting the initial weights and APM to the counts from :func:`count_patterns`."""
        weights = np.empty((CONTEXTS, _DEPTHS, 4), np.float32)
        level_counts = np.zeros(_LEVELS)
        for depth, bit in np.ndindex(_DEPTHS, 4):
            gate_counts = pattern_counts.reshape(_PATTERN_SHAPE)[depth, bit]
            inputs = (np.argwhere(gate_counts) - _MIDDLE_ODDS_BIN) * _ODDS_BIN_WIDTH
            counts = gate_counts[gate_counts > 0]
            weights[:, depth, bit] = gate_weights = _fit_mixer_weights(
                inputs * STEP, counts
            )
            level_counts += np.bincount(
                np.rint(inputs @ gate_weights).clip(-STEPS, STEPS).astype(int) + STEPS,
                counts,
                _LEVELS,
            )
        # A level is the log-odds of the observed bit, so the mirrored level counts failures of the same prediction.
        uncalibrated = sigmoid(np.arange(-STEPS, STEPS + 1) * STEP)
        calibrated = (level_counts + _MAP_PRIOR * uncalibrated) / (
            level_counts + level_counts[::-1] + _MAP_PRIOR
        )
        return cls(contexts, log_odds, weights, -np.log2(calibrated))

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its stream length. Texts are scored independently."""
        excerpted = ExcerptedTexts.of([text_stream(texts)])
        cells = Cells.of(self.contexts, excerpted.excerpts())
        rows = nibble_rows(cells, self.votes.take(self.contexts.places(cells.keys)))
        return (
            self.text_bits(rows, *excerpted.nibbles(self.contexts, cells.bounds)),
            excerpted.sizes(),
        )

    def text_bits(
        self, rows: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's code length in bits.

        ``row_indices`` maps each nibble to a row from :func:`nibble_rows`, and ``offsets`` delimits the texts.
        """
        sizes = np.diff(offsets)
        bits = np.zeros(len(offsets) - 1)
        # A batch takes as many steps as its longest text, so batch texts of similar length together.
        for batch in np.array_split(
            np.argsort(-sizes), max(round(len(sizes) / _LANES), 1)
        ):
            bits[batch] = self._lane_bits(
                rows, row_indices, offsets[batch], sizes[batch]
            )
        return bits

    def _lane_bits(
        self,
        rows: np.ndarray,
        row_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return code lengths for texts sorted longest first. Each runs in a lane with its own weights and APM."""
        weights = np.repeat(self.weights[:, None], len(sizes), axis=1)
        apms = np.tile(
            np.exp2(-self.costs[STEPS::-1]).astype(np.float32), (len(sizes), 4, 1)
        )
        total_bits = np.zeros((len(sizes), 4))
        positions = np.arange(0, sizes.max(initial=0), _LANE_STRIDE)
        strides = list(
            zip(
                positions.tolist(),
                np.searchsorted(-sizes, -positions).tolist(),
                strict=True,
            )
        )
        steps = np.arange(_LANE_STRIDE)[:, None]
        for block in (strides[i : i + _TURN] for i in range(0, len(strides), _TURN)):
            stride_indices = (
                row_indices.take(starts[:num_active] + (position + steps), mode="clip")
                for position, num_active in block
            )
            mixed = [
                _mix(rows.take(indices, axis=0), weights) for indices in stride_indices
            ]
            for (position, num_active), log_odds in zip(block, mixed, strict=True):
                probs = _calibrate_probabilities(log_odds, apms)
                # Lanes run to the end of their last stride. Give the padding probability 1 so it adds no bits.
                if sizes[num_active - 1] < position + _LANE_STRIDE:
                    num_full = np.count_nonzero(sizes >= position + _LANE_STRIDE)
                    probs[:, num_full:][
                        position + steps >= sizes[num_full:num_active]
                    ] = 1
                total_bits[:num_active] -= np.add.reduce(
                    np.log2(probs, out=probs), dtype=np.float64
                )
        return total_bits.sum(axis=1)


def nibble_rows(cells: Cells, log_odds: np.ndarray) -> np.ndarray:
    """Build one row per excerpt nibble: its cell's ``log_odds`` in each context, followed by its gate."""
    rows = np.empty((len(cells.depths), CONTEXTS + 1), np.uint32)
    for start in range(0, len(rows), _NIBBLE_BATCH_SIZE):
        batch = slice(start, start + _NIBBLE_BATCH_SIZE)
        for context, cell_indices in enumerate(cells.places):
            rows[batch, context] = log_odds.take(cell_indices[batch])
        rows[batch, -1] = _gate(cells.depths[batch])
    return rows


def count_patterns(
    contexts: Contexts, log_odds: np.ndarray, stream: np.ndarray
) -> np.ndarray:
    """Count the bits of ``stream`` by pattern. Counts are additive across streams."""
    excerpted = ExcerptedTexts.of([stream])
    cells = Cells.of(contexts, excerpted.excerpts())
    return count_excerpt_patterns(
        cells, log_odds.take(contexts.places(cells.keys)), excerpted.occurrences()
    )


def count_excerpt_patterns(
    cells: Cells, log_odds: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Count bits by pattern from per-cell ``log_odds``, weighting each excerpt by its ``occurrences``."""
    pattern_counts = np.zeros(PATTERNS, np.int64)
    gates = np.arange(4 * _DEPTHS, dtype=np.int32).reshape(-1, 4)
    bin_lookup = (
        (
            np.rint(np.arange(256, dtype=np.uint8).view(np.int8) / _ODDS_BIN_WIDTH)
            + _MIDDLE_ODDS_BIN
        )
        .astype(np.uint8)
        .tobytes()
    )
    nibble_counts = np.repeat(occurrences, np.diff(cells.bounds))
    for start in range(0, len(nibble_counts), _NIBBLE_BATCH_SIZE):
        batch = slice(start, start + _NIBBLE_BATCH_SIZE)
        pattern_ids = gates.take(_gate(cells.depths[batch]), axis=0).ravel()
        for cell_indices in cells.places:
            pattern_ids *= _PATTERN_SHAPE[-1]
            pattern_ids += np.frombuffer(
                log_odds.take(cell_indices[batch]).tobytes().translate(bin_lookup),
                np.uint8,
            )
        np.add.at(pattern_counts, pattern_ids, nibble_counts[batch].repeat(4))
    return pattern_counts


def _mix(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return mixed log-odds for each bit of ``rows[step, lane]``, updating ``weights[context, lane, depth, bit]``.

    Each bit of a nibble has its own weights, so updating once per nibble is equivalent to updating after each bit.
    """
    num_steps, num_lanes, _ = rows.shape
    columns = np.ascontiguousarray(rows.transpose(0, 2, 1))
    gates = columns[:, -1] + np.arange(0, num_lanes * _DEPTHS, _DEPTHS)
    # View each set of four float32 weights as one complex128 to gather and scatter it as a single element.
    weight_sets = weights.view(np.complex128).reshape(CONTEXTS, -1)
    gathered = np.empty((CONTEXTS, num_lanes), np.complex128)
    active_weights = gathered.view(np.float32)
    levels = np.empty((num_steps, 4 * num_lanes), np.uint8)
    inputs = np.empty_like(active_weights)
    terms = np.empty_like(active_weights)
    (mixed, *other_terms), by_context = terms, list(
        zip(weight_sets, gathered, active_weights, inputs, strict=True)
    )
    min_level, level_offset, max_level = np.float32(
        [[0], [STEPS + 0.5], [_LEVELS - 1]]
    ).repeat(4 * num_lanes, axis=1)
    for log_odds, set_indices, level in zip(
        columns[:, :-1].view(np.int8), gates, levels, strict=True
    ):
        inputs[...] = log_odds
        weight_sets.take(set_indices, axis=1, out=gathered, mode="clip")
        np.multiply(active_weights, inputs, out=terms)
        mixed += level_offset
        for term in other_terms:
            mixed += term
        level[...] = np.minimum(
            np.maximum(mixed, min_level, out=mixed), max_level, out=mixed
        )
        correction = _CORRECTIONS.take(level, out=mixed, mode="clip")
        for context_sets, context_gathered, context_weights, delta in by_context:
            delta *= correction
            context_weights += delta
            context_sets[set_indices] = context_gathered
    return (levels - np.uint8(STEPS)).view(np.int8)


def _calibrate_probabilities(log_odds: np.ndarray, apms: np.ndarray) -> np.ndarray:
    """Convert mixer log-odds to calibrated probabilities indexed by ``[step, lane, bit]``, updating ``apms`` in place.

    Each lane's APM stores the mixer's error probability by bit position within the nibble and log-odds magnitude.
    """
    entries = apms.ravel()
    entry_indices = np.abs(log_odds).astype(np.intp)
    entry_indices += np.arange(log_odds.shape[1]) * (STEPS + 1)
    min_prob, max_prob, rate = np.float32(
        [[_MIN_PROBABILITY], [1 - _MIN_PROBABILITY], [_MAP_RATE]]
    ).repeat(log_odds.shape[1], axis=1)
    signs = np.sign(log_odds).astype(np.float32)
    probs = np.empty(log_odds.shape, np.float32)
    targets = signs * -0.5
    targets += 0.5
    np.minimum(np.maximum(targets, min_prob, out=targets), max_prob, out=targets)
    for indices, error_probs, updated in zip(
        entry_indices, probs, targets, strict=True
    ):
        updated -= entries.take(indices, out=error_probs, mode="clip")
        updated *= rate
        updated += error_probs
        entries[indices] = updated
    probs -= np.maximum(signs, np.zeros_like(rate), out=signs)
    return np.abs(probs, out=probs).reshape(len(log_odds), -1, 4)


def _gate(depth: np.ndarray) -> np.ndarray:
    return ((depth + 1) >> 1).clip(0, _DEPTHS - 1)


def _fit_mixer_weights(log_odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on observed-bit log-odds by Newton's method, regularized toward uniform weights."""
    weights = uniform_weights = np.full(CONTEXTS, 1 / CONTEXTS)
    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-log_odds @ weights)
        gradient = (counts * error_probs) @ log_odds - _WEIGHT_PRIOR * (
            weights - uniform_weights
        )
        hessian = (
            log_odds.T * (counts * error_probs * (1 - error_probs))
        ) @ log_odds + _WEIGHT_PRIOR * np.eye(CONTEXTS)
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
    return weights
