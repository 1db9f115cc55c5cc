"""Toxicity scores from a recurrent network that reads every overlapping window of a text.

A text is as toxic as its worst window, and training follows that rule, so labels on whole documents suffice.
Each word enters the network twice: as a hashed word and as its hashed character n-grams. Both have a learned
vector and a measure of *evidence*: how much more often toxic training texts use it than chance would have it.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import (
    Words,
    sizes_to_offsets,
    hash_to_buckets,
    byte_strings,
    byte_windows,
    distinct,
    parent_indices,
    concat_ranges,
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
from featurerec.llm.recurrent import RecurrentNetwork
from featurerec.llm.tasks import expand_struct, map_texts, broadcast_model, struct_array

THRESHOLD = 0.7
DEFAULT_SAMPLE_SIZE = SampleSize(rows=12_000, text_bytes=32 << 20)
WINDOW_WORDS = 64
STRIDE_WORDS = 48

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NGRAM_BYTES = (3, 4, 5, 7)
_TABLE_BITS = 20
_VECTOR_SIZE = 2
_HIDDEN_SIZE = 8
_WINDOW_BATCH_SIZE = 1024
_FOLDS = 8
_TRAINING_STEPS = 160
_TEXTS_PER_CLASS = 16
_LEARNING_RATE = 0.04
_EMBEDDING_LEARNING_RATE = 0.05
# Some texts are labelled toxic for no reason that they show. Allowing for them keeps innocent words from blame.
_UNEXPLAINED = 0.05
_SEED = 42


@dataclass(frozen=True)
class _Spelled:
    """Texts as words, with the table rows of each different word and, within ``gram_bounds``, of its n-grams."""

    ids: np.ndarray
    bounds: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Spelled":
        """Words are runs of letters and digits in lower case. Their n-grams include marks for both ends."""
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        data, bounds = string_bytes(lowered)
        words = Words.of(
            byte_strings(data.tobytes().translate(_PUNCTUATION_TO_SPACES), bounds).view(
                pa.large_string()
            )
        )
        data, bounds = string_bytes(words.vocabulary, b"<", b">")
        windows = byte_windows(data)
        sizes = np.diff(bounds)
        gram_bounds = sizes_to_offsets(
            sum(np.maximum(sizes - size + 1, 0) for size in _NGRAM_BYTES)
        )
        gram_rows = np.empty(gram_bounds[-1], np.int32)
        free = gram_bounds[:-1].copy()
        for size in _NGRAM_BYTES:
            counts = np.maximum(sizes - size + 1, 0)
            grams = windows[concat_ranges(bounds[1:] - counts, counts)] & np.uint64(
                256**size - 1
            )
            gram_rows[concat_ranges(free, counts)] = hash_to_buckets(grams, _TABLE_BITS)
            free += counts
        word_rows = hash_to_buckets(hash_strings(words.vocabulary), _TABLE_BITS)
        return cls(words.ids, words.bounds, word_rows, gram_rows, gram_bounds)

    def take(self, texts: np.ndarray) -> "_Spelled":
        """Some of the texts, with only their own words."""
        return self.excerpts(self.bounds[texts], self.bounds[texts + 1])

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> "_Spelled":
        """Stretches of words as texts of their own."""
        sizes = stops - starts
        encoded = pa.array(self.ids[concat_ranges(starts, sizes)]).dictionary_encode()
        words = encoded.dictionary.to_numpy()
        counts = self.gram_bounds[words + 1] - self.gram_bounds[words]
        grams = self.gram_rows[concat_ranges(self.gram_bounds[words], counts)]
        return _Spelled(
            encoded.indices.to_numpy(),
            sizes_to_offsets(sizes),
            self.word_rows[words],
            grams,
            sizes_to_offsets(counts),
        )

    def usage(self) -> np.ndarray:
        """For the rows of both tables, how many texts use them. An n-gram counts once for each word that has it."""
        texts = np.bincount(
            distinct(parent_indices(self.bounds) << 32 | self.ids) & 0xFFFFFFFF
        )
        by_gram = np.repeat(texts, np.diff(self.gram_bounds))
        counted = ((self.word_rows, texts), (self.gram_rows, by_gram))
        return np.array(
            [np.bincount(rows, counts, 1 << _TABLE_BITS) for rows, counts in counted],
            np.float32,
        )

    def window_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start, and their bounds by text. A text's last window ends with its last word."""
        sizes = np.diff(self.bounds)
        last = np.maximum(sizes - WINDOW_WORDS, 0)
        counts = (-(-last // STRIDE_WORDS) + 1) * (sizes > 0)
        text = parent_indices(sizes_to_offsets(counts))
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * STRIDE_WORDS, last[text]
        )
        return self.bounds[text] + offsets, sizes_to_offsets(counts)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        """The network's input for the windows with these starts."""
        places = starts + np.arange(WINDOW_WORDS)[:, None]
        inside = (
            places < self.bounds[np.searchsorted(self.bounds, starts, side="right")]
        )
        return np.where(inside, self.ids.take(places, mode="clip"), np.intp(-1))[
            inside.any(axis=1)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A network, with ``vectors[kind, row]`` and ``evidence[kind, row]`` for the kinds word and n-gram."""

    network: RecurrentNetwork
    vectors: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray) -> "ToxicityModel":
        """Train on texts with Boolean labels, half of each batch from either class.

        A batch comes from one fold and sees only the evidence of the other folds, so that the network learns
        what the evidence is worth on new text. A text that is drawn several times is read once and weighs more,
        so no batch outgrows the sample. Without both classes, every score is close to 0.
        """
        random = np.random.default_rng(_SEED)
        spelled = _Spelled.of(texts)
        network = RecurrentNetwork.random(2 * (_VECTOR_SIZE + 1), _HIDDEN_SIZE, random)
        vectors = np.zeros((2, 1 << _TABLE_BITS, _VECTOR_SIZE), np.float32)
        model = cls(network, vectors, np.zeros(vectors.shape[:2], np.float16))
        classes = [
            np.flatnonzero((toxic == label) & (np.diff(spelled.bounds) > 0))
            for label in (False, True)
        ]
        if not (folds := min(_FOLDS, *map(len, classes))):
            network.parameters["offset"] -= 20
            return model

        def usage(fold: int) -> np.ndarray:
            return np.array(
                [spelled.take(members[fold::folds]).usage() for members in classes]
            )

        total = sum(map(usage, range(folds)))
        blinded = [
            replace(model, evidence=_conservative_log_ratio(*(total - usage(fold))))
            for fold in range(folds)
        ]
        optimizer = Adam(network.parameters)
        targets = toxic.astype(np.float32)
        for step in range(_TRAINING_STEPS):
            fold, pace = step % folds, min(1, 2 * (1 - step / _TRAINING_STEPS))
            drawn = np.concatenate(
                [
                    random.choice(members[fold::folds], _TEXTS_PER_CLASS)
                    for members in classes
                ]
            )
            chosen, repeats = np.unique(drawn, return_counts=True)
            shares = repeats.astype(np.float32) / len(drawn)
            blinded[fold]._learn(
                spelled.take(chosen), targets[chosen], shares, optimizer, pace
            )
        return replace(model, evidence=_conservative_log_ratio(*total))

    def score(self, texts: pa.Array) -> pa.Array:
        """``score, windows, worst_word`` for each text."""
        spelled = _Spelled.of(texts)
        starts, logits, counts = self._worst_windows(spelled)
        scores = np.zeros(len(texts))
        first_words = np.zeros(len(texts), np.int64)
        scores[counts > 0], first_words[counts > 0] = (
            sigmoid(logits.astype(float)),
            starts,
        )
        worst_words = pa.array(first_words - spelled.bounds[:-1], mask=counts == 0)
        return struct_array(score=scores, windows=counts, worst_word=worst_words)

    def _inputs(self, spelled: _Spelled) -> np.ndarray:
        """A row per different word: its vector, the mean vector of its n-grams, its evidence and their mean one.

        Many harmless words share one short n-gram with an insult, so no single n-gram may speak for a word.
        """
        words = spelled.word_rows
        grams = spelled.gram_rows
        firsts = spelled.gram_bounds[:-1]
        gram_vectors = np.add.reduceat(self.vectors[1].take(grams, axis=0), firsts)
        gram_vectors /= np.diff(spelled.gram_bounds)[:, None]
        gram_evidence = np.add.reduceat(
            self.evidence[1].take(grams).astype(np.float32), firsts
        )
        gram_evidence /= np.diff(spelled.gram_bounds)
        word_vectors = self.vectors[0].take(words, axis=0)
        return np.column_stack(
            [word_vectors, gram_vectors, self.evidence[0][words], gram_evidence]
        )

    def _worst_windows(
        self, spelled: _Spelled
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start and logit of the worst window of each text that has words, and every text's number of windows."""
        starts, bounds = spelled.window_starts()
        projected = self.network.project(self._inputs(spelled))
        logits = np.empty(len(starts), np.float32)
        for first in range(0, len(starts), _WINDOW_BATCH_SIZE):
            part = slice(first, first + _WINDOW_BATCH_SIZE)
            logits[part] = self.network.forward(
                projected, spelled.windows(starts[part])
            ).logits
        worst = np.lexsort((-logits, parent_indices(bounds)))[
            bounds[:-1][np.diff(bounds) > 0]
        ]
        return starts[worst], logits[worst], np.diff(bounds)

    def _learn(
        self,
        texts: _Spelled,
        targets: np.ndarray,
        shares: np.ndarray,
        optimizer: Adam,
        pace: float,
    ) -> None:
        """One step against the log loss of each text's worst window, weighted by ``shares``."""
        starts = self._worst_windows(texts)[0]
        batch = texts.excerpts(
            starts, np.minimum(starts + WINDOW_WORDS, texts.bounds[1:])
        )
        inputs = self._inputs(batch)
        windows = batch.windows(batch.bounds[:-1])
        recorded = self.network.forward(
            self.network.project(inputs), windows, record=True
        )
        chance = sigmoid(recorded.logits)
        errors = (
            chance - targets * chance / (chance + _UNEXPLAINED * (1 - chance))
        ) * shares
        gradients, by_input = self.network.gradients(inputs, windows, recorded, errors)
        optimizer.step(gradients, pace * _LEARNING_RATE)
        by_word, by_grams = np.split(
            pace * _EMBEDDING_LEARNING_RATE * by_input[:, : 2 * _VECTOR_SIZE], 2, axis=1
        )
        counts = np.diff(batch.gram_bounds)
        np.subtract.at(self.vectors[0], batch.word_rows, by_word)
        by_grams /= counts[:, None]
        np.subtract.at(
            self.vectors[1], batch.gram_rows, np.repeat(by_grams, counts, axis=0)
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample: SampleSize = DEFAULT_SAMPLE_SIZE
) -> ToxicityModel:
    """Train on a ``sample`` of the documents that have a row ``doc_id, toxic`` (1 or 0) in ``labels``.

    Null labels and ids are ignored. Copies of a text count once, as toxic if at least half of their labels are.
    """
    known = labels.select(
        "doc_id", F.col("toxic").cast("double").alias("target")
    ).dropna()
    labelled = documents.select("doc_id", *sample_key_columns()).join(known, "doc_id")
    texts, targets = sample_texts(documents, labelled, sample)
    return ToxicityModel.fit(texts, targets >= 0.5)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """``doc_id, score, windows, worst_word, toxic``, one row per input row, repeated rows and null ids included.

    The score, from 0 to 1, depends on the text alone, and one that ties with ``threshold`` is ``toxic``. It comes
    from the window that starts at the word numbered ``worst_word``, the first on a tie. A text without words,
    such as a null one, scores 0 and has no window. Nothing is shuffled.
    """
    shared = broadcast_model(documents.sparkSession, model)
    scores = map_texts(
        lambda texts: shared.value.score(texts),
        "score double, windows bigint, worst_word bigint",
    )
    return documents.select("doc_id", expand_struct(scores)).withColumn(
        "toxic", F.col("score") >= threshold
    )


def _conservative_log_ratio(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The log of how many times more often toxic texts use a row, after allowing for two standard deviations."""
    evidence = np.zeros(toxic.shape, np.float16)
    for found, in_clean, in_toxic in zip(evidence, clean, toxic, strict=True):
        rows = np.flatnonzero(in_toxic > 1)
        expected = (in_clean[rows] + 1) * (in_toxic.sum() / max(in_clean.sum(), 1))
        surplus = np.maximum(in_toxic[rows] - 1 - expected - 2 * np.sqrt(expected), 0)
        found[rows] = np.log1p(surplus / (expected + 1))
    return evidence
