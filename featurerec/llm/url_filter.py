"""Allow or block URLs by rule, falling back to character-level models trained on the rule-labeled URLs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import (
    sizes_to_offsets,
    byte_windows,
    segment_sums,
    concat_ranges,
    string_bytes,
)
from featurerec.llm.columns import lower_ascii, text_or_empty
from featurerec.llm.fitting import filter_most_frequent, sigmoid
from featurerec.llm.tasks import map_texts, broadcast_model, slice_texts
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup

ALLOW, BLOCK = "allow", "block"

# Sentinel bytes that never occur in UTF-8. The first pads the initial context, and the second marks the end.
_START, _STOP = b"\xfe", b"\xff"
_CALIBRATION_FOLDS = 5
_RATIO_LIMIT = 20.0
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/news/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict``. The last two are null if no rule matches.

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends at ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. The longest matching rule applies, with ties broken by rule order.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", lower_ascii(host).alias("host"), path.alias("path")
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 5,
    threshold: float = 0.5,
    model_size: int = 1 << 20,
) -> DataFrame:
    """Extend :func:`apply_rules` with a ``verdict`` for every row, a ``log_ratio`` and a ``block_probability``.

    One Markov model is trained on all allowed URLs and one on all blocked URLs, over the bytes of host and path.
    ``log_ratio`` is the blocked model's log likelihood per byte minus the allowed model's. It is calibrated on
    a held-out fifth of the rule-labeled URLs, scored by models trained on the rest. A URL that matches no rule
    is blocked if its probability exceeds ``threshold``.

    Contexts have up to ``order`` bytes, at most 6. Each model's most frequent contexts, up to ``model_size`` n-gram
    counts, are broadcast and the rest are joined, so that setting does not affect results. Duplicate rows count
    toward training and are preserved in the output. If no rule matches any URL, every probability is 0.5.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    rule_results = apply_rules(pages, rules).withColumn(
        "address", F.concat("host", "path")
    )
    examples = rule_results.where(F.col("verdict").isNotNull()).select(
        "address",
        (F.col("verdict") == BLOCK).alias("blocked"),
        (F.pmod(F.xxhash64("address"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
            "calibrates"
        ),
    )
    contexts = materialize(_context_counts(examples, order))
    frequent_contexts = [
        filter_most_frequent(
            contexts.where(F.col("blocked") == blocked),
            "total",
            model_size,
            F.size("followers"),
        )
        for blocked in (False, True)
    ]
    ngram_tables = [
        df.select(F.inline("followers")).toArrow().sort_by("gram")
        for df in frequent_contexts
    ]
    rare_contexts = None
    if sum(map(len, ngram_tables)) < contexts.select(F.explode("followers")).count():
        rare_contexts = contexts.join(
            DataFrame.union(*frequent_contexts), ["blocked", "context"], "left_anti"
        )

    def with_log_ratio(urls: DataFrame, count_col: str) -> DataFrame:
        models = [
            MarkovModel.of(order, table["gram"].to_numpy(), table[count_col].to_numpy())
            for table in ngram_tables
        ]
        broadcast_models = broadcast_model(pages.sparkSession, models)
        if rare_contexts is not None:
            return _with_joined_log_ratio(
                urls, broadcast_models, rare_contexts, count_col
            )

        def compute_log_ratio(addresses: pa.Array) -> pa.Array:
            allowed, blocked = (
                model.mean_log_likelihood(addresses) for model in broadcast_models.value
            )
            return pa.array(blocked - allowed)

        return urls.withColumn(
            "log_ratio", map_texts(compute_log_ratio, "double", "address", _SLICE_BYTES)
        )

    holdout = with_log_ratio(examples.where("calibrates"), "fitting")
    slope, intercept = _calibrate(
        holdout.select(F.col("log_ratio").alias("ratio"), "blocked")
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        with_log_ratio(rule_results, "count")
        .withColumn(
            "block_probability",
            1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept))),
        )
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
        .drop("address")
    )


@dataclass(frozen=True)
class MarkovModel:
    """A variable-order, byte-level Markov model with Witten-Bell smoothing.

    Each n-gram is packed into an integer that holds the context length, the context bytes and the next byte.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, counts: np.ndarray) -> "MarkovModel":
        """Build a model from n-grams in ascending order and their counts."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        contexts, context_idx, num_successors = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        normalizer = np.bincount(context_idx, counts) + num_successors
        return cls(
            order,
            ngrams,
            counts / normalizer[context_idx],
            contexts,
            num_successors / normalizer,
        )

    @classmethod
    def of_entries(cls, order: int, entries: pa.StructArray) -> "MarkovModel":
        """Build a partial model from ``gram, share, escape`` entries, which may be unsorted or duplicated."""
        ngrams, probs, escape_probs = (
            entries.field(name).to_numpy() for name in ("gram", "share", "escape")
        )
        (vocab, ngram_idx), (contexts, context_idx) = (
            np.unique(keys, return_index=True) for keys in (ngrams, ngrams >> 8)
        )
        return cls(order, vocab, probs[ngram_idx], contexts, escape_probs[context_idx])

    def lacks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose context is missing from the model."""
        return _look_up(self.contexts, self.escapes, ngrams >> 8, 0.0) == 0

    def mean_log_likelihood(
        self, texts: pa.Array, *other_shards: "MarkovModel"
    ) -> np.ndarray:
        """Return each text's natural log probability divided by its length in bytes, including the end marker.

        ``other_shards`` are additional shards of the same model, with disjoint contexts.
        """
        ngrams_by_order, offsets = extract_ngrams(texts, self.order)
        probs = np.full(offsets[-1], 1 / 256)
        for ngrams in ngrams_by_order:
            for shard in (self, *other_shards):
                escape_probs = _look_up(shard.contexts, shard.escapes, ngrams >> 8, 1.0)
                probs = (
                    _look_up(shard.grams, shard.shares, ngrams, 0.0)
                    + escape_probs * probs
                )
        return segment_sums(np.log(probs), offsets) / np.diff(offsets)


def extract_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram at every byte and end marker, per context length up to ``order``, and the text offsets."""
    data, padded_offsets = string_bytes(texts, _START * order, _STOP)
    windows = byte_windows(data)[
        concat_ranges(padded_offsets[:-1] + order, np.diff(padded_offsets) - order)
    ].view(np.int64)
    ngrams_by_order = [
        windows & (256 ** (length + 1) - 1) | length << 56
        for length in range(order + 1)
    ]
    return ngrams_by_order, padded_offsets - order * np.arange(len(padded_offsets))


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _with_joined_log_ratio(
    urls: DataFrame, models: Broadcast, rare_contexts: DataFrame, count_col: str
) -> DataFrame:
    """Add ``log_ratio`` using the two broadcast ``models``, supplemented by joining each URL to ``rare_contexts``."""

    def find_missing_ngrams(addresses: pa.Array) -> pa.Array:
        allowed, blocked = models.value
        ngrams_by_order, text_offsets = extract_ngrams(addresses, allowed.order)
        is_missing = np.column_stack(
            [
                allowed.lacks(ngrams) | blocked.lacks(ngrams)
                for ngrams in ngrams_by_order
            ]
        )
        offsets = sizes_to_offsets(is_missing.sum(axis=1))[text_offsets].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(ngrams_by_order)[is_missing]
        )

    def compute_log_ratio(addresses: pa.Array, entries: pa.Array) -> pa.Array:
        ratios, offset = [], 0
        for chunk in slice_texts(addresses, _SLICE_BYTES):
            matches, offset = entries[
                offset : offset + len(chunk)
            ].flatten(), offset + len(chunk)
            labels = matches.field("blocked").to_numpy(zero_copy_only=False)
            allowed, blocked = (
                model.mean_log_likelihood(
                    chunk,
                    MarkovModel.of_entries(
                        model.order, matches.filter(labels == label)
                    ),
                )
                for label, model in enumerate(models.value)
            )
            ratios.append(blocked - allowed)
        return pa.array(np.concatenate(ratios))

    def sum_counts(successors: Column) -> Column:
        return F.aggregate(
            successors[count_col],
            F.lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        )

    observed_successors = F.filter(
        "followers", lambda successor: successor[count_col] > 0
    ).alias("followers")
    contexts = rare_contexts.select("blocked", "context", observed_successors).where(
        F.size("followers") > 0
    )
    contexts = contexts.withColumn(
        "mass", sum_counts(F.col("followers")) + F.size("followers")
    )
    ngram_count = sum_counts(
        F.filter("followers", lambda successor: successor["gram"] == F.col("gram"))
    )
    weights = (ngram_count / F.col("mass")).alias("share"), (
        F.size("followers") / F.col("mass")
    ).alias("escape")

    indexed_urls = materialize(urls.withColumn("row", F.monotonically_increasing_id()))
    missing_ngram = F.explode(
        F.array_distinct(
            map_texts(find_missing_ngrams, "array<bigint>", "address", _SLICE_BYTES)
        )
    )
    lookup_keys = indexed_urls.select("row", missing_ngram.alias("gram")).withColumn(
        "context", F.shiftright("gram", 8)
    )
    entries = F.collect_list(F.struct("blocked", "gram", *weights)).alias("entries")
    joined = indexed_urls.join(
        lookup(lookup_keys, contexts, "context").groupBy("row").agg(entries),
        "row",
        "left",
    )
    ratio = F.arrow_udf(compute_log_ratio, "double")("address", "entries")
    return joined.withColumn("log_ratio", ratio).drop("row", "entries")


def _context_counts(examples: DataFrame, order: int) -> DataFrame:
    """Return ``blocked, total, followers`` per context: at most 256 successors, with full and training-split counts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            for kind in np.unique(kinds):
                for addresses in slice_texts(
                    batch["address"].filter(kinds == kind), _SLICE_BYTES
                ):
                    for ngrams in extract_ngrams(addresses, order)[0]:
                        vocab, counts = pa.array(ngrams).value_counts().flatten()
                        yield pa.record_batch(
                            {
                                "kind": np.full(len(vocab), kind),
                                "gram": vocab,
                                "count": counts,
                            }
                        )

    kind = 2 * F.col("blocked").cast("int") + F.col("calibrates").cast("int")
    partials = examples.select(kind.alias("kind"), "address").mapInArrow(
        count_ngrams, "kind int, gram bigint, count bigint"
    )
    ngram_counts = partials.groupBy((F.col("kind") >= 2).alias("blocked"), "gram").agg(
        F.sum("count").alias("count"),
        F.sum(F.col("count") * (1 - F.col("kind") % 2)).alias("fitting"),
    )
    return ngram_counts.groupBy(
        "blocked", F.shiftright("gram", 8).alias("context")
    ).agg(
        F.sum("count").alias("total"),
        F.collect_list(F.struct("gram", "count", "fitting")).alias("followers"),
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the ratios, and return the slope and intercept of the blocking log-odds."""
    ratio_bin = F.round(
        F.least(F.greatest("ratio", F.lit(-_RATIO_LIMIT)), F.lit(_RATIO_LIMIT)), 3
    )
    histogram = sorted(scored.groupBy(ratio_bin, "blocked").count().collect())
    ratios, blocked, counts = np.array(histogram, float).reshape(-1, 3).T
    # Smooth the targets away from 0 and 1 so the coefficients stay finite when the classes are separable.
    targets = np.where(
        blocked, 1 - 1 / (counts @ blocked + 2), 1 / (counts @ (1 - blocked) + 2)
    )
    inputs = np.stack([ratios, np.ones_like(ratios)])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(coefficients @ inputs)
        hessian = (inputs * counts * probs * (1 - probs)) @ inputs.T + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, inputs @ (counts * (probs - targets))
        )
    return float(coefficients[0]), float(coefficients[1])
