"""Model fitting utilities: size-bounded corpus sampling and filtering, and the Adam optimizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.columns import text_or_empty


@dataclass(frozen=True)
class SampleSize:
    """Size limits for a training sample, split evenly between the two classes."""

    rows: int
    text_bytes: int


def sample_key_columns() -> list[Column]:
    """Return the hash and size columns that :func:`sample_texts` uses in place of the full text when sampling."""
    text = text_or_empty()
    return [
        F.xxhash64(text).alias("text_key"),
        _row_key().alias("row_key"),
        F.octet_length(text).alias("text_bytes"),
    ]


def sample_texts(
    documents: DataFrame, candidates: DataFrame, limits: SampleSize
) -> tuple[pa.Array, np.ndarray]:
    """Return a deterministic sample of distinct, untruncated texts and their targets.

    ``candidates`` must have the :func:`sample_key_columns` and a ``target`` between 0 and 1. Texts are
    deduplicated and their targets averaged. Targets below 0.5 form one class, and the rest form the other.
    """
    deduplicated_df = candidates.groupBy("text_key", "text_bytes").agg(
        F.min("row_key").alias("row_key"), F.round(F.avg("target"), 9).alias("target")
    )
    targets = {}
    for class_filter in (F.col("target") < 0.5, F.col("target") >= 0.5):
        remaining_bytes = limits.text_bytes // 2
        for row in (
            deduplicated_df.where(class_filter)
            .orderBy("text_key")
            .limit(limits.rows // 2)
            .collect()
        ):
            if row.text_bytes <= remaining_bytes:
                remaining_bytes -= row.text_bytes
                targets[row.row_key] = row.target
    keys_df = documents.sparkSession.createDataFrame(
        pa.table({"row_key": pa.array(list(targets), pa.int64())})
    )
    texts_df = documents.select(
        _row_key().alias("row_key"), text_or_empty().alias("text")
    )
    sample = (
        texts_df.join(F.broadcast(keys_df), "row_key", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("row_key")
    )
    return sample["text"].combine_chunks(), np.array(
        [targets[key] for key in sample["row_key"].to_pylist()]
    )


def filter_most_frequent(
    df: DataFrame, count_col: str, limit: int, num_entries: Column | None = None
) -> DataFrame:
    """Keep the rows whose ``count_col`` is at least the smallest power of two that leaves at most ``limit`` entries.

    Each row counts as one entry unless ``num_entries`` gives the number of entries per row.
    """
    bit_length = F.length(F.bin(count_col))
    histogram = (
        df.groupBy(bit_length)
        .agg(F.sum(F.lit(1) if num_entries is None else num_entries))
        .collect()
    )
    for num_bits, bucket_size in sorted(histogram, reverse=True):
        limit -= bucket_size
        if limit < 0:
            return df.where(bit_length > num_bits)
    return df


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]) -> None:
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Take one gradient descent step, changing each parameter by at most about ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._parameters[name] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
            )


def _row_key() -> Column:
    return F.xxhash64("doc_id", text_or_empty())
