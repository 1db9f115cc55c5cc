"""Helpers for running vectorized Python code on executors over size-bounded batches of text."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featurerec.llm.columns import text_or_empty

SLICE_BYTES = 4 << 20
_ROW_BYTES = 64


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole, non-null texts, each at most ``size`` bytes excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:stop]
    release_memory()


def release_memory() -> None:
    """Release unused memory held by the Arrow and system allocators.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, batched by :func:`slice_texts`. Nulls become empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in slice_texts(texts, size)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(text_or_empty(column))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not recompute it."""
    return F.inline(F.array(struct))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
