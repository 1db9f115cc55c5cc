"""Score documents with a byte-level context-mixing language model and a unigram baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import Words
from featurerec.llm.columns import text_or_empty
from featurerec.llm.context_mixing import (
    PATTERNS,
    ContextMixer,
    count_excerpt_patterns,
    nibble_rows,
)
from featurerec.llm.context_table import (
    BLOCK_BYTES,
    Blocks,
    CellCounts,
    map_with_log_odds,
)
from featurerec.llm.contexts import Contexts, text_stream
from featurerec.llm.excerpts import Cells, excerpt_stream
from featurerec.llm.fitting import filter_most_frequent
from featurerec.llm.inventory import (
    TEXT_COLUMNS,
    cell_counts,
    excerpt_counts,
    decode_inventory_texts,
    build_inventory,
    token_counts,
)
from featurerec.llm.tasks import release_memory, broadcast_model, slice_texts
from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.plans.settings import session_defaults
from featurerec.plans.skew import lookup

SMOOTHING = 0.1

_SCORES_SCHEMA = "n_bytes bigint, bits double, n_tokens bigint, n_known bigint, log_counts double, other_tokens array<string>"
_CELLS_SCHEMA = "chunk int, source bigint, cells binary, counts binary"
_CHUNK_CELLS = 1 << 16
_SPARSE_COUNTS_SCHEMA = "place bigint, count bigint"
# Each step shuffles heavily and materializes its result, so delete shuffle files without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMMON_TOKEN_BYTES = 48


def language_model_scores(
    documents: DataFrame,
    held_out: Column | None = None,
    *,
    warm_up_bytes: int = BLOCK_BYTES,
    common_tokens: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score all rows. Return one row per input row:

    * ``doc_id, held_out``.
    * ``score``, the mixing model's log10 probability of the text, and ``bits_per_byte`` over its ``n_bytes``.
    * ``base_score``, its log10 probability under additively smoothed token counts, with ``n_tokens``,
      ``n_known`` (tokens seen in training) and ``train_tokens``.

    Both models split on ASCII whitespace, lowercase A to Z and append an end-of-text marker, so a null or
    empty text has one token. Training rows are not deduplicated, and identical texts get identical scores.
    With no training rows, every token is unknown and each input bit costs one bit to encode.

    All parameters are fitted on the full training set. The mixer's weights and map adapt online within each
    text, starting from a warm-up fit that reads about ``warm_up_bytes`` per task, or from neutral values if that
    is 0. Every context has its own counts regardless of cardinality, and these are joined to about ``block_bytes``
    of text at a time. The ``common_tokens`` most frequent tokens are broadcast and the rest are joined. These
    three settings do not affect the scores as long as they are positive.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = documents.select(
        "doc_id", is_held_out.alias("held_out"), text_or_empty().alias("text")
    )
    with session_defaults(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        inventory = build_inventory(texts, block_bytes)
        counts = materialize(token_counts(inventory))

    token_bytes = F.col("count") * (F.octet_length("token") + 1)
    vocab_size, total_tokens, text_bytes = (
        total or 0
        for total in counts.agg(
            F.count("*"), F.sum("count"), F.sum(token_bytes)
        ).first()
    )
    short_tokens = counts.where(F.octet_length("token") <= _COMMON_TOKEN_BYTES)
    top_tokens = filter_most_frequent(short_tokens, "count", common_tokens).toArrow()
    mixer = fit_mixer(
        texts.where(~F.col("held_out")),
        text_bytes,
        warm_up_bytes,
        excerpt_counts(inventory, counts),
    )
    scorer = broadcast_model(
        texts.sparkSession,
        _Scorer(
            mixer, top_tokens["token"].combine_chunks(), top_tokens["count"].to_numpy()
        ),
    )

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, {_SCORES_SCHEMA}"
    count_fn = partial(cell_counts, mixer.contexts)
    score_fn = lambda *args: scorer.value.score_block(*args)
    with session_defaults(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        scored = map_with_log_odds(
            inventory, count_fn, score_fn, schema, columns=TEXT_COLUMNS
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    other_token_stats = (
        lookup(
            scored.select("row", F.explode("other_tokens").alias("token")),
            counts,
            "token",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("more_log_counts"),
        )
    )
    unseen_log_prob = math.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1))
    )
    return scored.join(other_token_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("n_tokens") * unseen_log_prob
            + F.col("log_counts")
            + F.zeroifnull("more_log_counts")
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


@scratch_scope()
def fit_mixer(
    documents: DataFrame,
    text_bytes: int,
    warm_up_bytes: int,
    excerpts: DataFrame | None = None,
) -> ContextMixer:
    """Fit the mixer's initial state on all ``text_bytes`` of the documents. It has no slots or log-odds yet.

    Each nibble is predicted from leave-one-out counts. Identical excerpts get identical predictions, so each is
    predicted once and weighted by its frequency. Tasks of about ``warm_up_bytes`` count the prediction patterns.
    The totals have a fixed size and do not depend on partitioning. Pass the documents'
    :func:`excerpt_counts` as ``excerpts`` to avoid recomputing them.
    """
    if excerpts is None:
        texts = documents.select(
            "doc_id", F.lit(False).alias("held_out"), text_or_empty().alias("text")
        )
        inventory = build_inventory(texts, warm_up_bytes or BLOCK_BYTES)
        excerpts = excerpt_counts(inventory, token_counts(inventory))
    excerpts = materialize(excerpts)
    contexts = Contexts.for_bytes(
        _sum_sparse_counts(
            excerpts.mapInArrow(_byte_counts, _SPARSE_COUNTS_SCHEMA), 256
        )
    )
    pattern_counts = np.zeros(PATTERNS, np.int64)
    if text_bytes and warm_up_bytes:
        count_cells = partial(_count_excerpt_cells, contexts)
        count_patterns = partial(_count_block_patterns, contexts)
        with session_defaults(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            partial_counts = map_with_log_odds(
                Blocks.of(excerpts, "excerpt", warm_up_bytes),
                count_cells,
                count_patterns,
                _SPARSE_COUNTS_SCHEMA,
                left_out=1,
            )
            pattern_counts = _sum_sparse_counts(partial_counts, PATTERNS)
    return ContextMixer.of_patterns(
        contexts, contexts.new_counts(np.uint32), pattern_counts
    )


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for batch in batches:
        row_offset = 0
        for excerpts in slice_texts(batch["excerpt"]):
            stream, targets, sizes = excerpt_stream(excerpts)
            np.add.at(
                counts,
                stream[targets],
                np.repeat(
                    batch["count"].slice(row_offset, len(sizes)).to_numpy(), sizes
                ),
            )
            row_offset += len(sizes)
    yield _to_sparse_counts(counts)


def _count_excerpt_cells(contexts: Contexts, block: pa.Table) -> CellCounts:
    cells = Cells.of(contexts, block["excerpt"].combine_chunks())
    return cells.keys, cells.counts(block["count"].to_numpy())


def _count_block_patterns(
    contexts: Contexts, block: pa.Table, votes: np.ndarray
) -> pa.Table:
    cells = Cells.of(contexts, block["excerpt"].combine_chunks())
    return pa.table(
        _to_sparse_counts(
            count_excerpt_patterns(cells, votes, block["count"].to_numpy())
        )
    )


def _to_sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _sum_sparse_counts(partial_counts: DataFrame, size: int) -> np.ndarray:
    totals = (
        partial_counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals["place"].to_numpy()] = totals["count"].to_numpy()
    return counts


def context_counts(
    documents: DataFrame, contexts: Contexts, mergers: int = 1
) -> np.ndarray:
    """Return ``counts[cell]`` over all texts, for the contexts that have slots.

    Each task counts its own partition. The partial counts are tree-aggregated on the executors by chunk: first
    by ``mergers`` tasks per chunk, then by one. The result is the same size as a single task's table.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = contexts.new_counts(np.uint32)
        partition_id = None
        for batch in batches:
            partition_id = batch["source"][0].as_py()
            for texts in slice_texts(batch["text"]):
                contexts.count(text_stream(texts), counts)
        if partition_id is not None:
            for chunk, totals in enumerate(
                np.split(counts.ravel(), range(_CHUNK_CELLS, counts.size, _CHUNK_CELLS))
            ):
                yield _sparse_chunk(chunk, partition_id, totals)

    texts = documents.select(
        text_or_empty().alias("text"), F.spark_partition_id().alias("source")
    )
    chunks = texts.mapInArrow(count_partition, _CELLS_SCHEMA)
    for num_reducers in sorted({mergers, 1}, reverse=True):
        repartitioned = chunks.withColumn(
            "source", F.col("source") % num_reducers
        ).repartition("chunk", "source")
        chunks = repartitioned.mapInArrow(_merge_chunks, _CELLS_SCHEMA)
    counts = contexts.new_counts(np.float32)
    for chunk, _, cells, totals in chunks.collect():
        counts.ravel()[chunk * _CHUNK_CELLS :][np.frombuffer(cells, np.uint16)] = (
            np.frombuffer(totals, np.float32)
        )
    return counts


def _sparse_chunk(chunk: int, source: int, totals: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(totals > 0)
    cells = nonzero.astype(np.uint16).tobytes()
    counts = totals[nonzero].astype(np.float32).tobytes()
    return pa.record_batch(
        {
            "chunk": np.int32([chunk]),
            "source": [source],
            "cells": [cells],
            "counts": [counts],
        }
    )


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for chunk, source, cells, counts in zip(*batch.columns, strict=True):
            totals = sums.setdefault(
                (chunk.as_py(), source.as_py()), np.zeros(_CHUNK_CELLS)
            )
            totals[np.frombuffer(cells.as_buffer(), np.uint16)] += np.frombuffer(
                counts.as_buffer(), np.float32
            )
    for (chunk, source), totals in sums.items():
        yield _sparse_chunk(chunk, source, totals)


@dataclass(frozen=True)
class _Scorer:
    mixer: ContextMixer
    common_tokens: pa.Array
    common_counts: np.ndarray

    def score_block(self, block: pa.Table, votes: np.ndarray) -> pa.Table:
        """Return ``doc_id, held_out``, the mixer's bit cost and the baseline sums, given per-cell log-odds (``votes``)."""
        documents, texts = decode_inventory_texts(block)
        sizes = texts.sizes()
        baseline = self._baseline(texts.words())
        release_memory()
        cells = Cells.of(self.mixer.contexts, texts.excerpts())
        rows = nibble_rows(cells, votes)
        offsets = cells.bounds
        del cells
        release_memory()
        bits = self.mixer.text_bits(rows, *texts.nibbles(self.mixer.contexts, offsets))
        del texts, rows
        release_memory()
        doc_columns = {name: documents[name] for name in documents.column_names}
        return pa.table({**doc_columns, "n_bytes": sizes, "bits": bits, **baseline})

    def _baseline(self, tokens: Words) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's unigram sums over the common tokens, along with its remaining tokens."""
        vocab_indices = (
            pc.index_in(self.common_tokens, tokens.vocabulary).fill_null(-1).to_numpy()
        )
        counts = np.zeros(len(tokens.vocabulary))
        counts[vocab_indices[vocab_indices >= 0]] = self.common_counts[
            vocab_indices >= 0
        ]
        other_positions = np.flatnonzero((counts == 0)[tokens.ids])
        other_offsets = np.searchsorted(other_positions, tokens.bounds).astype(np.int32)
        return {
            "n_tokens": tokens.sizes,
            "n_known": tokens.sizes - np.diff(other_offsets),
            "log_counts": tokens.total(np.log10(1 + counts / SMOOTHING)),
            "other_tokens": pa.ListArray.from_arrays(
                other_offsets, tokens.vocabulary.take(tokens.ids[other_positions])
            ),
        }
