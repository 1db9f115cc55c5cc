"""Corpus-wide context counts, stored as a table that is sharded by context and joined back to the texts.

Texts or excerpts are partitioned into *blocks*. Each block sends its distinct cells and their training counts to the
*shard* that owns each cell's context. The shard sums the counts and returns each cell's log-odds. The number of blocks
and shards scales with the corpus, so no task holds the whole model, and even the most frequent cell is
shuffled only once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from featurerec.llm.arrays import sizes_to_offsets, factorize_keys
from featurerec.llm.contexts import bit_log_odds

BLOCK_BYTES = 16 << 20

_REQUEST_SCHEMA = "shard int, asker int, steps binary, counts binary"
_ROW_BYTES = 64
_CLASSES_PER_DOUBLING = 4
_CELL_BATCH_SIZE = 1 << 15
_PRECOMPUTED_COUNTS = 64

# Cell keys in ascending order, and their counts.
CellCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` ID column in the range ``[0, ways)``."""

    rows: DataFrame
    ways: int
    one_row_each: bool = False

    @classmethod
    def of(cls, df: DataFrame, column: str, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Assign rows to blocks that each hold about ``block_bytes`` of the non-null ``column``.

        The mixer processes a block's texts in lockstep until the longest one ends, so rows are bucketed by length.
        The buckets cover consecutive ranges, and a row's hash determines its position within its bucket. Block
        assignment is therefore deterministic across reads, and a large bucket is spread over many blocks.
        """
        size = F.octet_length(column).cast("bigint") + _ROW_BYTES
        size_bucket = F.floor(F.log2(size) * _CLASSES_PER_DOUBLING).cast("int")
        bytes_by_bucket = dict(df.groupBy(size_bucket).agg(F.sum(size)).collect())
        totals = [
            bytes_by_bucket.get(bucket, 0)
            for bucket in range(max(bytes_by_bucket, default=0) + 1)
        ]
        num_blocks = max(
            sum(totals) // block_bytes + 1,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        edges = sizes_to_offsets(totals) / max(sum(totals), 1) * num_blocks
        start, width = (
            F.lit(values)[size_bucket] for values in (edges, np.diff(edges))
        )
        position = start + width * F.shiftrightunsigned(F.xxhash64(*df.columns), 32) / (
            1 << 32
        )
        # The longest rows are the slowest to process, so schedule their blocks first.
        return cls(
            df.withColumn(
                "block", F.greatest(num_blocks - 1 - position.cast("int"), F.lit(0))
            ),
            num_blocks,
        )

    def groups(self) -> GroupedData:
        """Group the rows by block, with one partition per block."""
        return self.rows.repartitionById(self.ways, "block").groupBy("block")

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block. Single-row blocks are processed without a shuffle."""

        def apply_per_row(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

        return (
            self.rows.mapInArrow(apply_per_row, schema)
            if self.one_row_each
            else self.groups().applyInArrow(func, schema)
        )


def map_with_log_odds(
    blocks: Blocks,
    count_cells: Callable[[pa.Table], CellCounts],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    left_out: int = 0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to each block and the log-odds of the cells that ``count_cells`` returns for it.

    The log-odds use counts summed over all blocks, excluding ``left_out`` occurrences of the cell being scored.
    Pass the ``columns`` that ``func`` needs to avoid shuffling the rest for that step.
    """
    num_shards = blocks.ways

    def build_requests(block: pa.Table) -> pa.Table:
        keys, counts = count_cells(block)
        shard_ids = (keys >> 32) * np.uint64(num_shards) >> 32
        starts = np.flatnonzero(np.append(True, shard_ids[1:] != shard_ids[:-1]))
        shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        return pa.table(
            {
                "shard": shard_ids[starts].astype(np.int32),
                "asker": pa.repeat(block["block"][0], len(shard_slices)),
                "steps": [
                    _compress_ints(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in shard_slices
                ],
                "counts": [_compress_ints(counts[part]) for part in shard_slices],
            }
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        # Keys are range-partitioned across shards, so sorting the responses by shard restores the block's key order.
        return func(
            block,
            np.concatenate(
                [
                    _decompress_ints(part, np.uint32)
                    for part in responses.sort_by("shard")["votes"]
                ]
            ),
        )

    shards = (
        blocks.map(build_requests, _REQUEST_SCHEMA)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )
    responses_df = shards.applyInArrow(
        lambda shard: _resolve_shard_requests(shard, left_out),
        "shard int, asker int, votes binary",
    )
    projected = (
        blocks
        if columns is None
        else replace(blocks, rows=blocks.rows.select("block", *columns))
    )
    return (
        projected.groups()
        .cogroup(responses_df.repartitionById(num_shards, "asker").groupBy("asker"))
        .applyInArrow(process_block, schema)
    )


def _cell_log_odds(keys: np.ndarray, counts: np.ndarray, left_out: int) -> np.ndarray:
    """Compute :func:`bit_log_odds` for cells sorted by key.

    Most cells are the only one in their context and have a small count, so they use a precomputed lookup table.
    """
    precomputed = (
        bit_log_odds(
            np.arange(_PRECOMPUTED_COUNTS)[:, None, None] * np.eye(16), left_out
        )
        .diagonal(0, 1, 2)
        .ravel()
    )
    splits = np.searchsorted(
        keys, keys[_CELL_BATCH_SIZE::_CELL_BATCH_SIZE] & ~np.uint64(15)
    )
    results = []
    for batch_keys, batch_counts in zip(
        np.split(keys, splits), np.split(counts, splits), strict=True
    ):
        nibbles = (batch_keys & 15).view(np.int64)
        is_boundary = np.concatenate(
            [[True], (batch_keys[1:] ^ batch_keys[:-1]) > 15, [True]]
        )
        log_odds = precomputed.take(batch_counts << 4 | nibbles, mode="clip")
        misses = np.flatnonzero(
            ~(is_boundary[:-1] & is_boundary[1:])
            | (batch_counts >= _PRECOMPUTED_COUNTS)
        )
        cells = (np.cumsum(is_boundary[misses]) - 1) << 4 | nibbles[misses]
        dense_counts = np.zeros((cells.max(initial=0) | 15) + 1, np.float32)
        dense_counts[cells] = batch_counts[misses]
        log_odds[misses] = bit_log_odds(dense_counts, left_out)[cells]
        results.append(log_odds)
    return np.concatenate(results)


def _resolve_shard_requests(requests: pa.Table, left_out: int) -> pa.Table:
    """Sum a shard's counts and return the log-odds of the cells each block requested, in request order."""
    requested = [
        np.cumsum(_decompress_ints(deltas, np.uint64)) for deltas in requests["steps"]
    ]
    offsets = sizes_to_offsets(list(map(len, requested)))
    requested = np.concatenate(requested)
    keys, inverse = factorize_keys(requested)
    requested, counts = np.split(inverse, offsets[1:-1]), np.zeros(len(keys), np.int64)
    for indices, compressed in zip(requested, requests["counts"], strict=True):
        np.add.at(counts, indices, _decompress_ints(compressed, np.int64))
    log_odds = _cell_log_odds(keys, counts, left_out)
    compressed = [_compress_ints(log_odds[indices]) for indices in requested]
    return pa.table(
        {"shard": requests["shard"], "asker": requests["asker"], "votes": compressed}
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd, dropping unused high-order planes."""
    num_planes = (int(values.max()).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(len(values), -1).T[:num_planes].flatten()
    return (
        bytes([num_planes])
        + len(values).to_bytes(7)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def _decompress_ints(compressed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    data = compressed.as_py()
    num_planes = data[0]
    values = np.zeros(int.from_bytes(data[1:8]), dtype)
    planes = np.frombuffer(
        pa.decompress(data[8:], num_planes * len(values), "zstd", asbytes=True),
        np.uint8,
    )
    for byte_index, plane in enumerate(planes.reshape(num_planes, len(values))):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values
