"""Cluster near-duplicates using 64-bit SimHash fingerprints and the pigeonring principle.

Arrange the ``m`` segments of a fingerprint in a ring. If two fingerprints are within Hamming distance ``d``, there
is a chain of consecutive segments whose first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``
(Qin and Xiao, 2018). With ``m = d + 1``, the first segment matches exactly and the second differs in at most
one bit. These two segments determine the shuffle key, and longer chains prune candidates within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.graph.components import component_roots
from featurerec.llm.columns import unique_column_name
from featurerec.llm.tasks import map_texts
from featurerec.plans.scratch import materialize
from featurerec.plans.settings import tile_rows
from featurerec.plans.skew import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SECOND_SEGMENT_PARTS = 4
_SHINGLE_BATCH_SIZE = 1 << 15
_EDGES_SCHEMA = "item_id bigint, other_id bigint"


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a ``bigint``.

    The text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, counting duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_votes = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
        return np.packbits(bit_votes > 0).tobytes()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            map(compute_fingerprint, texts.cast(pa.large_binary()).to_pylist())
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(compute_fingerprints, "bigint")


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    lowest id in the connected component. All null and blank texts share one component. Rows with a null id are
    clustered like any other, and a component with only null ids has a null ``component_id``.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    clustered = _with_roots(fingerprints, max_distance)
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(clustered, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_classes` component: the one with the lowest id, nulls last."""
    key_col = unique_column_name(documents, "key")
    row_number_col = unique_column_name(documents, "turn")
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    fingerprints = materialize(
        documents.select(
            row_key.alias(key_col), simhash(shingle_words).alias("fingerprint")
        )
    )
    canonical_keys = (
        _with_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min(key_col).alias(key_col))
    )
    canonical_rows = documents.withColumn(key_col, row_key).join(
        canonical_keys, key_col, "left_semi"
    )
    numbered = canonical_rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered.where(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``item_id, other_id`` between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would, but each task emits
    only a spanning forest of the pairs it finds. A skewed bucket is split into blocks, and each pair of blocks is
    compared in its own tile, so no task holds the whole bucket.
    """
    ring = Ring.for_distance(max_distance)
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in ring.keys.view(np.int64).tolist())
    )
    bucketed = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("key", "mask")
    ).select(
        "fingerprint",
        "key",
        F.xxhash64("key", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    num_blocks = F.ceil(F.count("*") / tile_rows(fingerprints.sparkSession)).alias(
        "blocks"
    )
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(num_blocks).where(F.col("blocks") > 1)
    )

    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_block = F.col("other")
    tiles = (
        lookup(bucketed, skewed_buckets, "bucket", "left")
        .fillna(1, "blocks")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("tinyint").alias("side"),
            "key",
            "fingerprint",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _spanning_forest(
                ring, *(column.to_numpy() for column in batch.columns)
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(find_edges, _EDGES_SCHEMA)
    )


@dataclass(frozen=True)
class Ring:
    """Bit masks for a pigeonring search.

    Each mask in ``keys`` covers two consecutive segments, excluding a part of the second that may contain its one
    differing bit. ``chains[l - 1, key]`` covers the first ``l`` segments of the chain that starts with that key.
    """

    max_distance: int
    keys: np.ndarray
    chains: np.ndarray

    @classmethod
    def for_distance(cls, max_distance: int) -> "Ring":
        """Build a ring of ``max_distance + 1`` segments. ``max_distance`` must be between 1 and 15."""
        if not 1 <= max_distance <= 15:
            raise ValueError("The distance must be from 1 to 15 bits.")
        segments = np.array_split(
            np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance + 1
        )
        keys, chains = [], []
        for start in range(len(segments)):
            chain = segments[start:] + segments[:start]
            for excluded_bits in np.array_split(chain[1], _SECOND_SEGMENT_PARTS):
                chains.append(np.cumsum([segment.sum() for segment in chain]))
                keys.append(chains[-1][1] - excluded_bits.sum())
        return cls(max_distance, np.array(keys), np.array(chains).T.copy())

    def close(self, diff_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of candidate pairs that pass the chain filter and the full Hamming distance check."""
        num_segments = len(self.chains)
        candidates = np.arange(len(diff_bits))
        for length in range(2, num_segments):
            prefix_distances = np.bitwise_count(
                diff_bits[candidates] & self.chains[length - 1][keys[candidates]]
            )
            candidates = candidates[
                prefix_distances <= length * self.max_distance // num_segments
            ]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of each row's component. Only distinct values are searched."""
    edges = near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    clustered = lookup(
        fingerprints,
        component_roots(edges).toDF("fingerprint", "root"),
        "fingerprint",
        "left",
    )
    return materialize(clustered.withColumn("root", F.coalesce("root", "fingerprint")))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by tile so that no tile crosses a batch boundary."""
    pending = None
    for batch in batches:
        if pending is not None:
            split_index = np.searchsorted(
                pending["tile"].to_numpy(), batch["tile"][0].as_py()
            )
            yield pending[:split_index]
            batch = pa.concat_batches([pending[split_index:], batch])
        pending = batch
    if pending is not None:
        yield pending


def _spanning_forest(
    ring: Ring,
    tiles: np.ndarray,
    sides: np.ndarray,
    keys: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs within each tile.

    Side 0 is compared with itself, and side -1 with the side 1 rows that follow it.
    """
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    left_rows = np.flatnonzero(sides <= 0)
    right_candidates = np.append(np.flatnonzero(sides >= 0), len(sides))
    right_rows = right_candidates[
        np.searchsorted(right_candidates, left_rows, side="right")
    ]
    while (in_tile := right_rows < tile_ends[left_rows]).any():
        left_rows = left_rows[in_tile]
        right_rows = right_rows[in_tile]
        matches = ring.close(
            (fingerprints[left_rows] ^ fingerprints[right_rows]).view(np.uint64),
            keys[left_rows],
        )
        _union_sets(
            roots, node_indices[left_rows[matches]], node_indices[right_rows[matches]]
        )
        right_rows += 1
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"item_id": nodes[is_child], "other_id": nodes[roots[is_child]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each node pair in place. Paths are fully compressed before and after."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
