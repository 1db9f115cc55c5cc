"""Pack document pieces into as few training sequences as possible, without splitting them further."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurerec.llm.arrays import sizes_to_offsets
from featurerec.llm.packing_plan import Configuration, plan_sequences
from featurerec.llm.tasks import expand_struct, broadcast_model, struct_array
from featurerec.llm.tokens import token_pieces, tokenizer_file
from featurerec.plans.scratch import materialize
from featurerec.plans.sequences import Sequences

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it. ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Only the length histogram is
    collected to the driver: :func:`plan_sequences` turns it into slots, and the n-th piece of a length gets
    the n-th slot for that length. Pieces of equal length are ordered by row hash and ranked in chunks to
    handle skewed lengths. Duplicate rows each get their own slot. Existing ``sequence_id`` and ``offset``
    columns are replaced.
    """
    payload = pieces.drop("sequence_id", "offset")
    keyed = payload.select("length", F.struct("*").alias("piece")).withColumn(
        "turn", F.xxhash64("piece")
    )
    materialized = materialize(keyed)
    placements = broadcast_model(
        pieces.sparkSession,
        _PlacementRuns(plan_sequences(_length_histogram(materialized, capacity))),
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return placements.value.locate(lengths.to_numpy(), ranks.to_numpy())

    ranked = (
        Sequences.of(materialized, ["length"], ["turn"])
        .sum_before("rank", F.lit(1))
        .rows
    )
    return ranked.select("piece.*", expand_struct(assign_slots("length", "rank")))


def packing_layout(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for a corpus's :func:`token_pieces`.

    Each piece's token IDs are replaced with a checksum to avoid shuffling them. A data loader that tokenizes
    the documents itself can validate its output against the checksum.
    """
    pieces = token_pieces(
        documents, tokenizer_path or tokenizer_file(TOKENIZER), capacity, end_id
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into training sequences: ``sequence_id, doc_ids, offsets, ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", "parts.doc_id", "parts.offset", ids)
        .toDF("sequence_id", "doc_ids", "offsets", "ids")
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}."
            )
        histogram[length] = count
    return histogram


class _PlacementRuns:
    """Run-length encoded slots of a plan. Each run covers one length of one configuration in consecutive sequences."""

    def __init__(self, plan: Counter[Configuration]) -> None:
        runs, first_sequence = [], 0
        for configuration, num_sequences in plan.items():
            offset = 0
            for length, copies in configuration:
                runs.append((length, first_sequence, offset, copies, num_sequences))
                offset += length * copies
            first_sequence += num_sequences
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
        (
            self._lengths,
            self._first_sequences,
            self._offsets,
            self._copies,
            num_sequences,
        ) = columns
        self._bounds = sizes_to_offsets(self._copies * num_sequences)

    def locate(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
        """Return each piece's sequence ID and offset, given its rank among pieces of the same length."""
        slots = self._bounds[np.searchsorted(self._lengths, lengths)] + ranks
        runs = np.searchsorted(self._bounds, slots, side="right") - 1
        sequence_index, copy_index = np.divmod(
            slots - self._bounds[runs], self._copies[runs]
        )
        return struct_array(
            sequence_id=self._first_sequences[runs] + sequence_index,
            offset=self._offsets[runs] + copy_index * lengths,
        )
