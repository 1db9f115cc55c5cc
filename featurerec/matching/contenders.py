"""Prune matches that cannot reach the top k before they are shuffled by query key.

Most pairs share a single feature, so their score is known as soon as they are joined on it. Of those, only a query's
top k per feature can appear in the result. All pairs that may share more features are kept. They are detected with
*signatures*, small Bloom filters of a query's or item's other features, whose false positives only keep extra rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.functions.scoring import Term
from featurerec.matching.join import FeatureJoin
from featurerec.plans.scratch import materialize
from featurerec.plans.tiles import BLOCK, partition_into_tiles, explode_blocks

_RIGHT_POSTING_COLUMNS = ["other_id", "other_rank"]
_SIGNATURE_COLUMNS = [f"_signature_{i}" for i in range(3)]
# Computing a posting's signature costs about as much as generating this many matches.
_MATCHES_PER_SIGNATURE = 3
# If all pairs share several features, nothing is pruned. A task then gets at most this many times its usual rows.
_MAX_OVERLOAD = 4
_PAIRS_PER_BATCH = 1 << 16


def prune_top_k_matches(
    join: FeatureJoin, k: int, sort_terms: Sequence[Term]
) -> DataFrame:
    """Return the rows of ``join.matches`` for a superset of the pairs that can be in a query's top ``k``.

    A pair keeps all its matches or none, and self-matches are excluded. Each of ``sort_terms`` ranks the pairs that
    share only one given feature, by value descending and then id ascending. The top ``k`` for every term are kept.
    """
    bands = join.fan_out.bands
    max_top_matches = k * len(sort_terms)
    prunable_pairs = sum(max(band.pairs - k * band.left_rows, 0) for band in bands)
    if join.uneven_askers or prunable_pairs <= _MATCHES_PER_SIGNATURE * sum(
        band.left_rows + band.right_rows for band in bands
    ):
        return join.matches().where(join.is_other())
    estimated_bands = [
        replace(
            band,
            pairs=min(
                band.pairs,
                max(max_top_matches * band.left_rows, band.pairs // _MAX_OVERLOAD),
            ),
        )
        for band in bands
    ]
    return explode_blocks(
        join.gathered(
            _build_pruned_blocks(join, k, sort_terms),
            replace(join.fan_out, bands=estimated_bands),
        )
    )


def _build_pruned_blocks(
    join: FeatureJoin, k: int, sort_terms: Sequence[Term]
) -> DataFrame:
    """Pair each left posting with a block of its feature's top ``k`` items and those that may share more features."""
    # Hashes depend on the data type, so both sides cast the feature to their common type before hashing.
    common_type = (
        join.asking.select("feature_id")
        .union(join.offered.select("feature_id"))
        .schema[0]
        .dataType
    )
    feature = F.col("feature_id").cast(common_type)

    def add_signatures(postings: DataFrame, entity_key: Sequence[str]) -> DataFrame:
        df = _with_signature(postings, entity_key, feature)
        # Partitioning large features into tiles reads each side twice.
        return materialize(df) if join.fan_out.needs_tiles else df

    right_postings = add_signatures(join.offered, ["item_id"])
    sides = (
        right_postings
        if join.asking is join.offered and join.key == ["item_id"]
        else add_signatures(join.asking, join.key)
    ), right_postings
    left, right, tile_key = partition_into_tiles(
        *sides, "feature_id", join.fan_out, join.tile_partitions(join.fan_out)
    )
    candidate_struct = F.struct(
        F.col("item_id").alias("other_id"),
        F.col("feature_rank").alias("other_rank"),
        *_SIGNATURE_COLUMNS,
    )
    candidates = right.groupBy(*tile_key).agg(
        F.sort_array(F.collect_list(candidate_struct)).alias("_all")
    )
    # Queries with identical postings rank a feature's items in the same order, so they share one sort.
    by_posting = left.groupBy(*dict.fromkeys([*tile_key, *join.posting_columns]))
    query_groups = by_posting.agg(
        F.collect_list(F.struct(*join.key, *_SIGNATURE_COLUMNS)).alias("_askers")
    )

    def compute_sort_values(term: Term) -> Column:
        values = F.transform(
            "_all.other_rank",
            lambda rank: term(F.struct(*join.posting_columns), rank).cast("long"),
        )
        # The order is irrelevant when there are at most k candidates.
        return F.when(F.size("_all") > k, values).otherwise(
            F.array_repeat(F.lit(0).cast("long"), F.size("_all"))
        )

    sort_columns = {
        f"_values_{i}": compute_sort_values(term) for i, term in enumerate(sort_terms)
    }
    joined = (
        query_groups.join(candidates.hint("merge"), tile_key)
        .withColumns(sort_columns)
        .drop(*tile_key[1:])
    )
    block = F.struct(
        *(F.col("_all")[name].alias(name) for name in _RIGHT_POSTING_COLUMNS)
    ).alias(BLOCK)
    output_schema = (
        joined.select("*", F.inline("_askers"))
        .select(*join.key, *join.posting_columns, block)
        .schema.toNullable()
    )
    return joined.mapInArrow(
        _make_block_pruner(join.key, join.posting_columns, list(sort_columns), k),
        output_schema,
    )


def _make_block_pruner(
    query_key: list[str], posting_columns: list[str], sort_columns: list[str], k: int
) -> Callable:
    """Build a ``mapInArrow`` function that emits one pruned block for each query in ``_askers``.

    ``_all`` holds the candidates sorted by id, and ``sort_columns`` hold their values for each sort term.
    Every pair is evaluated, which is many times faster in flat arrays than in Spark's interpreted array functions.
    """

    # Nested functions are pickled by value, so the executors do not need the library installed.
    def extract_signatures(
        postings: pa.StructArray,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        is_missing = (
            postings.field(_SIGNATURE_COLUMNS[0])
            .is_null()
            .to_numpy(zero_copy_only=False)
        )
        return is_missing, [
            postings.field(name).fill_null(0).to_numpy() for name in _SIGNATURE_COLUMNS
        ]

    def prune_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = batch["_askers"].flatten()
        candidates = batch["_all"].flatten()
        (query_null_mask, query_words), (candidate_null_mask, candidate_words) = (
            extract_signatures(queries),
            extract_signatures(candidates),
        )
        query_rows, candidate_rows = (
            batch[name].value_parent_indices().to_numpy()
            for name in ("_askers", "_all")
        )
        candidate_offsets = np.append(
            0, np.cumsum(batch["_all"].value_lengths().to_numpy())
        )
        sort_values = (
            batch[name].flatten().fill_null(np.iinfo(np.int64).min).to_numpy()
            for name in sort_columns
        )
        rankings = [np.lexsort((~values, candidate_rows)) for values in sort_values]
        pair_counts = np.diff(candidate_offsets)[query_rows]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1
        )
        for chunk in np.split(np.arange(len(queries)), split_points):
            sizes = pair_counts[chunk]
            starts = np.cumsum(sizes) - sizes
            shift = (starts - candidate_offsets[query_rows[chunk]]).repeat(sizes)
            query_idx, candidate_idx = (
                chunk.repeat(sizes),
                np.arange(len(shift)) - shift,
            )
            may_share_more, is_other = np.ones((2, len(candidate_idx)), bool)
            for query_word, candidate_word in zip(
                query_words, candidate_words, strict=True
            ):
                may_share_more &= (
                    query_word.take(query_idx) & candidate_word.take(candidate_idx)
                ) != 0
            may_share_more |= query_null_mask.take(
                query_idx
            ) | candidate_null_mask.take(candidate_idx)
            if "item_id" in query_key:
                ids_differ = pc.not_equal(
                    queries.field("item_id").take(query_idx),
                    candidates.field("other_id").take(candidate_idx),
                )
                is_other = ids_differ.fill_null(False).to_numpy(zero_copy_only=False)
            selected, shares_one_feature = (
                is_other & may_share_more,
                is_other & ~may_share_more,
            )
            for ranking in rankings:
                ranked_idx = ranking.take(candidate_idx) + shift
                is_eligible = shares_one_feature.take(ranked_idx)
                rank = np.cumsum(is_eligible)
                rank -= (rank[starts] - is_eligible[starts]).repeat(sizes)
                selected[ranked_idx[is_eligible & (rank <= k)]] = True
            selected = np.flatnonzero(selected)
            offsets = np.append(
                np.searchsorted(selected, starts), len(selected)
            ).astype(np.int32)
            block = [
                pa.ListArray.from_arrays(
                    offsets, candidates.field(name).take(candidate_idx[selected])
                )
                for name in _RIGHT_POSTING_COLUMNS
            ]
            yield pa.record_batch(
                {name: queries.field(name).take(chunk) for name in query_key}
                | {
                    name: batch[name].take(query_rows[chunk])
                    for name in posting_columns
                }
                | {BLOCK: pa.StructArray.from_arrays(block, _RIGHT_POSTING_COLUMNS)}
            )

    return lambda batches: (
        pruned for batch in filter(len, batches) for pruned in prune_batch(batch)
    )


def _with_signature(
    postings: DataFrame, entity_key: Sequence[str], feature: Column
) -> DataFrame:
    """Add the signature as 64-bit word columns. Each of the entity's other features sets one bit per word.

    The words are null if the entity has the feature more than once, since all its pairs then match several times.
    """
    ordered_window = Window.partitionBy(*entity_key).orderBy("feature_id")
    entity_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unique = (
        F.count("*").over(
            ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        == 1
    )

    def compute_word(seed: int) -> Column:
        feature_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.hash(F.lit(seed), feature).bitwiseAND(63),
        )
        all_bits = F.bit_or(feature_bit).over(entity_window)
        # On a hash collision, keep the posting's own bit because another feature may also have set it.
        return F.when(
            F.bit_count(all_bits) == F.count("*").over(entity_window),
            all_bits.bitwiseXOR(feature_bit),
        ).otherwise(all_bits)

    return postings.withColumns(
        {
            name: F.when(is_unique, compute_word(seed))
            for seed, name in enumerate(_SIGNATURE_COLUMNS)
        }
    )
