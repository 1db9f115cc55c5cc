"""A many-to-many equi-join partitioned by output size.

Spark sizes tasks by their input, which is a poor estimate here: a key with ``m`` rows on one side and ``n`` on
the other yields ``m * n`` rows. The fan-out is therefore measured first. Hot keys are then split into tiles, and
the right side is packed into bounded blocks that are only exploded after the last shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.plans import settings
from featurerec.plans.scratch import materialize
from featurerec.plans.skew import Repartitioner, lookup

BLOCK = "block"
ROWS_PER_TASK = 400_000
# Number of block entries that cost about as much to process as one standalone row.
_ENTRIES_PER_ROW = 16


@dataclass(frozen=True)
class SizeBucket:
    """Statistics for the join keys whose right row counts fall between two consecutive powers of two."""

    most_left_rows: int
    most_right_rows: int
    left_rows: int
    right_rows: int
    pairs: int


@dataclass(frozen=True)
class FanOut:
    """Join size statistics: ``left_rows`` and ``right_rows`` per key, and a histogram of at most 64 size buckets."""

    left: DataFrame
    counts: DataFrame
    bands: Sequence[SizeBucket]
    _exceeded: dict[tuple[int, tuple[str, ...]], bool] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, on: str, store: bool = False
    ) -> "FanOut":
        """Count rows per join key on both sides in one pass. If ``store`` is set, materialize the counts for reuse."""
        if left is right:
            sides = left.select(on, F.lit(1).alias("left"), F.lit(1).alias("right"))
        else:
            sides = left.select(
                on, F.lit(1).alias("left"), F.lit(0).alias("right")
            ).union(right.select(on, F.lit(0), F.lit(1)))
        counts = sides.groupBy(on).agg(
            F.sum("left").alias("left_rows"), F.sum("right").alias("right_rows")
        )
        return cls._of_counts(left, materialize(counts) if store else counts)

    @classmethod
    def _of_counts(cls, left: DataFrame, counts: DataFrame) -> "FanOut":
        histogram = counts.groupBy(F.ceil(F.log2("right_rows")).alias("band")).agg(
            F.max("left_rows"),
            F.max("right_rows"),
            F.sum("left_rows"),
            F.sum("right_rows"),
            F.sum(F.col("left_rows").cast("double") * F.col("right_rows")),
        )
        buckets = [
            SizeBucket(*map(int, row)) for row in histogram.drop("band").collect()
        ]
        return cls(
            left, counts, sorted(buckets, key=lambda bucket: bucket.most_right_rows)
        )

    def for_the_rest(self, complement: DataFrame) -> "FanOut":
        """Return the fan-out with the remaining right rows, ``complement``, as the left side.

        Assumes the current left side is a subset of the right side.
        """
        return self._of_counts(
            complement,
            self.counts.withColumn(
                "left_rows", F.col("right_rows") - F.col("left_rows")
            ),
        )

    def up_to(self, max_right_rows: int) -> "FanOut":
        """Return the fan-out excluding keys with more than ``max_right_rows`` right rows, and their size buckets."""
        return FanOut(
            self.left,
            self.counts.where(F.col("right_rows") <= max_right_rows),
            [
                bucket
                for bucket in self.bands
                if bucket.most_right_rows <= max_right_rows
            ],
        )

    def exceeds(self, limit: int, *group_cols: str) -> bool:
        """Return whether any group of left rows has more than ``limit`` matches in total.

        Join keys must be distinct within a group. Rows are counted per group unless the entire right side is within
        the limit, and are only joined to the per-key counts if the largest group could exceed it.
        """
        if sum(bucket.right_rows for bucket in self.bands) <= limit:
            return False
        if (limit, group_cols) not in self._exceeded:
            max_rows = (
                self.left.groupBy(*group_cols)
                .agg(F.count("*").alias("_rows"))
                .agg(F.max("_rows"))
                .first()[0]
                or 0
            )
            self._exceeded[limit, group_cols] = (
                self._match_bound(max_rows) > limit
                and self._most_matches(group_cols) > limit
            )
        return self._exceeded[limit, group_cols]

    def _match_bound(self, num_keys: int) -> int:
        """Return an upper bound on the total right rows for any ``num_keys`` distinct keys.

        Each size threshold gives a bound: that size per key, plus all rows in larger buckets. The tightest is used.
        """
        return min(
            num_keys * size
            + sum(
                bucket.right_rows
                for bucket in self.bands
                if bucket.most_right_rows > size
            )
            for size in {bucket.most_right_rows for bucket in self.bands}
        )

    def _most_matches(self, group_cols: Sequence[str]) -> int:
        totals = (
            lookup(self.left, self.counts, self.counts.columns[0])
            .groupBy(*group_cols)
            .sum("right_rows")
        )
        return totals.agg(F.max("sum(right_rows)")).first()[0] or 0

    @property
    def left_rows(self) -> int:
        """The total number of left rows."""
        return sum(bucket.left_rows for bucket in self.bands)

    @property
    def most_right_rows(self) -> int:
        """The maximum number of right rows for any join key."""
        return max((bucket.most_right_rows for bucket in self.bands), default=0)

    @property
    def needs_tiles(self) -> bool:
        """Whether any join key exceeds the tile size on either side."""
        tile_rows = settings.tile_rows(self.left.sparkSession)
        return any(
            max(bucket.most_left_rows, bucket.most_right_rows) > tile_rows
            for bucket in self.bands
        )

    @property
    def block_partitions(self) -> int:
        """The number of partitions to use when the join output stays packed in blocks."""
        num_rows = sum(
            bucket.left_rows + bucket.right_rows + bucket.pairs // _ENTRIES_PER_ROW
            for bucket in self.bands
        )
        return estimate_partitions(self.counts.sparkSession, num_rows)

    @property
    def pair_partitions(self) -> int:
        """The number of partitions to use when the join output is exploded into pairs."""
        num_rows = sum(
            bucket.left_rows + bucket.right_rows + bucket.pairs for bucket in self.bands
        )
        return estimate_partitions(self.counts.sparkSession, num_rows)


def estimate_partitions(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Estimate the partition count for ``rows`` rows: a multiple of the core count, capped at the configured maximum."""
    cores = spark.sparkContext.defaultParallelism
    waves = 1 + rows // ((rows_per_task or ROWS_PER_TASK) * cores)
    return min(waves * cores, settings.max_partitions(spark))


def scattered(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, for use as a no-op repartitioner."""
    return rows


def aggregate_by_owner(
    rows: DataFrame,
    group_cols: Sequence[str],
    expansion_factor: int,
    agg_fn: Callable[[DataFrame, Repartitioner], DataFrame],
) -> DataFrame:
    """Apply ``agg_fn``, which expands each stored row to about ``expansion_factor`` rows and aggregates by group.

    ``agg_fn`` receives a DataFrame and a repartitioner to call before aggregating. The repartitioner partitions by
    ``group_cols``, sized for the expanded rows, so no further shuffle is needed. Groups too large for one task are
    handled in a separate call with a no-op repartitioner.
    """
    group_sizes = rows.groupBy(*group_cols).agg(
        (F.count("*") * expansion_factor).alias("_size")
    )
    total_size, max_size = (
        size or 0 for size in group_sizes.agg(F.sum("_size"), F.max("_size")).first()
    )
    partitions = estimate_partitions(rows.sparkSession, total_size)
    limit = settings.gather_rows(rows.sparkSession)

    def repartition_by_group(df: DataFrame) -> DataFrame:
        return df.repartition(partitions, *group_cols).sortWithinPartitions(*group_cols)

    if max_size <= limit:
        return agg_fn(rows, repartition_by_group)
    skewed_groups = materialize(group_sizes.where(F.col("_size") > limit))
    skewed_result = agg_fn(
        lookup(rows, skewed_groups, group_cols, "left_semi"), scattered
    )
    return agg_fn(
        lookup(rows, skewed_groups, group_cols, "left_anti"), repartition_by_group
    ).unionByName(skewed_result)


def join_blocks(
    left: DataFrame, right: DataFrame, on: str, fan_out: FanOut, partitions: int
) -> DataFrame:
    """Join each left row to its matching right rows, packed into one or more rows with a bounded ``block``.

    A block is a struct with one array for each non-key column of ``right``.
    """
    left, right, tile_cols = partition_into_tiles(left, right, on, fan_out, partitions)
    return left.join(pack_blocks(right, tile_cols).hint("merge"), tile_cols).drop(
        *tile_cols[1:]
    )


def partition_into_tiles(
    left: DataFrame, right: DataFrame, on: str, fan_out: FanOut, partitions: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Co-partition both sides into bounded tiles and return them with the tile key columns, starting with ``on``."""
    tile_rows = settings.tile_rows(left.sparkSession)
    salt_cols = []
    if fan_out.needs_tiles:
        salt_counts = materialize(
            fan_out.counts.where(
                F.greatest("left_rows", "right_rows") > tile_rows
            ).select(
                on,
                F.ceil(F.col("left_rows") / tile_rows).alias("_left_strips"),
                F.ceil(F.col("right_rows") / tile_rows).alias("_right_strips"),
            )
        )
        left = _replicate_to_tiles(
            left, salt_counts, on, "_left_strip", "_right_strip", partitions
        )
        right = _replicate_to_tiles(
            right, salt_counts, on, "_right_strip", "_left_strip", partitions
        )
        salt_cols = ["_left_strip", "_right_strip"]

    return (
        left.repartition(partitions, on, *salt_cols),
        right.repartition(partitions, on, *salt_cols),
        [on, *salt_cols],
    )


def pack_blocks(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect the non-key columns into one ``block`` per ``key``. The number of rows per key must be bounded."""
    packed_cols = [name for name in rows.columns if name not in key]
    grouped = rows.groupBy(*key).agg(
        F.collect_list(F.struct(*packed_cols)).alias(BLOCK)
    )
    return grouped.withColumn(
        BLOCK, F.struct(*(F.col(BLOCK)[name].alias(name) for name in packed_cols))
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per entry."""
    packed_cols = blocks.schema[BLOCK].dataType.fieldNames()
    other_cols = [name for name in blocks.columns if name != BLOCK]
    return blocks.select(*other_cols, f"{BLOCK}.*").select(
        *other_cols, F.inline(F.arrays_zip(*packed_cols)).alias(*packed_cols)
    )


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join two DataFrames whose only common column is the join key ``on``."""
    fan_out = FanOut.measure(left, right, on)
    return explode_blocks(
        join_blocks(left, right, on, fan_out, fan_out.pair_partitions)
    )


def _replicate_to_tiles(
    rows: DataFrame,
    salt_counts: DataFrame,
    on: str,
    salt_col: str,
    other_salt_col: str,
    partitions: int,
) -> DataFrame:
    """Salt each hot-key row by hash and replicate it across all salt values of the other side.

    Keys missing from ``salt_counts`` fit in a single tile, so their rows need no shuffle here.
    """

    def num_salts(col_name: str) -> Column:
        return F.greatest(F.col(f"{col_name}s"), F.lit(1))

    tiled = (
        lookup(rows, salt_counts, on)
        .withColumn(salt_col, F.pmod(F.xxhash64(*rows.columns), num_salts(salt_col)))
        .repartition(partitions, on, salt_col)
        .select(
            *rows.columns,
            salt_col,
            F.explode(F.sequence(F.lit(0), num_salts(other_salt_col) - 1)).alias(
                other_salt_col
            ),
        )
    )
    return tiled.unionByName(
        lookup(rows, salt_counts, on, "left_anti").withColumns(
            {salt_col: F.lit(0), other_salt_col: F.lit(0)}
        )
    )
