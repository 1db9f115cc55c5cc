"""Running sums and lag/lead values over ordered groups of any size.

A standard window sorts each group in one task. Here the rows are range-partitioned into chunks, the window
runs within each chunk, and a group that spans chunks merges in partial aggregates from its other chunks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurerec.plans.scratch import materialize

_CHUNK = "_chunk"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by the non-null ``group`` columns and sorted ascending by the ``order`` columns."""

    chunked: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Range-partition ``df`` into chunks, materializing them because range boundaries vary between evaluations."""
        partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
            _CHUNK, F.spark_partition_id()
        )
        return cls(materialize(partitioned), group_cols, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.chunked.drop(_CHUNK)

    def where(self, condition: Column) -> "Sequences":
        """Keep only the rows that satisfy ``condition``."""
        return replace(self, chunked=materialize(self.chunked.where(condition)))

    def sum_before(self, output_col: str, value: Column) -> "Sequences":
        """Add the sum of ``value`` over the preceding rows of the group; 0 for its first row."""
        return self._fold(
            output_col,
            value,
            F.sum(value),
            F.sum,
            lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
            F.asc,
        )

    def last_before(self, output_col: str, value: Column) -> "Sequences":
        """Add the last non-null ``value`` from the preceding rows of the group."""
        chunk_agg = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        return self._fold(
            output_col, value, chunk_agg, _last_non_null, F.coalesce, F.asc
        )

    def first_after(self, output_col: str, value: Column) -> "Sequences":
        """Add the first non-null ``value`` from the following rows of the group."""
        chunk_agg = F.min_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        return self._fold(
            output_col, value, chunk_agg, _last_non_null, F.coalesce, F.desc
        )

    def _fold(
        self,
        output_col: str,
        value: Column,
        chunk_agg: Column,
        window_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
        sort_direction: Callable[[str], Column],
    ) -> "Sequences":
        chunk_key = [*self.group, _CHUNK]
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_chunks = preceding.partitionBy(*self.group).orderBy(
            sort_direction(_CHUNK)
        )
        preceding_rows = preceding.partitionBy(*chunk_key).orderBy(
            *map(sort_direction, self.order)
        )
        # Only a group at a chunk boundary spans chunks, so this yields at most one row per chunk.
        carryover = (
            self.chunked.groupBy(*chunk_key)
            .agg(chunk_agg.alias(_CARRIED))
            .withColumn(_CARRIED, window_fn(F.col(_CARRIED)).over(preceding_chunks))
            .where(F.col(_CARRIED).isNotNull())
        )
        windowed = self.chunked.withColumn(
            output_col, window_fn(value).over(preceding_rows)
        ).join(carryover, chunk_key, "left")
        combined = windowed.withColumn(
            output_col, combine_fn(F.col(output_col), F.col(_CARRIED))
        ).drop(_CARRIED)
        return replace(self, chunked=combined)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
