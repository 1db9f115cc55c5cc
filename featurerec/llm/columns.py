"""Column expressions shared by the corpus operators. All of them run in the JVM, without Python UDFs."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_CHUNK = 256


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def id_fold(num_folds: int) -> Column:
    """Assign each document a fold from the CRC-32 of its decimal id, which is reproducible across runs and tools."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array: an initial 0, followed by the accumulator after each element.

    Each append copies the array, so results are accumulated in chunks.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_in_chunks(elements: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(elements, start + 1, _SCAN_CHUNK), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(chunk, 2, _SCAN_CHUNK))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(elements), F.lit(_SCAN_CHUNK)),
            F.array(F.lit(0)),
            append_chunk,
        )

    return let(values, scan_in_chunks)
