"""Threshold-scaled sketches of documents (FracMinHash; Irber et al., 2022), in built-in functions only.

A sketch keeps every shingle hash that lies in the lowest ``1 / scale`` of the range. It grows with its text,
and every text keeps the same shingles. So the sketch of a union is the union of the sketches, and a short
text can be found inside a very long one, which a signature of fixed size cannot show.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.columns import let, text_or_empty
from featurerec.plans.skew import lookup

SHINGLE_WORDS = 5
SCALE = 8


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """The ascending, different 63-bit hashes below the threshold, of the shingles of a text in lower case.

    A text with fewer words than a shingle is one shingle. A null or blank text has an empty sketch, and so
    may any text that has only a few times ``scale`` words.
    """
    highest = (1 << 63) // scale - 1

    def retained(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda at: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, at, shingle_words)), 1
            ),
        )
        return F.filter(hashes, lambda value: (value <= highest) & (F.size(words) > 0))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    return F.sort_array(
        F.array_distinct(
            let(F.transform(words, lambda word: F.xxhash64(word)), retained)
        )
    )


def sketch_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """``doc_id, sketch``, one row per input row, repeated rows and null ids included. Nothing is shuffled."""
    return documents.select(
        "doc_id", sketch(text_or_empty(), shingle_words, scale).alias("sketch")
    )


def merge(first: Column, second: Column) -> Column:
    """The sketch of the shingles of two texts together."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has. An empty sketch is only in an empty one."""
    shared = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(shared, (F.size(whole) == 0).cast("double"))


def likeness(first: Column, second: Column) -> Column:
    """The :func:`containment` of the smaller sketch in the larger: symmetric, and 1 for equal sketches."""
    return F.when(
        F.size(first) <= F.size(second), containment(first, second)
    ).otherwise(containment(second, first))


def sketch_text(hashes: Column) -> Column:
    """A sketch as a string, with 16 lower-case hexadecimal digits for each hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def containment_in_corpus(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """``doc_id, hashes, containment``: how much of each document another, sketched ``corpus`` already holds.

    The merged sketch of that corpus stays a table with a row per hash, so it may have any size. Rows with one
    id count as one document. An empty sketch has a containment of 0.
    """
    merged = (
        corpus.select(F.explode("sketch").alias("hash"))
        .distinct()
        .withColumn("held", F.lit(True))
    )
    asked = sketches.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).distinct()
    return (
        lookup(asked, merged, "hash", "left")
        .groupBy("doc_id")
        .agg(
            F.count("hash").alias("hashes"),
            (F.count("held") / F.count("*")).alias("containment"),
        )
    )
