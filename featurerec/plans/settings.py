"""Tuning settings read from the Spark session config. They affect execution plans but never change exact results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TILE_ROWS = "spark.featurerec.tileRows"
HOT_HOLDERS = "spark.featurerec.hotHolders"
GATHER_ROWS = "spark.featurerec.gatherRows"
MAX_PARTITIONS = "spark.featurerec.maxPartitions"
TABLE_BUCKETS = "spark.featurerec.tableBuckets"


def tile_rows(spark: SparkSession) -> int:
    """Return the target number of rows per key, from each side, in one tile of a many-to-many join."""
    return int(spark.conf.get(TILE_ROWS, "2048"))


def hot_holders(spark: SparkSession) -> int:
    """Return the hot-feature threshold: the item count up to which a feature's pairs are always cheap to enumerate."""
    return int(spark.conf.get(HOT_HOLDERS, "512"))


def gather_rows(spark: SparkSession) -> int:
    """Return the maximum number of matches for one query, across all its features, to process in a single task."""
    return int(spark.conf.get(GATHER_ROWS, "1000000"))


def max_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions for a fan-out stage."""
    return int(spark.conf.get(MAX_PARTITIONS, "50000"))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table. A lookup reads only the buckets containing its keys."""
    return int(
        spark.conf.get(TABLE_BUCKETS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session config keys. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
