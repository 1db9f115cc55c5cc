"""Base class for streaming jobs, providing an output directory, checkpointing and exactly-once table writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.plans.settings import session_defaults
from featurerec.sources.store import KeyedTable
from featurerec.sources.tables import Source

_WATERMARK = "spark.watermarkDelayMs"
# Arbitrarily late rows are accepted, so the state store may have to retain every ID. RocksDB keeps state off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart.

    It reads one stream for each source in ``logs``. On restart, Spark replays the unfinished micro-batch
    with the same version. Tables skip versions that are already committed, so each batch takes
    effect exactly once.
    """

    logs: ClassVar[tuple[Source, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def fixed_table(
        self, name: str, schema: str, key: Sequence[str], build: Callable[[], DataFrame]
    ) -> KeyedTable:
        """Return a static table, built and persisted on the first run so that restarts see the same rows."""
        table = KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)
        if not table.versions():
            with scratch_scope():
                table.replace(build())
        return table

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, such as deduplication."""
        return reduce(DataFrame.union, streams)

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables. Versions start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        with session_defaults(self.spark, _STATE_DEFAULTS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once. Read it back in the job's own session,
        # because adaptive query execution is disabled in the stream's session.
        with scratch_scope():
            self.apply(materialize(batch, self.spark), batch_id + 1)


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate on ``key_columns``, emitting each key in the batch where it first appears.

    Only keys are stored in state. If the stream has a watermark, they are evicted once it passes them.
    """
    if any(_WATERMARK in field.metadata for field in stream.schema):
        return stream.dropDuplicatesWithinWatermark(list(key_columns))
    return stream.dropDuplicates(list(key_columns))
