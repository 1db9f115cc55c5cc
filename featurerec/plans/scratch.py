"""Truncate lineage by checkpointing DataFrames as Parquet on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from featurerec.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurerec-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/featurerec/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, avoiding recomputation and giving the optimizer their actual size.

    The table is read in the ``reader`` session, which defaults to the session of ``rows``.
    """
    return _materialize(
        rows, _scratch_folder(rows.sparkSession), reader or rows.sparkSession
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a ``with`` block or decorated function when it exits.

    Tables created outside a scope are kept, like Spark's own checkpoints, because a lazy result may still need them.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.delete()


class IterationCheckpointer:
    """Checkpoints the state of each iteration, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: Folder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame returned by the previous call becomes unreadable."""
        folder = _scratch_folder(state.sparkSession)
        checkpointed = _materialize(state, folder, state.sparkSession)
        if self._latest is not None:
            self._latest.delete()
        self._latest = folder
        return checkpointed


def _scratch_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def _materialize(rows: DataFrame, folder: Folder, reader: SparkSession) -> DataFrame:
    rows.write.parquet(folder.path)
    return reader.read.schema(rows.schema).parquet(folder.path)
