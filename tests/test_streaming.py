"""Tests for streaming jobs with out-of-order data, redelivery, and crashes before and after commits."""

import random
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featurerec.plans.scratch import get_checkpoint_dir
from featurerec.plans.settings import TABLE_BUCKETS
from featurerec.queries import streams
from featurerec.sources.files import Folder
from featurerec.sources.tables import CHANGES, LIKES, MOVIES
from featurerec.streaming.edits import ListRefreshes
from featurerec.streaming.likes import LikeRecommendations
from featurerec.streaming.run import STREAM_JOBS, run_stream
from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_catalog_df,
    create_session,
    sql_rows,
    submit_test_cases,
    table,
)

NUM_BATCHES = 3
FINAL_RESULTS = {
    "catalog": streams.ACCEPTED_CATALOG_SQL,
    "index": streams.FINAL_INDEX_SQL,
    "lists": streams.FINAL_TOP_TEN_SQL,
    "matches": streams.EDIT_MATCHES_SQL,
    "answers": streams.LIKE_ANSWERS_SQL,
    "trending": streams.TRENDING_SQL,
    "profiles": streams.TASTE_PROFILES_SQL,
    "visits": streams.VISITS_SQL,
    "attribution": streams.CREDITED_LIKES_SQL,
}
REJECTED_CHANGES_SQL = """
    SELECT DISTINCT * FROM movie_changes
    WHERE NOT deleted AND (len(features) = 5 AND list_unique(features) = 5) IS NOT TRUE"""
LATE_LIKES_SQL = "SELECT DISTINCT * FROM viewer_likes WHERE epoch_us(received_at) - epoch_us(liked_at) > 86400e6"


def deliver_batch(log, base_dir, batch_index):
    """Write one batch of the shuffled log to its input directory and return the directory path."""
    records = awkward.records()[log]
    random.Random(8).shuffle(records)
    input_dir = base_dir / log.name
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(records[batch_index::NUM_BATCHES], log.schema),
        input_dir / "_arriving",
    )
    (input_dir / "_arriving").rename(input_dir / f"{batch_index}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def crashes():
    """Inject crashes into tables under ``unlucky``: once before committing version 2 and once after version 3."""
    original_touch = Folder.touch
    injected_crashes = set()

    def flaky_touch(folder, name):
        can_crash = (
            "unlucky" in folder.path and (folder.path, name) not in injected_crashes
        )
        if not (can_crash and name.endswith("2.part")):
            original_touch(folder, name)
        if can_crash and name.endswith(("2.part", "3.part")):
            injected_crashes.add((folder.path, name))
            raise InterruptedError("planned crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "touch", flaky_touch)
        yield


@pytest.fixture(scope="module")
def finished_jobs(request, spark, awkward_dir, tmp_path_factory, crashes):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAM_JOBS}

    def run_with_restarts(*args):
        for restarts in count():
            try:
                run_stream(*args)
                return restarts
            except StreamingQueryException as exc:
                if "planned crash" not in str(exc):
                    raise

    def run_job(name):
        session = create_session(spark, "listed")
        output_dir = str(job_dirs[name] / "unlucky")
        restarts = 0
        for batch_index in range(NUM_BATCHES):
            input_dirs = [
                deliver_batch(log, job_dirs[name], batch_index)
                for log in STREAM_JOBS[name].logs
            ]
            restarts += run_with_restarts(
                session, name, MOVIES.path(awkward_dir), output_dir, *input_dirs
            )
        return (
            STREAM_JOBS[name](output_dir, MOVIES.load(session, awkward_dir)),
            restarts,
        )

    return submit_test_cases(request, run_job)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_arrival_order_and_crashes_do_not_affect_the_result(
    request, finished_jobs, awkward_dir, name
):
    job, restarts = finished_jobs[request.node.nodeid].result()
    assert restarts >= 2
    assert_same_rows(job.result(), sql_rows(awkward_dir, FINAL_RESULTS[name]))

    if name == "catalog":
        assert_same_rows(
            job.quarantine.read(), sql_rows(awkward_dir, REJECTED_CHANGES_SQL)
        )
    if name == "trending":
        assert_same_rows(job.late.read(), sql_rows(awkward_dir, LATE_LIKES_SQL))


def test_running_job_ingests_new_files_and_cleans_up_scratch_tables(
    spark, awkward_dir, tmp_path
):
    def list_scratch_tables():
        return set(Path(get_checkpoint_dir(spark)).glob("featurerec/scratch-*"))

    initial_tables = list_scratch_tables()
    job = LikeRecommendations(str(tmp_path / "job"), MOVIES.load(spark, awkward_dir))
    query = job.start(
        LIKES.stream(spark, deliver_batch(LIKES, tmp_path, 0)),
        processingTime="0 seconds",
    )
    try:
        for batch_index in range(1, NUM_BATCHES):
            query.processAllAvailable()
            deliver_batch(LIKES, tmp_path, batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), sql_rows(awkward_dir, streams.LIKE_ANSWERS_SQL))
    assert list_scratch_tables() == initial_tables


def test_bytes_per_batch_splits_backlog_into_micro_batches(
    spark, awkward_dir, tmp_path
):
    for batch_index in range(NUM_BATCHES):
        input_dir = deliver_batch(LIKES, tmp_path, batch_index)
    run_stream(
        spark,
        "answers",
        MOVIES.path(awkward_dir),
        str(tmp_path / "job"),
        input_dir,
        bytes_per_batch=1,
    )
    job = LikeRecommendations(str(tmp_path / "job"), MOVIES.load(spark, awkward_dir))
    assert job.answers.versions() == [1, 2, 3]
    assert_same_rows(job.result(), sql_rows(awkward_dir, streams.LIKE_ANSWERS_SQL))


def test_arrival_time_watermark_bounds_state_size(spark, awkward_dir, tmp_path):
    job = LikeRecommendations(str(tmp_path), MOVIES.load(spark, awkward_dir))
    likes_df = LIKES.stream(spark, LIKES.path(awkward_dir)).withWatermark(
        "received_at", "1 hour"
    )
    query = job.start(likes_df, availableNow=True)
    query.awaitTermination()
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert state_row_counts[-1] < state_row_counts[0] / 10
    assert_same_rows(job.result(), sql_rows(awkward_dir, streams.LIKE_ANSWERS_SQL))


def test_single_change_batch_reads_only_affected_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TABLE_BUCKETS, "16")
    catalog = {item_id: [item_id // 2] for item_id in range(200)}
    now = datetime(2025, 3, 3, tzinfo=UTC)
    job = ListRefreshes(str(tmp_path), create_catalog_df(session, catalog))

    # Movies 0 and 1 share feature 0. Corrupt the files in all other buckets so that reading them fails.
    affected_df = job.follower.catalog.read(
        among=table(session, [(0,), (1,)], "item_id long")
    )
    affected_buckets = {
        Path(input_file).parent.name for input_file in affected_df.inputFiles()
    }
    unaffected_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name not in affected_buckets
    ]
    assert len(unaffected_files) >= 3 * 14
    for path in unaffected_files:
        path.write_bytes(b"unreadable")

    job.apply(table(session, [(1, 0, False, [None, 0], now, now)], CHANGES.schema), 1)
    changes_df = job.follower.table.added_after(0).select(
        "item_id", "other_id", "old_score", "score"
    )
    assert_same_rows(changes_df, [(0, 1, 13, 10), (1, 0, 13, 12)])
