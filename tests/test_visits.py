"""Tests for which files are read when a batch of likes updates viewer sessions."""

from datetime import UTC, datetime, timedelta

from featurerec.streaming import visits
from tests.support import assert_same_rows, create_catalog_df, table


def timestamp_at(minutes):
    return datetime(2025, 3, 3, 23, 30, tzinfo=UTC) + timedelta(minutes=minutes)


def test_late_like_merges_sessions_across_midnight_without_rereading_current_batch(
    spark, tmp_path, monkeypatch
):
    input_files = []
    original_materialize = visits.materialize
    monkeypatch.setattr(
        visits,
        "materialize",
        lambda df: input_files.extend(df.inputFiles()) or original_materialize(df),
    )
    job = visits.ViewerSessions(
        str(tmp_path),
        create_catalog_df(spark, {item_id: [7] for item_id in range(1, 5)}),
    )
    rows_with_nulls = [
        (None, 4, timestamp_at(0)),
        (1, None, timestamp_at(25)),
        (1, 4, None),
    ]
    first_batch = [
        (1, 1, timestamp_at(0)),
        (1, 1, timestamp_at(0)),
        (1, 2, timestamp_at(50)),
        (1, 4, timestamp_at(200)),
        (2, 99, timestamp_at(0)),
        *rows_with_nulls,
    ]
    second_batch = [(1, 1, timestamp_at(0)), (1, 3, timestamp_at(25))]
    for version, batch in enumerate([first_batch, second_batch], 1):
        job.apply(
            job.prepare(
                table(spark, batch, "viewer_id long, item_id long, liked_at timestamp")
            ),
            version,
        )
        assert not any(f"/likes/{version:010d}.part/" in path for path in input_files)
    assert any("/likes/0000000001.part/" in path for path in input_files)
    expected = [
        (1, timestamp_at(0), timestamp_at(50), 3, 4),
        (1, timestamp_at(200), timestamp_at(200), 1, 1),
        (2, timestamp_at(0), timestamp_at(0), 1, None),
    ]
    assert_same_rows(job.result(), expected)
