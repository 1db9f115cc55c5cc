"""Tests for batch job output, idempotency and recovery from interruptions."""

import json
from pathlib import Path

import pytest

from featurerec.jobs import curate, incremental, ingest, publish, resumable
from featurerec.plans.scratch import get_checkpoint_dir
from featurerec.queries import jobs, streams
from featurerec.sources.tables import (
    AFFILIATE_LINES,
    CHANGES,
    CREDITS,
    FEATURE_NAMES,
    FEED,
    MOVIES,
)
from tests import awkward, brute_force
from tests.support import assert_same_rows, rows, sql_rows


@pytest.fixture
def movies_path(awkward_dir):
    return MOVIES.path(awkward_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_publish_quarantines_invalid_movies_with_reason(spark, movies_path, output):
    published = rows(
        publish.publish_top_recommendations(spark, movies_path, output, length=2)
    )
    reasons = dict(
        rows(
            publish.read_published(spark, output, "quarantine").select(
                "item_id", "reason"
            )
        )
    )
    valid = {
        item: features
        for item, features in awkward.catalog().items()
        if len(brute_force.ranks(features)) == 5 == len(features)
    }
    assert set(reasons) == set(awkward.catalog()) - set(valid)
    assert (reasons[3001], reasons[3003]) == ("null_element,wrong_arity", "null_list")
    assert all(reasons.values())
    assert_same_rows(published, brute_force.list_rows(brute_force.lists(valid, 2)))


def test_failed_publish_preserves_previous_tables(
    spark, movies_path, sample_data, output, stop_before_commit
):
    previous = rows(
        publish.publish_top_recommendations(spark, movies_path, output, length=2)
    )
    quarantined = rows(publish.read_published(spark, output, "quarantine"))
    stop_before_commit("output")
    with pytest.raises(InterruptedError):
        publish.publish_top_recommendations(
            spark, MOVIES.path(str(sample_data / "sf0.001")), output, length=3
        )
    assert_same_rows(publish.read_published(spark, output), previous)
    assert_same_rows(publish.read_published(spark, output, "quarantine"), quarantined)
    republished = publish.publish_top_recommendations(
        spark, movies_path, output, length=1
    )
    assert_same_rows(republished, [row for row in previous if row[-1] == 1])


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (publish.publish_top_recommendations, MOVIES),
        (ingest.ingest_feed, FEED),
        (ingest.import_lines, AFFILIATE_LINES),
    ],
)
def test_job_cleans_up_scratch_tables(spark, awkward_dir, output, job, source):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("featurerec/scratch-*"))
    assert not job(spark, source.path(awkward_dir), output).isEmpty()
    assert set(checkpoint_dir.glob("featurerec/scratch-*")) == existing_paths


def test_recommendations_from_credits_match_published_catalog(
    spark, awkward_dir, output
):
    published = publish.publish_from_credits(spark, CREDITS.path(awkward_dir), output)
    catalog = dict(rows(publish.read_published(spark, output, "catalog")))
    assert max(map(len, catalog.values())) == 5
    assert_same_rows(published, brute_force.list_rows(brute_force.lists(catalog, 10)))


def test_ignored_features_are_reported_with_item_counts(spark, movies_path, output):
    publish.publish_without_common_features(spark, movies_path, output, max_holders=45)
    catalog = awkward.catalog()
    item_counts = {
        genre: sum(genre in (features or []) for features in catalog.values())
        for genre in awkward.GENRES[:2]
    }
    assert (
        dict(rows(publish.read_published(spark, output, "ignored_features")))
        == item_counts
    )


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(
    spark, awkward_dir, output, stop_before_commit
):
    def run_job(**kwargs):
        return resumable.ResumableRun(spark, output).run(
            MOVIES.path(awkward_dir), **kwargs
        )

    assert run_job(shards=4, stop_after=1) == [0]
    stop_before_commit("recs")
    with pytest.raises(InterruptedError):
        run_job(shards=4)
    with pytest.raises(RuntimeError, match="not finished"):
        resumable.ResumableRun(spark, output).read()
    assert run_job(shards=9) == [1, 2, 3]
    assert run_job(shards=4) == []
    assert_same_rows(
        resumable.ResumableRun(spark, output).read(),
        sql_rows(awkward_dir, jobs.STORED_RECS_SQL),
    )


def test_every_feed_line_is_either_loaded_or_quarantined(spark, awkward_dir, output):
    raw_lines = dict(sql_rows(awkward_dir, "SELECT * FROM movie_feed"))
    for _ in range(2):
        lines = rows(ingest.ingest_feed(spark, FEED.path(awkward_dir), output))
    loaded = [
        (item_id, features)
        for _, status, item_id, features in lines
        if status == "loaded"
    ]
    rejected = [
        (line_id, raw_lines[line_id], status)
        for line_id, status, *_ in lines
        if status != "loaded"
    ]
    assert_same_rows(spark.read.parquet(f"{output}/catalog"), loaded)
    assert_same_rows(spark.read.parquet(f"{output}/quarantine"), rejected)


def test_import_writes_entries_and_quarantines_malformed_lines(
    spark, awkward_dir, output
):
    ingest.import_lines(spark, AFFILIATE_LINES.path(awkward_dir), output)
    assert_same_rows(
        spark.read.parquet(f"{output}/entries"), [(0, 1, 10, 11, -1), (0, 2, 10, 1, 2)]
    )
    assert_same_rows(spark.read.parquet(f"{output}/quarantine"), [(2, "x"), (3, None)])


def test_merge_aliases_is_idempotent(spark, awkward_dir, movies_path, output):
    names_path = FEATURE_NAMES.path(awkward_dir)
    first_run = rows(
        curate.merge_aliases(spark, movies_path, names_path, f"{output}/first")
    )
    second_run = curate.merge_aliases(
        spark, f"{output}/first/catalog", names_path, f"{output}/second"
    )
    assert any(replaced for *_, replaced in first_run)
    assert_same_rows(
        second_run, [(item_id, features, 0) for item_id, features, _ in first_run]
    )
    assert all(
        canonical < alias
        for alias, canonical in rows(spark.read.parquet(f"{output}/first/mapping"))
    )


def test_merge_handles_out_of_order_interrupted_and_redelivered_batches(
    spark, awkward_dir, output, stop_before_commit
):
    catalog = incremental.StoredCatalog(output, MOVIES.load(spark, awkward_dir))
    earlier_batch, later_batch = incremental.split_by_arrival(
        CHANGES.load(spark, awkward_dir), 2
    )
    catalog.merge(later_batch)
    committed_rows = rows(catalog.read())
    stop_before_commit("catalog")
    with pytest.raises(InterruptedError):
        catalog.merge(earlier_batch)
    assert_same_rows(catalog.read(), committed_rows)

    for batch in (earlier_batch, earlier_batch, later_batch):
        catalog.merge(batch)
    assert catalog.table.versions() == [0, 1, 2]
    assert_same_rows(catalog.read(), sql_rows(awkward_dir, jobs.CHANGED_CATALOG_SQL))


def test_interrupted_refresh_reports_diff_exactly_once(
    spark, awkward_dir, output, stop_before_commit
):
    def refresh():
        return incremental.refresh_lists(
            spark, MOVIES.path(awkward_dir), CHANGES.path(awkward_dir), output
        )

    stored_recs = incremental.StoredLists(
        output, incremental.StoredCatalog(output, MOVIES.load(spark, awkward_dir))
    )
    stop_before_commit("recommendations")
    with pytest.raises(InterruptedError):
        refresh()
    assert_same_rows(refresh(), sql_rows(awkward_dir, jobs.LIST_DIFFERENCES_SQL))
    assert rows(refresh()) == []
    assert_same_rows(
        stored_recs.read(), sql_rows(awkward_dir, streams.FINAL_TOP_TEN_SQL)
    )
