"""Test boundary conditions against hand-computed rows: exact gaps, inclusive limits and timestamp ties."""

from datetime import UTC, datetime, timedelta

import pytest

from featurerec.queries import jobs, recommendations, reports, streams
from featurerec.sources.tables import CHANGES, IMPRESSIONS, LIKES, MOVIES
from tests import awkward
from tests.support import assert_same_rows, rows, submit_test_cases


def timestamp_at(minutes, microseconds=0):
    return datetime(2025, 3, 3, 23, tzinfo=UTC) + timedelta(
        minutes=minutes, microseconds=microseconds
    )


RECEIVED_AT = timestamp_at(500)
TABLES = {
    MOVIES: [
        (1, [1, 2], None, None),
        (2, [1], None, None),
        (3, [2], None, None),
        (4, [9], None, None),
    ],
    CHANGES: [
        # The first two changes to movie 2 share a timestamp, so the higher ID wins. The third is a no-op.
        (11, 2, False, [2], timestamp_at(0), RECEIVED_AT),
        (10, 2, True, None, timestamp_at(0), RECEIVED_AT),
        (12, 2, False, [2], timestamp_at(10), RECEIVED_AT),
        (13, 2, True, None, timestamp_at(20), RECEIVED_AT),
        (14, 5, False, [1], timestamp_at(0), RECEIVED_AT),
    ],
    LIKES: [
        # The gaps between likes are exactly 30 minutes, then 30 minutes plus one microsecond.
        (1, 7, 1, timestamp_at(30), RECEIVED_AT),
        (2, 7, 2, timestamp_at(60), RECEIVED_AT),
        (3, 7, 4, timestamp_at(90, 1), RECEIVED_AT),
        (4, 8, 1, timestamp_at(60), RECEIVED_AT),
    ],
    IMPRESSIONS: [
        # Impressions 20 and 21 tie exactly one hour before like 2. Impressions 22 and 23 miss the attribution
        # windows of likes 1 and 4 by one microsecond, and impression 24 has the same timestamp as like 3.
        (20, 7, 3, 2, 1, timestamp_at(0), None),
        (21, 7, 1, 2, 1, timestamp_at(0), None),
        (22, 7, 2, 1, 1, timestamp_at(30, 1), None),
        (23, 8, 2, 1, 1, timestamp_at(0, -1), None),
        (24, 7, 1, 4, 1, timestamp_at(90, 1), None),
    ],
}
EXPECTED_ROWS = {
    jobs.catalog_history: [
        (1, 1, [1, 2], None, None),
        (2, 1, [1], None, timestamp_at(0)),
        (2, 2, [2], timestamp_at(0), timestamp_at(20)),
        (3, 1, [2], None, None),
        (4, 1, [9], None, None),
        (5, 1, [1], timestamp_at(0), None),
    ],
    reports.score_impressions_as_of: [
        (20, 13),
        (21, 10),
        (22, None),
        (23, 13),
        (24, 0),
    ],
    reports.evaluate_next_like: [(cutoff, 2, 1, 0.5, 0.5) for cutoff in (1, 5, 10, 50)],
    recommendations.place_new_movies: [(5, 1, 13, 2), (5, 2, 13, 2)],
    recommendations.blend_with_co_likes: [
        (1, 2, 13, 22, 1),
        (1, 4, 0, 22, 2),
        (1, 3, 10, 0, 3),
        (2, 4, 0, 45, 1),
        (2, 1, 13, 22, 2),
        (3, 1, 12, 0, 1),
        (4, 2, 0, 45, 1),
        (4, 1, 0, 22, 2),
    ],
    streams.stream_session_recommendations: [
        (7, timestamp_at(30), timestamp_at(60), 2, 3),
        (7, timestamp_at(90, 1), timestamp_at(90, 1), 1, None),
        (8, timestamp_at(60), timestamp_at(60), 1, 2),
    ],
    streams.stream_attribute_likes: [(2, 21, 1, 2, 13), (3, 24, 1, 4, 0)],
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    awkward.write_tables(data_dir, TABLES)
    return submit_test_cases(
        request, lambda query: rows(query(spark.newSession(), data_dir))
    )


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows_at_boundaries(request, worked_results, query):
    assert_same_rows(worked_results[request.node.nodeid].result(), EXPECTED_ROWS[query])
