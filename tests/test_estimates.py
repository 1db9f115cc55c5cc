"""Tests for approximate queries and weighted sampling, compared with exact results."""

from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from featurerec.queries import recommendations, reports, steps
from featurerec.queries.common import WITH_CATALOG
from featurerec.recommenders.sampling import sample_recommendations
from featurerec.sources.tables import CATALOG_SCHEMA, MOVIES
from tests import awkward, brute_force
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_catalog_df,
    rows,
    create_session,
    sql_rows,
)

AUDIENCES_SQL = f"""{WITH_CATALOG},
    dated AS (
        SELECT viewer_id, item_id,
               unnest(['all', strftime(date_trunc('week', make_timestamp(epoch_us(liked_at))), '%Y-%m-%d')]) AS period
        FROM viewer_likes WHERE COLUMNS(*) IS NOT NULL)
    SELECT feature_id, period, count(DISTINCT viewer_id) FROM dated JOIN postings USING (item_id) GROUP BY ALL"""


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (reports.approx_related_counts, steps.RELATED_COUNTS_SQL),
        (reports.approx_feature_audience, AUDIENCES_SQL),
    ],
    ids=["related counts", "feature audience"],
)
def test_approx_counts_are_within_tolerance(
    spark, sample_data, awkward_dir, query, exact_sql
):
    for data_dir in (awkward_dir, str(sample_data / "sf0.1")):
        estimates = {
            row[:-1]: row[-1]
            for row in rows(query(create_session(spark, "listed"), data_dir))
        }
        exact = {row[:-1]: row[-1] for row in sql_rows(data_dir, exact_sql)}
        assert estimates.keys() == exact.keys()
        errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
        assert sum(
            error <= max(0.05 * count, 2) for error, count in errors
        ) >= 0.95 * len(errors)
        assert all(error <= max(0.25 * count, 5) for error, count in errors)


def test_approx_top_ten_has_exact_scores_and_high_recall(hot_spark, awkward_dir):
    exact_recs = brute_force.lists(awkward.catalog())
    approx_recs = defaultdict(list)
    result = rows(recommendations.approx_top_recommendations(hot_spark, awkward_dir))
    for item, other, score, _ in result:
        approx_recs[item].append((other, score))
    expected = {
        item: [rec for rec in recs if rec in approx_recs[item]]
        for item, recs in exact_recs.items()
    }
    assert_same_rows(result, brute_force.list_rows(expected))
    assert all(
        len(approx_recs[item]) == len(recs[:10]) for item, recs in exact_recs.items()
    )
    assert sum(
        score >= exact_recs[item][:10][-1][1] for item, _, score, _ in result
    ) >= 0.98 * len(result)


def test_approx_top_ten_searches_beyond_penalized_leading_candidates(spark, tmp_path):
    def unique_features(item):
        return [1000 * (item + 1) + offset for offset in range(7)]

    catalog = {
        item: [1, *unique_features(item), 2 + item % 20] for item in range(11, 7000)
    }
    catalog |= {item: [1, *unique_features(item), *range(2, 22)] for item in range(11)}
    pq.write_table(
        create_arrow_table(catalog.items(), CATALOG_SCHEMA), MOVIES.path(str(tmp_path))
    )
    result = recommendations.approx_top_recommendations(spark, str(tmp_path))
    assert rows(result.where("item_id >= 11").groupBy("score").count()) == [
        (13, 69_890)
    ]


def test_samples_are_distinct_positive_and_deterministic_across_plans(spark):
    session = create_session(spark, "listed")
    catalog = create_catalog_df(session, awkward.catalog())
    samples = defaultdict(dict)
    result = rows(sample_recommendations(catalog))
    for item, draw, other, score in result:
        samples[item][draw] = (other, score)
    for item, recs in brute_force.lists(awkward.catalog()).items():
        positive_recs = {rec for rec in recs if rec[1] > 0}
        assert sorted(samples[item]) == [1, 2, 3][: len(positive_recs)]
        assert len(positive_recs.intersection(samples[item].values())) == len(
            samples[item]
        )

    session.conf.set("spark.sql.shuffle.partitions", "5")
    assert_same_rows(sample_recommendations(catalog.repartition(4)), result)
    with_unrelated_items = awkward.catalog() | {
        item: [-77] for item in range(50_000, 50_200)
    }
    for regime in ("cohorts", "parts"):
        resampled = sample_recommendations(
            create_catalog_df(create_session(spark, regime), with_unrelated_items)
        )
        assert_same_rows(resampled.where("item_id NOT BETWEEN 50000 AND 50200"), result)


def test_sampling_probability_is_proportional_to_score(spark):
    # Build many disjoint copies of a small catalog. A low-ranked shared feature cancels most of movie 3's score.
    template = [
        [1, 2, 3, 4, 5, *range(10, 15), 6],
        [1, 2, 3],
        [20, 21, 22, 23, 5],
        [1, *range(30, 38), 6],
        [40, 41, 1],
    ]
    template += [[*range(50 + 14 * filler, 64 + 14 * filler), 1] for filler in range(6)]
    copies = 1500
    catalog = {
        100 * copy + movie: [1000 * copy + feature for feature in features]
        for copy in range(copies)
        for movie, features in enumerate(template)
    }
    scores = {
        other: score
        for other, score in brute_force.full_list(dict(enumerate(template)), 0)
        if score > 0
    }
    probabilities = Counter()
    for order in permutations(scores, 3):
        prob = 1.0
        for i, other in enumerate(order):
            prob *= scores[other] / sum(
                score
                for candidate, score in scores.items()
                if candidate not in order[:i]
            )
        probabilities.update(dict.fromkeys(enumerate(order, 1), prob))

    result = sample_recommendations(create_catalog_df(spark, catalog)).where(
        "item_id % 100 = 0"
    )
    counts = Counter((draw, other % 100) for _, draw, other, _ in rows(result))
    assert counts.keys() == probabilities.keys()
    for outcome, prob in probabilities.items():
        assert counts[outcome] == pytest.approx(
            copies * prob, abs=4 * (copies * prob * (1 - prob)) ** 0.5
        )
