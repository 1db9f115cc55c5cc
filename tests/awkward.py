"""A small synthetic dataset that covers data skew and edge cases.

One genre appears in over a third of the movies, and one viewer and one movie each account for a third of every log.
It includes negative and 64-bit ids, duplicate rows, and arrays that are null, empty, long or contain duplicates.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from featurerec.sources import tables
from tests.support import create_arrow_table

GENRES = [1, 2, -3, 2**40]
BLOCKBUSTER = 7
BUSY_VIEWER = 1
UNKNOWN_MOVIE = 999_999
_START = datetime(2025, 4, 13, 20, tzinfo=UTC)


def random_feature_list(rng):
    length = rng.choice([5] * 12 + [0, 1, 2, 3, 4, 7, 12, 18])
    features = [10 + int(250 * rng.random() ** 2) for _ in range(length)]
    for genre, probability in zip(GENRES, [0.4, 0.3, 0.1, 0.1], strict=True):
        if features and rng.random() < probability:
            features[rng.randrange(length)] = genre
    if features and rng.random() < 0.1:
        features[rng.randrange(length)] = rng.choice([None, features[0]])
    return None if rng.random() < 0.03 else features


def catalog(seed=1, size=130):
    rng = random.Random(seed)
    movies = {
        3 * index + rng.choice([0, 0, 0, -900, 2**33]): random_feature_list(rng)
        for index in range(size)
    }
    movies[BLOCKBUSTER] = [1, 10, 11, 2, 12]
    movies |= {1000 + index: [2, 1, 500, 501, 502] for index in range(20)}
    movies |= {
        1100: [1, 2, 502, 501, 500],
        1101: [2, 1, 500, 501, 503],
        1102: [2, 1, 500, *range(510, 520), 501],
    }
    movies |= {2000 - index: [600 + index, 601 + index] for index in range(6)}
    return movies | {
        3000: [700, 701, 702, 703, 704],
        3001: [None],
        3002: [],
        3003: None,
    }


def records():
    """Generate the rows for every source table."""
    rng = random.Random(5)
    movies = catalog()
    features = sorted(
        {
            feature
            for values in movies.values()
            for feature in values or []
            if feature is not None
        }
    )

    def or_null(value):
        return None if rng.random() < 0.04 else value

    def random_movie():
        return (
            BLOCKBUSTER
            if rng.random() < 1 / 3
            else rng.choice([*movies, UNKNOWN_MOVIE])
        )

    def random_viewer():
        return BUSY_VIEWER if rng.random() < 1 / 3 else rng.randrange(2, 60)

    def random_time():
        return _START + timedelta(
            minutes=30 * rng.randrange(24), microseconds=rng.choice([0, 0, 1])
        )

    def add_arrival_delay(event_time):
        return event_time + timedelta(
            seconds=rng.choice([3, 3, 3, 3, 24 * 3600, 24 * 3600 + 1])
        )

    def make_change(change_id):
        item_id = random_movie() if change_id % 4 else 5000 + rng.randrange(20)
        event_time = random_time()
        item_features = (
            movies.get(item_id) if rng.random() < 0.3 else random_feature_list(rng)
        )
        return (
            change_id,
            item_id,
            rng.random() < 0.2,
            item_features,
            event_time,
            add_arrival_delay(event_time),
        )

    def make_like(like_id):
        liked_at = random_time()
        return (
            like_id,
            or_null(random_viewer()),
            or_null(random_movie()),
            or_null(liked_at),
            add_arrival_delay(liked_at),
        )

    def make_impression(impression_id):
        entity_ids = (
            or_null(random_viewer()),
            or_null(random_movie()),
            or_null(random_movie()),
        )
        return (
            impression_id,
            *entity_ids,
            or_null(rng.randint(1, 3)),
            random_time(),
            or_null(rng.random() < 0.3),
        )

    def make_picks():
        scores = [5, 9, -2, 2**63 - 1, -(2**63)]
        return [
            or_null((or_null(random_movie()), or_null(rng.choice(scores))))
            for _ in range(rng.randrange(5))
        ]

    def make_feed_line():
        return json.dumps(
            {"features": random_feature_list(rng), "item_id": or_null(random_movie())}
        )[: rng.randint(0, 500)]

    def add_duplicates(originals):
        return originals + rng.sample(originals, len(originals) // 10)

    titles = [None, "", "Ünïcode", "Plain"]
    years = [None, 0, -4, 2**31 - 1, *range(2008, 2026)]
    kinds = ["actor", " Actor ", "director", "GENRE", "", "  ", None]
    names = [
        "Zoé  Ray",
        "zoé\tray ",
        "Zoe Ray",
        "",
        " ",
        None,
        *(f"Person {number}" for number in range(90)),
    ]
    quantities = [1.0, 2.9, -2.9, 40.0, float("nan"), float("inf"), None]
    return {
        tables.MOVIES: add_duplicates(
            [
                (*entry, rng.choice(titles), rng.choice(years))
                for entry in movies.items()
            ]
        ),
        tables.FEATURE_NAMES: [
            (feature, rng.choice(kinds), rng.choice(names))
            for feature in [*features[3:], 9]
        ],
        tables.CREDITS: add_duplicates(
            [
                (
                    or_null(random_movie()),
                    or_null(rng.choice([*features, *[1] * 99])),
                    or_null(rng.randint(-1, 6)),
                )
                for _ in range(900)
            ]
        ),
        tables.CHANGES: add_duplicates(
            [make_change(change_id) for change_id in range(120)]
        ),
        tables.FEED: [(line_id, make_feed_line()) for line_id in range(60)],
        tables.PAIR_REQUESTS: add_duplicates(
            [
                (request_id, or_null(random_movie()), or_null(random_movie()))
                for request_id in range(200)
            ]
        ),
        tables.RANK_PROBES: [
            (or_null(random_movie()), or_null(rng.choice([*GENRES, 10, 11])))
            for _ in range(200)
        ],
        tables.EDITOR_PICKS: add_duplicates(
            [
                (list_id, or_null(random_movie()), or_null(make_picks()))
                for list_id in range(60)
            ]
        ),
        tables.AFFILIATE_LINES: list(
            enumerate(
                ["0000000A => [0000000b=-1, 00000001=2]", "0000000a => []", "x", None]
            )
        ),
        tables.LIKES: add_duplicates([make_like(like_id) for like_id in range(700)]),
        tables.IMPRESSIONS: add_duplicates(
            [make_impression(impression_id) for impression_id in range(600)]
        ),
        tables.LINE_ITEMS: [
            (
                or_null(random_movie()),
                or_null(rng.choice([*range(60), *[1] * 30])),
                rng.choice(quantities),
            )
            for _ in range(1500)
        ],
    }


def write_tables(data_dir, records_by_source=None):
    for source, source_records in (records_by_source or records()).items():
        pq.write_table(
            create_arrow_table(source_records, source.schema), source.path(data_dir)
        )
