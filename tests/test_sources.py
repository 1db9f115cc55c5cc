"""Tests for catalog generation, the two text formats, and atomic table writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import featurerec as fr
from featurerec.plans.settings import TABLE_BUCKETS
from featurerec.sources.feed import parse_feed, resolve_feed
from featurerec.sources.store import TOMBSTONE, KeyedTable, Table
from featurerec.sources.tables import FEED
from tests.support import assert_same_rows, rows, table

PRICES_SCHEMA = "id long, price long"


def create_feed_df(spark, lines):
    return table(spark, list(enumerate(lines)), FEED.schema)


def test_feed_lines_get_first_matching_status(spark):
    # Synthetic feed lines, most of them intentionally invalid.
    expected_statuses = {
        '{"item_id": 1, "features": [1, 2, 3, 4, 5]}': "superseded",
        ' {"title": 7, "features": [5,4,3,2,1], "x": {"item_id": "a"}, "item_id": 1, "damaged": "no"} ': "loaded",
        '{"item_id": 1, "features": [1, 2, 3, 4, null]}': "bad_features",
        '{"item_id": 2, "features": [1, 1, 2, 3, 4, 5]}': "bad_features",
        '{"item_id": -9223372036854775808}': "bad_features",
        '{"Item_Id": 3, "features": [1, 2, 3, 4, 5]}': "no_id",
        "{}": "no_id",
        '{"item_id": "3"}': "malformed",
        '{"item_id": ""}': "malformed",
        '{"item_id": 3.0}': "malformed",
        '{"item_id": 03}': "malformed",
        '{"item_id": true}': "malformed",
        '{"item_id": 9223372036854775808}': "malformed",
        '{"item_id": 3, "features": [1, "2"]}': "malformed",
        '{"item_id": 3, "features": [[1]]}': "malformed",
        '{"item_id": 3, "features": {}}': "malformed",
        '{"item_id": 3, "features": 1}': "malformed",
        '{"item_id": 3, "title": NaN}': "malformed",
        "{'item_id': 3}": "malformed",
        '{"item_id": 3} and more': "malformed",
        '{"item_id": 3}}': "malformed",
        '{"item_id": 3}]': "malformed",
        '{"item_id": 3}, "extra": 1': "malformed",
        '{"item_id": 3}{"item_id": 4}': "malformed",
        '[{"item_id": 3}]': "malformed",
        '{"item_id": 3': "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
    }
    resolved_df = resolve_feed(parse_feed(create_feed_df(spark, expected_statuses)))
    assert dict(rows(resolved_df.select("line", "status"))) == expected_statuses
    assert rows(
        resolved_df.where("status = 'malformed'")
        .select("item_id", "features")
        .distinct()
    ) == [(None, None)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    prices = Table(spark, str(tmp_path), PRICES_SCHEMA)
    assert rows(prices.read()) == []
    prices.replace(table(spark, [(1, 10)], PRICES_SCHEMA))
    failing_df = spark.range(9).withColumn(
        "price", F.when(F.col("id") < 8, 0).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        prices.replace(failing_df)
    assert rows(prices.read()) == [(1, 10)]
    prices.replace(table(spark, [(2, 20)], PRICES_SCHEMA))
    assert rows(prices.read()) == [(2, 20)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    prices = Table(spark, str(tmp_path), PRICES_SCHEMA)
    for version, price in ((1, 10), (2, 20), (2, 21)):
        prices.append(table(spark, [(version, price)], PRICES_SCHEMA), version)
    assert_same_rows(prices.read(), [(1, 10), (2, 20)])
    assert rows(prices.added_after(1)) == [(2, 20)]


def test_keyed_table_compaction_preserves_all_versions(spark, tmp_path):
    prices = KeyedTable(spark, str(tmp_path), PRICES_SCHEMA, ["id"], compact_after=2)
    batches = [
        [(1, 10), (2, 20)],
        [(1, 11), (3, 30)],
        [(2, None)],
        [(2, 22), (3, None), (9, None)],
    ]
    for changes in batches:
        prices.merge(
            table(spark, changes, PRICES_SCHEMA).withColumn(
                TOMBSTONE, F.isnull("price")
            )
        )
    assert list(tmp_path.glob("*.whole"))
    snapshots = [dict(rows(prices.read(version))) for version in prices.versions()]
    assert snapshots == [
        {1: 10, 2: 20},
        {1: 11, 2: 20, 3: 30},
        {1: 11, 3: 30},
        {1: 11, 2: 22},
    ]
    keys_df = table(spark, [(2,), (2,), (3,)], "id long")
    assert [sorted(rows(prices.read(version, keys_df))) for version in (1, 3)] == [
        [(2, 20), (3, 30)],
        [(2, 22)],
    ]


def test_appends_are_compacted_into_few_directories(spark, tmp_path):
    prices = Table(
        spark, str(tmp_path), PRICES_SCHEMA, F.col("id") % 2, compact_after=3
    )
    for version in range(10):
        prices.append(table(spark, [(version, 10 * version)], PRICES_SCHEMA))
    input_dirs = {Path(path).parents[1].name for path in prices.read().inputFiles()}
    assert input_dirs == {"0000000008.tier2", "0000000009.part"}
    assert_same_rows(prices.read(), [(version, 10 * version) for version in range(10)])
    assert_same_rows(
        prices.read(as_of=4, among=spark.range(1)), [(0, 0), (2, 20), (4, 40)]
    )


def test_small_merges_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TABLE_BUCKETS, "8")
    initial_df = session.range(20_000).withColumn("price", F.xxhash64("id"))
    KeyedTable(session, str(tmp_path), PRICES_SCHEMA, ["id"]).replace(initial_df)

    prices = KeyedTable(spark, str(tmp_path), PRICES_SCHEMA, ["id"], compact_after=2)
    for changes in ([(5, 50), (6, 60)], [(5, 51), (6, None)]):
        prices.merge(
            table(spark, changes, PRICES_SCHEMA).withColumn(
                TOMBSTONE, F.isnull("price")
            )
        )
    result_df = prices.read(among=table(spark, [(5,)], "id int"))
    assert sorted(Path(path).parents[1].name for path in result_df.inputFiles()) == [
        "0000000000.whole",
        "0000000002.tier1",
    ]
    assert rows(result_df) == [(5, 51)]
    assert prices.read().count() == 19_999
