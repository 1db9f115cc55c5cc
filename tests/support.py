"""Helpers for building small inputs and comparing results."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurerec.plans.settings import GATHER_ROWS, HOT_HOLDERS, TILE_ROWS
from featurerec.sources.tables import CATALOG_SCHEMA

TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}

# Config overrides that make small inputs use the query plans intended for large or skewed data.
CONFIG_PROFILES = {
    "listed": {"spark.sql.session.timeZone": "Pacific/Auckland"},
    "cohorts": {
        HOT_HOLDERS: "6",
        TILE_ROWS: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "parts": {HOT_HOLDERS: "1"},
    "scattered": {GATHER_ROWS: "20"},
}


def create_session(spark, profile):
    session = spark.newSession()
    for key, value in CONFIG_PROFILES[profile].items():
        session.conf.set(key, value)
    return session


def create_arrow_table(records, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in records],
        arrow_schema,
    )


def table(spark, records, schema):
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_catalog_df(spark, features_by_item):
    return table(spark, list(features_by_item.items()), CATALOG_SCHEMA)


def generate_dense_catalog(size=300):
    """Generate a catalog with about 60 items per shared feature, spread across all ranks.

    Some feature lists are long enough for a shared feature to lower the score.
    """
    rng, catalog = random.Random(7), {}
    for item_id in range(size):
        unique = [1000 * (item_id + 1) + i for i in range(12)]
        shared = rng.sample(range(6), 2 if item_id % 5 == 0 else 1)
        catalog[item_id] = rng.sample([*shared, *unique[:3]], len(shared) + 3) + (
            [*unique[3:], 9] if item_id < 25 else []
        )
    return catalog


def rows(df):
    """Collect a DataFrame as a list of tuples, converting structs to tuples too."""
    return [_normalize_value(record) for record in df.toArrow().to_pylist()]


def sql_result(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        relation = connection.sql(query)
        return list(relation.columns), [
            _normalize_value(record) for record in relation.fetchall()
        ]


def sql_rows(data_dir, query):
    return sql_result(data_dir, query)[1]


def read_catalog(data_dir):
    return dict(sql_rows(data_dir, "SELECT DISTINCT item_id, features FROM movies"))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Floating-point values may differ by the relative ``tolerance``."""
    actual, expected = (
        sorted(
            rows(dataset) if isinstance(dataset, DataFrame) else dataset,
            key=lambda row: repr(_mask_floats(row)),
        )
        for dataset in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _mask_floats(actual_row) == _mask_floats(
            expected_row
        ), f"found {actual_row}, wanted {expected_row}"
        float_pairs = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if isinstance(a, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=tolerance) for a, b in float_pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def submit_test_cases(request, run_case):
    """Submit ``run_case`` to a thread pool with the parameters of each selected test that uses the requesting fixture.

    Planning dominates the runtime of small queries, so they benefit from running concurrently.
    Return the futures keyed by test node ID.
    """
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return {
        test.nodeid: pool.submit(run_case, **test.callspec.params) for test in tests
    }


def _mask_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return type(value)(map(_normalize_value, value))
    return value
