"""Shared query inputs, as Spark DataFrames and SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from featurerec.functions.features import KEY_FEATURES
from featurerec.operators.catalog import feature_postings, load_catalog
from featurerec.operators.recommend import top_recommendations
from featurerec.sources.generate import DEFAULT_FEATURES, DEFAULT_ITEMS
from featurerec.sources.tables import MOVIES


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalog from ``data_dir``."""
    return load_catalog(MOVIES.load(spark, data_dir))


def movie_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature postings for the catalog in ``data_dir``."""
    return feature_postings(movie_catalog(spark, data_dir))


def top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recommendations per movie for the catalog in ``data_dir``."""
    return top_recommendations(movie_catalog(spark, data_dir))


def synthetic_catalog_size(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Return the feature and movie counts that scale the default synthetic catalog to match ``data_dir``."""
    num_movies = MOVIES.load(spark, data_dir).select("item_id").distinct().count()
    return max(num_movies * DEFAULT_FEATURES // DEFAULT_ITEMS, KEY_FEATURES), num_movies


POINTS = "(15 - 2 * a.feature_rank - abs(a.feature_rank - b.feature_rank))"
ENTRIES = "list({'other_id': other_id, 'score': score} ORDER BY score DESC, other_id)"


def postings_sql(catalog_table: str, key_cols: str = "item_id") -> str:
    """Build a query that explodes ``catalog_table`` into feature postings."""
    return f"""
        SELECT {key_cols}, feature_id, max(place)::INT AS feature_rank
        FROM (SELECT {key_cols}, unnest(features) AS feature_id, generate_subscripts(features, 1) AS place
              FROM {catalog_table})
        WHERE feature_id IS NOT NULL GROUP BY ALL"""


def position_sql(
    partition_cols: str = "item_id", order: str = "score DESC, other_id"
) -> str:
    """Build a ``row_number()`` window expression aliased as ``position``."""
    return f"row_number() OVER (PARTITION BY {partition_cols} ORDER BY {order})::INT AS position"


def lists_sql(postings_table: str, points_expr: str = POINTS) -> str:
    """Build a query for the full recommendation lists by self-joining ``postings_table`` as ``a`` and ``b``."""
    return f"""
        SELECT *, {position_sql()}
        FROM (SELECT a.item_id, b.item_id AS other_id, sum({points_expr})::BIGINT AS score
              FROM {postings_table} a JOIN {postings_table} b ON a.feature_id = b.feature_id AND a.item_id <> b.item_id
              GROUP BY ALL)"""


def lines_sql(recs_table: str) -> str:
    """Build a query that formats ``recs_table`` as text lines."""
    return f"""
        SELECT item_id, printf('%08x => [%s]', item_id::BIT::UBIGINT, coalesce(array_to_string(
            [printf('%08x=%d', rec.other_id::BIT::UBIGINT, rec.score) FOR rec IN recs], ','), '')) AS value
        FROM {recs_table}"""


def pair_score_sql(item_col: str, other_col: str) -> str:
    """Build a pair score expression that is null if either ID is unknown. Requires the ``WITH_CATALOG`` CTEs."""
    return f"""
        CASE WHEN {item_col} IN (SELECT item_id FROM catalog) AND {other_col} IN (SELECT item_id FROM catalog)
        THEN (SELECT coalesce(sum({POINTS}), 0)::BIGINT FROM postings a JOIN postings b USING (feature_id)
              WHERE a.item_id = {item_col} AND b.item_id = {other_col}) END"""


def latest_changes_sql(changes_table: str = "movie_changes") -> str:
    """Build a query for the latest change record per movie."""
    return f"""
        SELECT * FROM {changes_table}
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1"""


def changed_catalog_sql(changes_table: str = "movie_changes") -> str:
    """Build a query for ``item_id, features, change_id`` after applying ``changes_table`` to the catalog."""
    return f"""
        SELECT item_id, features, change_id FROM ({latest_changes_sql(changes_table)}) WHERE NOT deleted
        UNION ALL
        SELECT DISTINCT item_id, features, NULL FROM movies ANTI JOIN {changes_table} USING (item_id)"""


WITH_CATALOG = f"""
    WITH RECURSIVE catalog AS (SELECT DISTINCT * FROM movies),
    postings AS ({postings_sql("catalog")}),
    matches AS (
        SELECT a.item_id, b.item_id AS other_id, a.feature_id, a.feature_rank AS item_rank,
               b.feature_rank AS other_rank, {POINTS}::BIGINT AS points
        FROM postings a JOIN postings b ON a.feature_id = b.feature_id AND a.item_id <> b.item_id),
    lists AS ({lists_sql("postings")}),
    top_ten AS (SELECT * FROM lists WHERE position <= 10)"""

WITH_LIKES = f"""{WITH_CATALOG},
    liked AS (
        SELECT DISTINCT viewer_id, item_id FROM viewer_likes
        WHERE viewer_id IS NOT NULL AND item_id IS NOT NULL),
    audiences AS (
        SELECT item_id, count(viewer_id) AS audience FROM catalog LEFT JOIN liked USING (item_id)
        GROUP BY ALL),
    tastes AS (
        SELECT *, {position_sql("viewer_id", "weight DESC, feature_id")}
        FROM (SELECT viewer_id, feature_id, sum(6 - feature_rank)::BIGINT AS weight
              FROM liked JOIN postings USING (item_id) WHERE feature_rank <= 5 GROUP BY ALL)
        QUALIFY position <= 5)"""
