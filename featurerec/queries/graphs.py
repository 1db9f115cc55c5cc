"""Queries on the shared-feature and top-N recommendation graphs."""

from pyspark.sql import DataFrame, SparkSession

from featurerec.functions.lists import LIST_LENGTH
from featurerec.graph import browsing, communities, components, walks
from featurerec.operators.recommend import top_recommendations
from featurerec.queries.common import (
    WITH_CATALOG,
    movie_catalog,
    movie_postings,
    position_sql,
    top_ten,
)
from featurerec.recommenders.viewers import most_liked
from featurerec.sources.tables import LIKES


def related_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the recommendation graph."""
    return components.related_components(movie_catalog(spark, data_dir))


def franchise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies transitively linked by very high mutual scores, such as sequels, remakes and near-duplicates."""
    return components.franchise_clusters(movie_postings(spark, data_dir))


def recommendation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the top-10 recommendation graph."""
    return walks.pagerank(movie_catalog(spark, data_dir), top_ten(spark, data_dir))


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the five titles outside its top 10 most visited by a three-hop random walk."""
    return walks.discoveries(top_ten(spark, data_dir))


DISCOVERIES_SQL = f"""{WITH_CATALOG},
    steps AS (
        SELECT item_id, other_id, score / sum(score) OVER (PARTITION BY item_id) AS chance
        FROM top_ten WHERE score > 0),
    walks AS (
        SELECT *, 1 AS hops FROM steps
        UNION ALL
        SELECT w.item_id, s.other_id, w.chance * s.chance, hops + 1
        FROM walks w JOIN steps s ON s.item_id = w.other_id WHERE hops < 3),
    reached AS (SELECT item_id, other_id, sum(chance) AS reach FROM walks GROUP BY ALL)
    SELECT *, {position_sql(order="round(reach, 9) DESC, other_id")}
    FROM reached ANTI JOIN top_ten USING (item_id, other_id) WHERE item_id <> other_id QUALIFY position <= 5"""


def browse_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance, in clicks, from the 10 most liked movies to every other movie."""
    catalog = movie_catalog(spark, data_dir)
    seed_items = most_liked(catalog, LIKES.load(spark, data_dir), LIST_LENGTH)
    return browsing.browse_distance(catalog, top_ten(spark, data_dir), seed_items)


def recommendation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the top-10 graph using 10 iterations of label propagation."""
    return communities.propagate_labels(
        movie_catalog(spark, data_dir), top_ten(spark, data_dir)
    )


def autoplay_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cycles formed by always following each movie's top recommendation."""
    return browsing.autoplay_loops(
        top_recommendations(movie_catalog(spark, data_dir), length=1)
    )
