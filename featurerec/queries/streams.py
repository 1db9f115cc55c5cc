"""Queries that run each streaming job until it has consumed the event logs in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurerec.plans.scratch import new_scratch_path
from featurerec.queries.common import (
    POINTS,
    WITH_CATALOG,
    WITH_LIKES,
    changed_catalog_sql,
    lists_sql,
    pair_score_sql,
    position_sql,
    postings_sql,
)
from featurerec.sources.tables import MOVIES
from featurerec.streaming.attribution import Attribution
from featurerec.streaming.edits import (
    CatalogUpserts,
    EditMatches,
    IndexUpdates,
    ListRefreshes,
)
from featurerec.streaming.job import StreamJob
from featurerec.streaming.likes import (
    LikeRecommendations,
    TasteProfiles,
    TrendingFeatures,
)
from featurerec.streaming.visits import ViewerSessions

_WITH_FINAL_POSTINGS = (
    f"WITH final AS ({changed_catalog_sql()}), postings AS ({postings_sql('final')})"
)


def _run_to_completion(
    new_job: Callable[[str, DataFrame], StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = new_job(new_scratch_path(spark, "stream"), MOVIES.load(spark, data_dir))
    return job.drain(*(log.stream(spark, log.path(data_dir)) for log in job.logs))


def stream_catalog_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying all deletes and valid upserts."""
    return _run_to_completion(CatalogUpserts, spark, data_dir)


ACCEPTED_CATALOG_SQL = f"""
    WITH accepted AS (
        SELECT * FROM movie_changes WHERE deleted OR (len(features) = 5 AND list_unique(features) = 5))
    {changed_catalog_sql("accepted")}"""


def stream_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverted index after applying all catalog changes."""
    return _run_to_completion(IndexUpdates, spark, data_dir)


FINAL_INDEX_SQL = f"""{_WITH_FINAL_POSTINGS}
    SELECT feature_id, list(item_id ORDER BY item_id) AS items, count(*) AS holders
    FROM postings GROUP BY feature_id"""


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten recommendations after applying all catalog changes."""
    return _run_to_completion(ListRefreshes, spark, data_dir)


FINAL_TOP_TEN_SQL = (
    f"{_WITH_FINAL_POSTINGS} {lists_sql('postings')} QUALIFY position <= 10"
)


def stream_match_changed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches in the published catalog for each upsert."""
    return _run_to_completion(EditMatches, spark, data_dir)


EDIT_MATCHES_SQL = f"""{WITH_CATALOG},
    edits AS (SELECT * FROM movie_changes WHERE NOT deleted),
    scores AS (
        SELECT change_id, a.item_id, b.item_id AS other_id, sum({POINTS})::BIGINT AS score
        FROM ({postings_sql("edits", "change_id, item_id")}) a JOIN postings b USING (feature_id)
        WHERE a.item_id <> b.item_id GROUP BY ALL)
    SELECT *, {position_sql("change_id")} FROM scores QUALIFY position <= 10"""


def stream_like_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three recommendations for each like event."""
    return _run_to_completion(LikeRecommendations, spark, data_dir)


LIKE_ANSWERS_SQL = f"""{WITH_CATALOG}
    SELECT DISTINCT like_id, viewer_id, other_id, score, position
    FROM viewer_likes JOIN top_ten USING (item_id) WHERE position <= 3"""


def stream_trending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most liked features, weighted by rank."""
    return _run_to_completion(TrendingFeatures, spark, data_dir)


TRENDING_SQL = f"""{WITH_CATALOG},
    timely AS (
        SELECT DISTINCT * FROM viewer_likes WHERE epoch_us(received_at) - epoch_us(liked_at) <= 86400e6),
    totals AS (
        SELECT make_timestamp(epoch_us(liked_at))::DATE AS day, feature_id,
               sum(6 - feature_rank)::BIGINT AS weight, count(*) AS likes
        FROM timely JOIN postings USING (item_id) WHERE feature_rank <= 5 GROUP BY ALL)
    SELECT *, {position_sql("day", "weight DESC, feature_id")} FROM totals QUALIFY position <= 10"""


def stream_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's top five features."""
    return _run_to_completion(TasteProfiles, spark, data_dir)


TASTE_PROFILES_SQL = f"""{WITH_LIKES}
    SELECT viewer_id, list(feature_id ORDER BY position) AS features, list(weight ORDER BY position) AS weights
    FROM tastes GROUP BY viewer_id"""


def stream_session_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each viewer's likes and recommend one next movie per session."""
    return _run_to_completion(ViewerSessions, spark, data_dir)


VISITS_SQL = f"""{WITH_CATALOG},
    gaps AS (
        SELECT *, epoch_us(liked_at) - lag(epoch_us(liked_at)) OVER (PARTITION BY viewer_id ORDER BY liked_at)
            AS gap
        FROM viewer_likes WHERE COLUMNS(*) IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY viewer_id ORDER BY liked_at) AS visit
        FROM gaps),
    seen AS (SELECT DISTINCT viewer_id, visit, item_id FROM numbered),
    offers AS (
        SELECT viewer_id, visit, other_id AS item_id, sum(score) AS total
        FROM seen JOIN top_ten USING (item_id) GROUP BY viewer_id, visit, other_id),
    suggestions AS (
        SELECT viewer_id, visit, first(item_id ORDER BY total DESC, item_id) AS next_id
        FROM offers ANTI JOIN seen USING (viewer_id, visit, item_id) GROUP BY ALL)
    SELECT viewer_id, min(liked_at) AS first_at, max(liked_at) AS last_at,
           count(DISTINCT item_id) AS liked, next_id
    FROM numbered LEFT JOIN suggestions USING (viewer_id, visit) GROUP BY viewer_id, visit, next_id"""


def stream_attribute_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each like attributed to a recommendation, with the impression and its score."""
    return _run_to_completion(Attribution, spark, data_dir)


CREDITED_LIKES_SQL = f"""{WITH_CATALOG},
    credited AS (
        SELECT like_id, impression_id, i.item_id, other_id
        FROM viewer_likes l JOIN impressions i ON i.viewer_id = l.viewer_id AND i.other_id = l.item_id
        WHERE epoch_us(liked_at) - epoch_us(shown_at) BETWEEN 0 AND 3600e6
        QUALIFY row_number() OVER (PARTITION BY like_id ORDER BY shown_at DESC, impression_id DESC) = 1)
    SELECT *, {pair_score_sql("c.item_id", "c.other_id")} AS score FROM credited c"""
