"""Item-to-item and personalized recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from featurerec.functions.lists import LIST_LENGTH
from featurerec.matching.join import FeatureJoin
from featurerec.matching.search import top_matches
from featurerec.operators import scoring
from featurerec.operators.catalog import postings_from_transactions
from featurerec.operators.ranking import collect_recommendations
from featurerec.plans.scratch import materialize
from featurerec.queries.common import (
    POINTS,
    WITH_CATALOG,
    WITH_LIKES,
    latest_changes_sql,
    lists_sql,
    movie_catalog,
    movie_postings,
    position_sql,
    postings_sql,
    top_ten,
)
from featurerec.recommenders import (
    allocation,
    blend,
    diversity,
    pages,
    sampling,
    starters,
    variants,
    viewers,
)
from featurerec.sources.tables import CHANGES, FEATURE_NAMES, LIKES, LINE_ITEMS, MOVIES


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 recommendations per movie."""
    return top_ten(spark, data_dir)


TOP_TEN_SQL = f"{WITH_CATALOG} SELECT * FROM top_ten"


def approx_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 for catalogs with high-frequency features. The search prunes their pairs but stays exact."""
    return top_ten(spark, data_dir)


def strong_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs with a score of at least 24."""
    return scoring.find_strong_matches(movie_postings(spark, data_dir))


STRONG_MATCHES_SQL = f"""{WITH_CATALOG}
    SELECT item_id, other_id, sum(points)::BIGINT AS score, count(*)::INT AS shared
    FROM matches GROUP BY item_id, other_id HAVING score >= 24"""


def similar_parts_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar parts for each part, based on their top five suppliers by quantity."""
    postings = postings_from_transactions(
        LINE_ITEMS.load(spark, data_dir), "l_partkey", "l_suppkey", "l_quantity"
    )
    return top_matches(FeatureJoin.within(postings))


SIMILAR_PARTS_SQL = f"""
    WITH supplies AS (
        SELECT l_partkey AS item_id, l_suppkey AS feature_id,
               sum(CASE WHEN isfinite(l_quantity) THEN trunc(l_quantity) ELSE 0 END) AS total
        FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY ALL),
    postings AS (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY total DESC, feature_id) AS feature_rank
        FROM supplies QUALIFY feature_rank <= 5)
    {lists_sql("postings")} QUALIFY position <= 10"""


def recommend_rarity_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recommendations per movie, using IDF-style weights to boost rare features."""
    return variants.top_by_rarity(movie_postings(spark, data_dir))


RARITY_TOP_TEN_SQL = f"""{WITH_CATALOG},
    weighted AS (
        SELECT *, 1 + floor(log2(
            (SELECT count(DISTINCT item_id) FROM postings) // count(*) OVER (PARTITION BY feature_id)
        ))::INT AS weight FROM postings)
    {lists_sql("weighted", f"a.weight * {POINTS}")} QUALIFY position <= 10"""


def recommend_by_feature_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top three matches per feature kind, such as actors."""
    return variants.top_by_kind(
        movie_postings(spark, data_dir), FEATURE_NAMES.load(spark, data_dir)
    )


KIND_SHELVES_SQL = f"""{WITH_CATALOG},
    shelved AS (
        SELECT item_id, coalesce(nullif(lower(trim(kind, ' ')), ''), 'other') AS kind, other_id,
               sum(points)::BIGINT AS score
        FROM matches LEFT JOIN feature_names USING (feature_id) GROUP BY ALL)
    SELECT *, {position_sql("item_id, kind")} FROM shelved QUALIFY position <= 3"""


def recommend_same_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recommendations among movies released within five years of the source movie."""
    return variants.top_in_same_era(MOVIES.load(spark, data_dir))


SAME_ERA_TOP_TEN_SQL = f"""{WITH_CATALOG},
    eligible AS (
        SELECT l.item_id, other_id, score
        FROM lists l JOIN catalog a ON a.item_id = l.item_id JOIN catalog b ON b.item_id = l.other_id
        WHERE a.release_year > 0 AND b.release_year > 0 AND abs(a.release_year::BIGINT - b.release_year) <= 5)
    SELECT *, {position_sql()} FROM eligible QUALIFY position <= 10"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each top-10 recommendation with its title and highest-scoring shared feature."""
    feature_names = FEATURE_NAMES.load(spark, data_dir)
    return pages.explain_lists(
        top_ten(spark, data_dir), MOVIES.load(spark, data_dir), feature_names
    )


EXPLANATIONS_SQL = f"""{WITH_CATALOG},
    reasoned AS (
        SELECT item_id, other_id, score, position, count(*)::INT AS shared,
               first(feature_id ORDER BY points DESC, item_rank) AS reason_id
        FROM top_ten JOIN matches USING (item_id, other_id) GROUP BY ALL)
    SELECT r.item_id, other_id, score, position, title AS other_title, shared, reason_id,
           kind AS reason_kind, name AS reason_name
    FROM reasoned r JOIN catalog c ON c.item_id = other_id LEFT JOIN feature_names ON feature_id = reason_id"""


def mutual_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies that appear in each other's top 10."""
    return pages.find_mutual_pairs(top_ten(spark, data_dir))


MUTUAL_PAIRS_SQL = f"""{WITH_CATALOG}
    SELECT a.*, b.score AS reverse_score, b.position AS reverse_position
    FROM top_ten a JOIN top_ten b ON a.item_id = b.other_id AND a.other_id = b.item_id
    WHERE a.item_id < a.other_id"""


def backfill_short_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 recommendations per movie, backfilling short lists with the most liked movies."""
    catalog = movie_catalog(spark, data_dir)
    popular_items = viewers.most_liked(
        catalog, LIKES.load(spark, data_dir), LIST_LENGTH + 1
    )
    return pages.backfill_lists(top_ten(spark, data_dir), catalog, popular_items)


BACKFILLED_LISTS_SQL = f"""{WITH_LIKES},
    fillers AS (
        SELECT c.item_id, p.item_id AS other_id, audience
        FROM catalog c JOIN (SELECT * FROM audiences ORDER BY audience DESC, item_id LIMIT 21) p
            ON c.item_id <> p.item_id),
    entries AS (
        SELECT item_id, other_id, score, 'related' AS source, score AS merit FROM top_ten
        UNION ALL
        SELECT item_id, other_id, 0, 'popular', audience FROM fillers ANTI JOIN top_ten USING (item_id, other_id))
    SELECT item_id, {position_sql(order="source = 'popular', merit DESC, other_id")}, other_id, score, source
    FROM entries QUALIFY position <= 10"""


def place_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each newly added movie, find the existing movies whose top 10 it would enter."""
    catalog = movie_catalog(spark, data_dir)
    return pages.rank_new_items(
        catalog, pages.get_new_items(catalog, CHANGES.load(spark, data_dir))
    )


NEW_MOVIE_PLACES_SQL = f"""{WITH_CATALOG},
    additions AS (SELECT * FROM ({latest_changes_sql()}) ANTI JOIN catalog USING (item_id) WHERE NOT deleted),
    offers AS (
        SELECT b.item_id AS new_id, a.item_id, sum({POINTS})::BIGINT AS score
        FROM postings a JOIN ({postings_sql("additions")}) b USING (feature_id) GROUP BY ALL),
    placed AS (
        SELECT o.*, (1 + count(l.item_id))::INT AS position
        FROM offers o LEFT JOIN lists l ON l.item_id = o.item_id AND (-l.score, other_id) < (-o.score, new_id)
        GROUP BY ALL)
    SELECT * FROM placed WHERE position <= 10"""


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five recommendations per movie that cover different features of that movie."""
    return diversity.diversify(movie_catalog(spark, data_dir))


def cap_recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to three featured recommendations per page, capping each movie's exposure at five pages."""
    return allocation.cap_exposure(top_ten(spark, data_dir))


def sample_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three recommendations per movie with probability proportional to score."""
    return sampling.sample_recommendations(movie_catalog(spark, data_dir))


def recommend_for_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 movies per viewer by summing scores across the top-10 lists of their liked movies."""
    liked_items = materialize(viewers.liked_items(LIKES.load(spark, data_dir)))
    return viewers.combine_offers(
        liked_items, collect_recommendations(top_ten(spark, data_dir)), ["viewer_id"]
    )


VIEWER_TOP_TEN_SQL = f"""{WITH_LIKES},
    offers AS (
        SELECT viewer_id, other_id, sum(score)::BIGINT AS total,
               first(item_id ORDER BY score DESC, item_id) AS because_id
        FROM liked JOIN top_ten USING (item_id) GROUP BY ALL)
    SELECT viewer_id, other_id, total, {position_sql("viewer_id", "total DESC, other_id")}, because_id
    FROM offers ANTI JOIN liked AS seen(viewer_id, other_id) USING (viewer_id, other_id)
    QUALIFY position <= 10"""


def because_you_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies based on each viewer's latest like, excluding those they already liked."""
    return viewers.because_you_liked(
        LIKES.load(spark, data_dir), movie_postings(spark, data_dir)
    )


LATEST_LIKE_SHELVES_SQL = f"""{WITH_LIKES},
    sources AS (
        SELECT viewer_id, first(item_id ORDER BY liked_at DESC NULLS LAST, like_id DESC) AS item_id
        FROM viewer_likes SEMI JOIN top_ten USING (item_id) WHERE viewer_id IS NOT NULL GROUP BY viewer_id),
    unseen AS (
        SELECT viewer_id, item_id, other_id, score FROM sources JOIN lists USING (item_id)
        ANTI JOIN liked AS seen(viewer_id, other_id) USING (viewer_id, other_id))
    SELECT *, {position_sql("viewer_id")} FROM unseen QUALIFY position <= 10"""


def select_starter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 movies for new-viewer onboarding whose recommendations together cover much of the catalog."""
    return starters.select_starters(movie_postings(spark, data_dir))


def recommend_for_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 movies that best match each viewer's top five features, excluding those they already liked."""
    return viewers.match_taste_profiles(
        LIKES.load(spark, data_dir), movie_postings(spark, data_dir)
    )


TASTE_TOP_TEN_SQL = f"""{WITH_LIKES},
    scores AS (
        SELECT viewer_id, item_id, sum({POINTS})::BIGINT AS score
        FROM (SELECT *, position AS feature_rank FROM tastes) a JOIN postings b USING (feature_id)
        GROUP BY ALL)
    SELECT *, {position_sql("viewer_id", "score DESC, item_id")}
    FROM scores ANTI JOIN liked USING (viewer_id, item_id) QUALIFY position <= 10"""


def blend_with_co_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recommendations per movie, ranked by feature score plus an audience overlap bonus."""
    return blend.blend_with_co_likes(
        movie_catalog(spark, data_dir), LIKES.load(spark, data_dir)
    )


BLENDED_TOP_TEN_SQL = f"""{WITH_LIKES},
    known AS (SELECT * FROM liked JOIN audiences USING (item_id)),
    bonuses AS (
        SELECT a.item_id, b.item_id AS other_id, 45 * count(*) // (a.audience + b.audience - count(*)) AS bonus
        FROM known a JOIN known b ON a.viewer_id = b.viewer_id AND a.item_id <> b.item_id
        GROUP BY a.item_id, b.item_id, a.audience, b.audience),
    blended AS (
        SELECT item_id, other_id, coalesce(score, 0) AS score, coalesce(bonus, 0) AS bonus
        FROM lists FULL JOIN bonuses USING (item_id, other_id))
    SELECT *, {position_sql(order="score + bonus DESC, other_id")} FROM blended QUALIFY position <= 10"""
