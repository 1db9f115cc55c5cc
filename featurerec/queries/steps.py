"""Standalone queries for each pipeline step, from the catalog to the recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.operators import candidates, catalog, ranking, scoring
from featurerec.plans.scratch import new_scratch_path
from featurerec.queries.common import (
    ENTRIES,
    WITH_CATALOG,
    lines_sql,
    movie_catalog,
    movie_postings,
    pair_score_sql,
)
from featurerec.sources import lines
from featurerec.sources.tables import (
    CREDITS,
    EDITOR_PICKS,
    MOVIES,
    PAIR_REQUESTS,
    RANK_PROBES,
)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the credits into one feature list per movie, in billing order."""
    return catalog.load_catalog(
        CREDITS.load(spark, data_dir), "item_id", "feature_id", order_by="billing"
    )


CREDITED_CATALOG_SQL = """
    SELECT item_id, list(feature_id ORDER BY billing NULLS LAST, feature_id NULLS LAST) AS features
    FROM (SELECT DISTINCT * FROM movie_credits WHERE item_id IS NOT NULL) GROUP BY item_id"""


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violation for movies that are duplicated or lack exactly five distinct features."""
    return catalog.validate_catalog(MOVIES.load(spark, data_dir))


VIOLATIONS_SQL = """
    SELECT item_id, 'repeated_id' AS violation FROM movies GROUP BY item_id HAVING count(*) > 1
    UNION SELECT item_id, 'null_list' FROM movies WHERE features IS NULL
    UNION SELECT item_id, 'null_element' FROM movies WHERE list_count(features) < len(features)
    UNION SELECT item_id, 'repeated_feature' FROM movies WHERE list_unique(features) < list_count(features)
    UNION SELECT item_id, 'wrong_arity' FROM movies WHERE list_unique(features) <> 5"""


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's feature-to-rank map as an array of entries sorted by feature."""
    entries = F.map_entries("ranks").cast(
        "array<struct<feature_id:bigint,feature_rank:int>>"
    )
    return catalog.rank_features(movie_catalog(spark, data_dir)).withColumn(
        "ranks", entries
    )


FEATURE_RANKS_SQL = f"""{WITH_CATALOG},
    ranked AS (
        SELECT item_id, list(struct_pack(feature_id, feature_rank) ORDER BY feature_id) AS entries
        FROM postings GROUP BY item_id)
    SELECT item_id, CASE WHEN features IS NOT NULL THEN coalesce(entries, []) END AS ranks
    FROM catalog LEFT JOIN ranked USING (item_id)"""


def feature_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and feature, with the feature's rank."""
    return movie_postings(spark, data_dir)


POSTINGS_SQL = f"{WITH_CATALOG} SELECT * FROM postings"


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index from features to movies."""
    return candidates.inverted_index(movie_postings(spark, data_dir))


INVERTED_INDEX_SQL = f"""{WITH_CATALOG}
    SELECT feature_id, list(item_id ORDER BY item_id) AS items FROM postings GROUP BY feature_id"""


def paged_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, splitting each feature's movies into pages of 100."""
    return candidates.build_paged_index(movie_postings(spark, data_dir))


PAGED_INDEX_SQL = f"""{WITH_CATALOG}
    SELECT feature_id, (place + 99) // 100 AS page, list(item_id ORDER BY item_id) AS items
    FROM (SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY item_id) AS place FROM postings)
    GROUP BY ALL"""


def feature_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie and feature, list the other movies with that feature."""
    return candidates.feature_peers(movie_postings(spark, data_dir))


PEERS_SQL = f"""{WITH_CATALOG}
    SELECT item_id, feature_id,
           coalesce(list(other_id ORDER BY other_id) FILTER (other_id IS NOT NULL), []) AS peers
    FROM postings LEFT JOIN matches USING (item_id, feature_id) GROUP BY ALL"""


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the set of other movies that share a feature with it."""
    return candidates.related_items(movie_postings(spark, data_dir))


RELATED_ITEMS_SQL = f"""{WITH_CATALOG}
    SELECT item_id, coalesce(list(other_id ORDER BY other_id) FILTER (other_id IS NOT NULL), []) AS related
    FROM (SELECT DISTINCT item_id FROM postings) LEFT JOIN lists USING (item_id) GROUP BY item_id"""


def related_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of related movies for each movie."""
    return candidates.count_related(movie_postings(spark, data_dir))


RELATED_COUNTS_SQL = (
    f"SELECT item_id, len(related) AS related_count FROM ({RELATED_ITEMS_SQL})"
)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered pair of movies that share a feature."""
    return candidates.candidate_pairs(movie_postings(spark, data_dir))


CANDIDATE_PAIRS_SQL = f"{WITH_CATALOG} SELECT item_id, other_id FROM lists"


def lookup_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rank for each requested movie and feature, defaulting to 0."""
    return catalog.lookup_ranks(
        RANK_PROBES.load(spark, data_dir), movie_catalog(spark, data_dir)
    )


PROBED_RANKS_SQL = f"""{WITH_CATALOG}
    SELECT item_id, feature_id, coalesce(feature_rank, 0) AS feature_rank
    FROM rank_probes LEFT JOIN postings USING (item_id, feature_id)"""


def shared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that each shared feature contributes to each pair's score."""
    return scoring.shared_features(movie_postings(spark, data_dir))


SHARED_FEATURES_SQL = f"{WITH_CATALOG} SELECT * FROM matches"


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct requested pair."""
    return scoring.score_pairs(
        PAIR_REQUESTS.load(spark, data_dir).distinct(), movie_catalog(spark, data_dir)
    )


REQUESTED_SCORES_SQL = f"""{WITH_CATALOG}
    SELECT *, {pair_score_sql("r.item_id", "r.other_id")} AS score
    FROM (SELECT DISTINCT * FROM pair_requests) r"""


def score_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a "more with this feature" list for each feature of each movie."""
    return scoring.score_peers(movie_postings(spark, data_dir))


SCORED_PEERS_SQL = f"""{WITH_CATALOG},
    shelves AS (
        SELECT item_id, feature_id, {ENTRIES} AS recs
        FROM matches JOIN lists USING (item_id, other_id) GROUP BY item_id, feature_id)
    SELECT item_id, feature_id, coalesce(recs, []) AS recs
    FROM postings LEFT JOIN shelves USING (item_id, feature_id)"""


def rank_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recommendation, with its position in the list."""
    return ranking.rank_recommendations(
        scoring.score_candidates(movie_postings(spark, data_dir))
    )


RANKED_LISTS_SQL = f"{WITH_CATALOG} SELECT * FROM lists"


def collect_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each movie's recommendations into an array column."""
    return ranking.collect_recommendations(
        scoring.score_candidates(movie_postings(spark, data_dir))
    )


NESTED_LISTS_SQL = (
    f"{WITH_CATALOG} SELECT item_id, {ENTRIES} AS recs FROM lists GROUP BY item_id"
)


def merge_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the editors' picks into one list per movie."""
    return ranking.merge_recommendations(EDITOR_PICKS.load(spark, data_dir), "picks")


MERGED_PICKS_SQL = f"""
    WITH entries AS (
        SELECT DISTINCT item_id, pick.other_id, pick.score
        FROM (SELECT item_id, unnest(picks) AS pick FROM editor_picks)),
    merged AS (
        SELECT item_id, {ENTRIES} AS recs FROM entries
        WHERE other_id IS NOT NULL AND score IS NOT NULL GROUP BY item_id)
    SELECT DISTINCT item_id, coalesce(recs, []) AS recs
    FROM editor_picks LEFT JOIN merged USING (item_id) WHERE item_id IS NOT NULL"""


def format_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the merged editors' picks as text lines."""
    return lines.format_recommendations(merge_recommendations(spark, data_dir))


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged editors' picks as text files and read the lines back."""
    output_path = new_scratch_path(spark, "picks")
    lines.write_recommendations(merge_recommendations(spark, data_dir), output_path)
    return lines.read_recommendation_lines(spark, output_path)


PICK_LINES_SQL = lines_sql(f"({MERGED_PICKS_SQL})")
