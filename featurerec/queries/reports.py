"""Reports on features, recommendations and viewer engagement."""

from pyspark.sql import DataFrame, SparkSession

from featurerec.analysis import evaluation, feature_sets, features, lists, sketches
from featurerec.operators.changes import score_as_of
from featurerec.queries.common import (
    POINTS,
    WITH_CATALOG,
    movie_catalog,
    movie_postings,
    pair_score_sql,
    position_sql,
    postings_sql,
)
from featurerec.sources.tables import CHANGES, FEATURE_NAMES, IMPRESSIONS, LIKES


def feature_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs each feature generates and identify unused or undefined features."""
    return features.feature_fanout(
        movie_postings(spark, data_dir), FEATURE_NAMES.load(spark, data_dir)
    )


FANOUT_SQL = f"""{WITH_CATALOG},
    counted AS (
        SELECT feature_id, count(n.feature_id) > 0 AS is_defined, count(item_id) AS holders,
               holders * (holders - 1) AS pair_rows
        FROM postings FULL JOIN feature_names n USING (feature_id) GROUP BY feature_id)
    SELECT *, sum(pair_rows) OVER (ORDER BY holders DESC, feature_id) / nullif(sum(pair_rows) OVER (), 0)
        AS running_share
    FROM counted"""


def feature_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing each feature would affect the recommendation lists."""
    return features.feature_removal_impact(movie_catalog(spark, data_dir))


REMOVAL_IMPACT_SQL = f"""{WITH_CATALOG},
    pairs AS (SELECT item_id, other_id, sum(points) AS score, count(*) AS shared FROM matches GROUP BY ALL),
    trials AS (
        SELECT *, shared = 1 AND points IS NOT NULL AS is_lost
        FROM postings JOIN pairs USING (item_id) LEFT JOIN matches USING (item_id, other_id, feature_id)),
    outcomes AS (
        SELECT item_id, feature_id, count(*) FILTER (is_lost) AS lost,
               first(other_id ORDER BY score DESC, other_id) AS old_first,
               first(other_id ORDER BY score - coalesce(points, 0) DESC, other_id) FILTER (NOT is_lost)
                   AS new_first
        FROM trials GROUP BY item_id, feature_id)
    SELECT feature_id, count(*) AS holders, coalesce(sum(lost), 0)::BIGINT AS pairs_lost,
           count(*) FILTER (old_first IS DISTINCT FROM new_first) AS first_changed,
           count(*) FILTER (old_first IS NOT NULL AND new_first IS NULL) AS stranded
    FROM postings LEFT JOIN outcomes USING (item_id, feature_id) GROUP BY feature_id"""


def suggest_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest features for movies that have fewer than five, based on their top matches."""
    return features.suggest_missing_features(movie_catalog(spark, data_dir))


SUGGESTED_FEATURES_SQL = f"""{WITH_CATALOG},
    weighed AS (
        SELECT t.item_id, feature_id, sum(score)::BIGINT AS weight
        FROM top_ten t JOIN postings p ON p.item_id = t.other_id GROUP BY ALL HAVING weight > 0)
    SELECT item_id, feature_id, weight, {position_sql(order="weight DESC, feature_id")}
    FROM weighed ANTI JOIN postings USING (item_id, feature_id) JOIN catalog USING (item_id)
    QUALIFY position + list_unique(features) <= 5"""


def duplicate_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct movie IDs with identical feature sets."""
    return feature_sets.duplicate_feature_sets(movie_catalog(spark, data_dir))


DUPLICATE_SETS_SQL = f"""{WITH_CATALOG},
    sets AS (
        SELECT item_id, list(feature_id ORDER BY feature_id) AS held,
               list(feature_rank ORDER BY feature_id) AS ranks
        FROM postings GROUP BY item_id)
    SELECT item_id, min(item_id) OVER alike AS keeper_id, count(*) OVER alike AS group_size,
           ranks = arg_min(ranks, item_id) OVER alike AS same_ranks
    FROM sets WINDOW alike AS (PARTITION BY held) QUALIFY group_size > 1"""


def approx_similar_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies whose feature sets have a Jaccard similarity of at least 0.6, ignoring feature order."""
    return feature_sets.similar_feature_sets(movie_catalog(spark, data_dir))


SIMILAR_SETS_SQL = f"""{WITH_CATALOG},
    sizes AS (SELECT item_id, count(*) AS size FROM postings GROUP BY item_id)
    SELECT m.item_id, other_id, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM matches m JOIN sizes a ON a.item_id = m.item_id JOIN sizes b ON b.item_id = other_id
    WHERE m.item_id < other_id GROUP BY m.item_id, other_id, a.size, b.size HAVING jaccard >= 0.6"""


def frequent_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five features that occur in at least five movies."""
    return feature_sets.frequent_feature_sets(movie_catalog(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution over all candidate pairs, with the pairs and movies retained per threshold."""
    return lists.score_distribution(movie_postings(spark, data_dir))


SCORE_DISTRIBUTION_SQL = f"""{WITH_CATALOG}
    SELECT score, count(*) AS pairs, (sum(count(*)) OVER or_better)::BIGINT AS pairs_kept,
           (sum(count(*) FILTER (position = 1)) OVER or_better)::BIGINT AS movies_served
    FROM lists GROUP BY score WINDOW or_better AS (ORDER BY score DESC)"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each movie is recommended and how highly it ranks."""
    return lists.recommendation_exposure(movie_catalog(spark, data_dir))


EXPOSURE_SQL = f"""{WITH_CATALOG}
    SELECT c.item_id, count(position) AS in_lists, count(*) FILTER (position <= 10) AS in_top_ten,
           count(*) FILTER (position = 1) AS in_first, min(position) AS best_position
    FROM catalog c LEFT JOIN lists ON other_id = c.item_id GROUP BY c.item_id"""


def compare_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-10 recommendations under alternative scoring weights against the baseline."""
    return lists.compare_weights(movie_postings(spark, data_dir))


WEIGHT_AGREEMENT_SQL = f"""{WITH_CATALOG},
    variants(variant, base, per_rank, per_gap) AS (VALUES
        ('no_gap', 15, 2, 0), ('double_gap', 15, 2, 2), ('flat_rank', 15, 0, 1), ('count_only', 1, 0, 0)),
    rescored AS (
        SELECT variant, item_id, other_id,
               sum(base - per_rank * item_rank - per_gap * abs(item_rank - other_rank)) AS score
        FROM variants, matches GROUP BY ALL),
    varied AS (SELECT *, {position_sql("variant, item_id")} FROM rescored QUALIFY position <= 10)
    SELECT variant, count(*) FILTER (v.position = 1) AS lists,
           count(*) FILTER (v.position = 1 AND s.position = 1) AS same_first,
           count(v.position) AS entries, count(s.position) AS same_entries
    FROM variants LEFT JOIN varied v USING (variant) LEFT JOIN top_ten s USING (item_id, other_id)
    GROUP BY variant"""


def approx_related_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the length of each movie's full recommendation list."""
    return sketches.approx_related_counts(movie_postings(spark, data_dir))


def approx_feature_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers each feature reaches, per week and overall."""
    return sketches.approx_feature_audience(
        movie_postings(spark, data_dir), LIKES.load(spark, data_dir)
    )


def evaluate_next_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a liked movie's recommendations predict the viewer's next like, using hit rate and MRR."""
    return evaluation.evaluate_next_like(
        movie_postings(spark, data_dir), LIKES.load(spark, data_dir)
    )


NEXT_LIKE_HITS_SQL = f"""{WITH_CATALOG},
    first_likes AS (
        SELECT * FROM viewer_likes WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY viewer_id, item_id ORDER BY liked_at, like_id) = 1),
    steps AS (
        SELECT item_id, lead(item_id) OVER (PARTITION BY viewer_id ORDER BY liked_at, like_id) AS other_id
        FROM first_likes QUALIFY other_id IS NOT NULL),
    outcomes AS (SELECT * FROM steps LEFT JOIN lists USING (item_id, other_id))
    SELECT cutoff, count(item_id) AS trials, count(*) FILTER (position <= cutoff) AS hits,
           hits / nullif(trials, 0) AS hit_rate,
           sum(if(position <= cutoff, 1 / position, 0)) / nullif(trials, 0) AS mrr
    FROM (VALUES (1), (5), (10), (50)) AS cutoffs(cutoff) LEFT JOIN outcomes ON true GROUP BY cutoff"""


def click_rate_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by score and slot."""
    return evaluation.click_rate_by_score(
        movie_catalog(spark, data_dir), IMPRESSIONS.load(spark, data_dir)
    )


CLICK_RATES_SQL = f"""{WITH_CATALOG},
    scored AS (
        SELECT slot, clicked, {pair_score_sql("i.item_id", "i.other_id")} AS score
        FROM (SELECT DISTINCT * FROM impressions) i)
    SELECT score, slot, count(*) AS shown, count(*) FILTER (clicked) AS n_clicked, n_clicked / shown AS click_rate
    FROM scored WHERE COLUMNS(*) IS NOT NULL GROUP BY score, slot"""


def score_impressions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a point-in-time score for each impression, using both movies' features as of ``shown_at``."""
    impressions = IMPRESSIONS.load(spark, data_dir)
    changes = CHANGES.load(spark, data_dir)
    return score_as_of(
        impressions,
        "impression_id",
        "shown_at",
        movie_catalog(spark, data_dir),
        changes,
    )


PAST_SCORES_SQL = f"""
    WITH states AS (
        SELECT DISTINCT item_id, -(2 ** 62)::BIGINT AS since, false AS deleted, features FROM movies
        UNION ALL
        SELECT item_id, epoch_us(changed_at), deleted, features FROM movie_changes
        QUALIFY row_number() OVER (PARTITION BY item_id, changed_at ORDER BY change_id DESC) = 1),
    sides AS (
        SELECT impression_id, epoch_us(shown_at) AS shown, true AS is_source, item_id FROM impressions
        UNION SELECT impression_id, epoch_us(shown_at), false, other_id FROM impressions),
    present AS (
        SELECT * FROM (SELECT * FROM sides ASOF JOIN states ON sides.item_id = states.item_id AND shown >= since)
        WHERE NOT deleted),
    postings AS ({postings_sql("present", "impression_id, is_source")}),
    scores AS (
        SELECT impression_id, sum({POINTS}) AS points FROM postings a JOIN postings b USING (impression_id, feature_id)
        WHERE a.is_source AND NOT b.is_source GROUP BY ALL),
    known AS (SELECT impression_id, 0 AS nothing_shared FROM present GROUP BY impression_id HAVING count(*) = 2)
    SELECT DISTINCT impression_id, coalesce(points, nothing_shared)::BIGINT AS score
    FROM impressions LEFT JOIN known USING (impression_id) LEFT JOIN scores USING (impression_id)"""
