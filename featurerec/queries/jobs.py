"""Queries that run batch jobs on a data directory and write to a new output directory."""

from pyspark.sql import DataFrame, SparkSession

from featurerec.jobs import curate, export, incremental, ingest, publish, resumable
from featurerec.plans.scratch import new_scratch_path
from featurerec.queries.common import (
    ENTRIES,
    WITH_CATALOG,
    WITH_LIKES,
    changed_catalog_sql,
    synthetic_catalog_size,
    lines_sql,
    lists_sql,
    position_sql,
    postings_sql,
)
from featurerec.sources.generate import drawn_features
from featurerec.sources.lines import read_recommendation_lines, read_recommendations
from featurerec.sources.tables import (
    AFFILIATE_LINES,
    CHANGES,
    CREDITS,
    FEATURE_NAMES,
    FEED,
    LIKES,
    MOVIES,
)

_WITH_RECS = f"{WITH_CATALOG}, nested AS (SELECT item_id, {ENTRIES} AS recs FROM lists GROUP BY item_id)"


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full recommendation lists as text, omitting isolated movies, and read them back."""
    output_dir = new_scratch_path(spark, "recommend")
    export.export_recommendations(spark, MOVIES.path(data_dir), output_dir)
    return read_recommendation_lines(spark, output_dir)


LINES_SQL = f"{_WITH_RECS} {lines_sql('nested')}"


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full recommendation lists as text, with empty lists for isolated movies, and read them back."""
    output_dir = new_scratch_path(spark, "recommend-all")
    export.export_recommendations(
        spark, MOVIES.path(data_dir), output_dir, keep_isolated=True
    )
    return read_recommendation_lines(spark, output_dir)


LINES_WITH_ISOLATED_SQL = f"""{_WITH_RECS},
    padded AS (
        SELECT item_id, coalesce(recs, []) AS recs
        FROM (SELECT DISTINCT item_id FROM postings) LEFT JOIN nested USING (item_id))
    {lines_sql("padded")}"""


def recommend_generated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recommendations for a synthetic catalog the size of the real one and return them with its features."""
    output_dir, (num_features, num_items) = new_scratch_path(
        spark, "generated"
    ), synthetic_catalog_size(spark, data_dir)
    export.export_generated(spark, output_dir, num_features, num_items, compressed=True)
    return read_recommendations(spark, output_dir).select(
        "item_id", drawn_features(num_features).alias("features"), "recs"
    )


def publish_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid movies and publish the top 10 recommendations for the valid ones."""
    return publish.publish_top_recommendations(
        spark, MOVIES.path(data_dir), new_scratch_path(spark, "publish")
    )


VALID_TOP_TEN_SQL = f"""
    WITH valid AS (SELECT DISTINCT * FROM movies WHERE len(features) = 5 AND list_unique(features) = 5),
    postings AS ({postings_sql("valid")})
    {lists_sql("postings")} QUALIFY position <= 10"""


def recommend_from_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a five-feature catalog from the credits and publish the top 10 recommendations per movie."""
    return publish.publish_from_credits(
        spark, CREDITS.path(data_dir), new_scratch_path(spark, "credits")
    )


CREDITED_TOP_TEN_SQL = f"""
    WITH postings AS (
        SELECT item_id, feature_id,
               row_number() OVER (PARTITION BY item_id ORDER BY min(billing) NULLS LAST, feature_id)
                   AS feature_rank
        FROM movie_credits WHERE item_id IS NOT NULL AND feature_id IS NOT NULL
        GROUP BY item_id, feature_id QUALIFY feature_rank <= 5)
    {lists_sql("postings")} QUALIFY position <= 10"""


def recommend_without_common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish top-10 recommendations that ignore features found in over 50 movies, and report those features."""
    return publish.publish_without_common_features(
        spark, MOVIES.path(data_dir), new_scratch_path(spark, "uncommon")
    )


UNCOMMON_TOP_TEN_SQL = f"""{WITH_CATALOG},
    uncommon AS (SELECT * FROM postings QUALIFY count(*) OVER (PARTITION BY feature_id) <= 50)
    {lists_sql("uncommon")} QUALIFY position <= 10"""


def resume_recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full recommendation lists in two runs: stop after one shard, then resume to completion."""
    output_dir = new_scratch_path(spark, "resumable")
    resumable.ResumableRun(spark, output_dir).run(
        MOVIES.path(data_dir), shards=3, stop_after=1
    )
    return resumable.store_lists(spark, MOVIES.path(data_dir), output_dir)


STORED_RECS_SQL = f"{_WITH_RECS} SELECT * FROM nested"


def ingest_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the supplier's JSON Lines feed and report the load status of each line."""
    return ingest.ingest_feed(
        spark, FEED.path(data_dir), new_scratch_path(spark, "feed")
    )


FEED_STATUS_SQL = """
    WITH documents AS (SELECT line_id, try_cast(line AS JSON) AS doc FROM movie_feed),
    checked AS (
        SELECT line_id, CASE WHEN json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, '$.features'), 'NULL') IN ('NULL', 'ARRAY')
            AND len(list_filter(
                list_append(json_extract(doc, '$.features[*]'), json_extract(doc, '$.item_id')),
                lambda number: json_type(number) <> 'NULL' AND (
                    json_type(number) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(number AS BIGINT) IS NULL))) = 0
            THEN doc END AS movie
        FROM documents),
    parsed AS (
        SELECT line_id, (movie ->> '$.item_id')::BIGINT AS item_id,
               (movie -> '$.features')::BIGINT[] AS features,
               CASE WHEN movie IS NULL THEN 'malformed' WHEN item_id IS NULL THEN 'no_id'
                    WHEN len(features) = 5 AND list_unique(features) = 5 THEN NULL
                    ELSE 'bad_features' END AS fault
        FROM checked)
    SELECT line_id,
           coalesce(fault, if(line_id = max(line_id) OVER (PARTITION BY item_id, fault),
                              'loaded', 'superseded')) AS status,
           item_id, features
    FROM parsed"""


def import_recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the affiliate text lines into one row per recommendation, quarantining malformed lines."""
    return ingest.import_lines(
        spark, AFFILIATE_LINES.path(data_dir), new_scratch_path(spark, "lines")
    )


IMPORTED_ENTRIES_SQL = r"""
    WITH valid AS (
        SELECT line_id, ('0x' || split_part(trim(line), ' ', 1))::UBIGINT::BIT::BIGINT AS item_id,
               regexp_extract_all(line, '[0-9a-fA-F]+=-?\d+') AS entries
        FROM affiliate_lines
        WHERE regexp_full_match(
            line, replace(' *ID => \[(ID=-?\d{1,18}(, *ID=-?\d{1,18})*)?\] *', 'ID', '[0-9a-fA-F]{8,16}')))
    SELECT line_id, position::INT AS position, 'entry' AS status, item_id,
           ('0x' || split_part(entry, '=', 1))::UBIGINT::BIT::BIGINT AS other_id,
           split_part(entry, '=', 2)::BIGINT AS score
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM valid)
    UNION ALL SELECT line_id, 0, 'empty', item_id, NULL, NULL FROM valid WHERE len(entries) = 0
    UNION ALL SELECT line_id, 0, 'malformed', NULL, NULL, NULL
    FROM affiliate_lines ANTI JOIN valid USING (line_id)"""


def audit_recommendation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each text line against the catalog for incorrect scores and missing, extra or out-of-order entries."""
    output_dir = new_scratch_path(spark, "audit")
    return ingest.audit_export(
        spark, AFFILIATE_LINES.path(data_dir), MOVIES.path(data_dir), output_dir
    )


AUDITED_LINES_SQL = f"""{WITH_CATALOG},
    entries AS (
        SELECT *, position = min(position) OVER (PARTITION BY line_id, other_id) AS is_first,
               lag(score) OVER written < score
                   OR lag(score) OVER written = score AND lag(other_id) OVER written > other_id AS misplaced
        FROM ({IMPORTED_ENTRIES_SQL}) WINDOW written AS (PARTITION BY line_id ORDER BY position)),
    judged AS (
        SELECT line_id, e.item_id, count(e.other_id) AS written, count(*) FILTER (misplaced) = 0 AS in_order,
               count(*) FILTER (is_first AND e.score = l.score) AS correct,
               count(*) FILTER (is_first AND e.score <> l.score) AS wrong_score
        FROM entries e LEFT JOIN lists l USING (item_id, other_id) WHERE status <> 'malformed' GROUP BY ALL),
    lengths AS (SELECT item_id, count(*) AS candidates FROM lists GROUP BY ALL)
    SELECT line_id, item_id, correct, wrong_score, coalesce(candidates, 0) - correct - wrong_score AS missing,
           written - correct - wrong_score AS surplus, in_order
    FROM affiliate_lines LEFT JOIN judged USING (line_id) LEFT JOIN lengths USING (item_id)"""


def reconcile_catalog_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one feature list per movie, merged from the catalog and the credits, and report discrepancies."""
    output_dir = new_scratch_path(spark, "reconciled")
    return curate.reconcile_sources(
        spark, MOVIES.path(data_dir), CREDITS.path(data_dir), output_dir
    )


RECONCILED_CATALOG_SQL = f"""{WITH_CATALOG},
    listed AS (SELECT item_id, feature_id, {position_sql(order="feature_rank")} FROM postings QUALIFY position <= 5),
    credited AS (
        SELECT item_id, feature_id, {position_sql(order="min(billing) NULLS LAST, feature_id")}
        FROM movie_credits WHERE item_id IS NOT NULL AND feature_id IS NOT NULL
        GROUP BY item_id, feature_id QUALIFY position <= 5),
    votes AS (
        SELECT item_id, feature_id, l.position AS ours, c.position AS theirs,
               coalesce(6 - ours, 0) + coalesce(6 - theirs, 0) AS weight
        FROM listed l FULL JOIN credited c USING (item_id, feature_id))
    SELECT item_id,
           CASE WHEN count(theirs) = 0 THEN 'catalog_only' WHEN count(ours) = 0 THEN 'credits_only'
                WHEN bool_and(ours IS NOT DISTINCT FROM theirs) THEN 'same'
                WHEN count(ours + theirs) = count(*) THEN 'reordered' ELSE 'different' END AS status,
           count(ours + theirs)::INT AS shared, list(feature_id ORDER BY weight DESC, ours NULLS LAST)[:5] AS features
    FROM votes GROUP BY item_id"""


def reorder_features_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's features, re-ranked by how many viewers liked both it and another movie with the feature."""
    output_dir = new_scratch_path(spark, "reordered")
    return curate.reorder_by_likes(
        spark, MOVIES.path(data_dir), LIKES.path(data_dir), output_dir
    )


FOLLOWED_RANKS_SQL = f"""{WITH_LIKES},
    followed AS (
        SELECT item_id, feature_id, viewer_id FROM liked JOIN postings USING (item_id)
        QUALIFY count(*) OVER (PARTITION BY viewer_id, feature_id) > 1)
    SELECT item_id, feature_id, feature_rank AS old_rank, count(viewer_id) AS followers,
           row_number() OVER (PARTITION BY item_id ORDER BY count(viewer_id) DESC, feature_rank)::INT AS new_rank
    FROM postings LEFT JOIN followed USING (item_id, feature_id) GROUP BY item_id, feature_id, feature_rank"""


def merge_feature_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the catalog so that features with the same kind and name share a canonical ID."""
    output_dir = new_scratch_path(spark, "aliases")
    return curate.merge_aliases(
        spark, MOVIES.path(data_dir), FEATURE_NAMES.path(data_dir), output_dir
    )


DEALIASED_CATALOG_SQL = r"""
    WITH catalog AS (SELECT DISTINCT item_id, features FROM movies),
    cleaned AS (
        SELECT feature_id, trim(regexp_replace(lower(nfc_normalize(COLUMNS('kind|name'))), '[ \t]+', ' ', 'g'), ' ')
        FROM feature_names),
    mapping AS (
        SELECT feature_id, min(feature_id) OVER (PARTITION BY kind, name) AS canonical_id
        FROM cleaned AS named(feature_id, kind, name) WHERE kind <> '' AND name <> ''),
    rewritten AS (
        SELECT item_id, list(coalesce(canonical_id, feature_id) ORDER BY place) AS renamed,
               count(*) FILTER (canonical_id <> feature_id) AS changes
        FROM (SELECT item_id, unnest(features) AS feature_id, generate_subscripts(features, 1) AS place
              FROM catalog)
        LEFT JOIN mapping USING (feature_id) GROUP BY item_id)
    SELECT item_id, coalesce(renamed, features) AS features, coalesce(changes, 0)::INT AS replaced
    FROM catalog LEFT JOIN rewritten USING (item_id)"""


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each version of a movie's feature list with its validity interval (SCD Type 2)."""
    output_dir = new_scratch_path(spark, "history")
    return curate.write_history(
        spark, MOVIES.path(data_dir), CHANGES.path(data_dir), output_dir
    )


HISTORY_SQL = """
    WITH states AS (
        SELECT DISTINCT item_id, NULL::TIMESTAMPTZ AS since, true AS present, features FROM movies
        UNION ALL
        SELECT item_id, changed_at, NOT deleted, if(deleted, NULL, features) FROM movie_changes
        QUALIFY row_number() OVER (PARTITION BY item_id, changed_at ORDER BY change_id DESC) = 1),
    alterations AS (
        SELECT * FROM states WINDOW in_time AS (PARTITION BY item_id ORDER BY since NULLS FIRST)
        QUALIFY present <> lag(present, 1, false) OVER in_time
             OR features IS DISTINCT FROM lag(features) OVER in_time)
    SELECT item_id, (count(*) FILTER (present) OVER in_time)::INT AS version, features,
           since AS valid_from, lead(since) OVER in_time AS valid_to
    FROM alterations WINDOW in_time AS (PARTITION BY item_id ORDER BY since NULLS FIRST) QUALIFY present"""


def upsert_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, then upsert batches of changes in arrival order."""
    output_dir = new_scratch_path(spark, "upserts")
    return incremental.upsert_changes(
        spark, MOVIES.path(data_dir), CHANGES.path(data_dir), output_dir
    )


CHANGED_CATALOG_SQL = changed_catalog_sql()


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-10 recommendations, refresh them from the catalog changes, and return the diff."""
    output_dir = new_scratch_path(spark, "refresh")
    return incremental.refresh_lists(
        spark, MOVIES.path(data_dir), CHANGES.path(data_dir), output_dir
    )


LIST_DIFFERENCES_SQL = f"""{WITH_CATALOG},
    new_catalog AS ({changed_catalog_sql()}),
    new_postings AS ({postings_sql("new_catalog")}),
    new_top_ten AS ({lists_sql("new_postings")} QUALIFY position <= 10)
    SELECT item_id, other_id, o.score AS old_score, o.position AS old_position,
           n.score AS new_score, n.position AS new_position
    FROM top_ten o FULL JOIN new_top_ten n USING (item_id, other_id)
    WHERE o.score IS DISTINCT FROM n.score OR o.position IS DISTINCT FROM n.position"""
