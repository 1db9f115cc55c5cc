"""Ingestion and validation of third-party text feeds. Malformed lines never fail a job, and every line is reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.analysis.audit import audit_lines
from featurerec.operators.catalog import load_catalog
from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.sources.feed import parse_feed, resolve_feed
from featurerec.sources.lines import parse_recommendation_lines
from featurerec.sources.tables import AFFILIATE_LINES, FEED, MOVIES, overwrite


@scratch_scope()
def ingest_feed(spark: SparkSession, feed_path: str, output: str) -> DataFrame:
    """Ingest a supplier's JSON lines into the ``catalog`` and ``quarantine`` tables under ``output``.

    Also writes and returns a ``report`` table with ``line_id, status, item_id, features`` for every line.
    """
    lines = materialize(
        resolve_feed(materialize(parse_feed(FEED.read(spark, feed_path))))
    )
    is_loaded = F.col("status") == "loaded"
    overwrite(lines.where(is_loaded).select("item_id", "features"), f"{output}/catalog")
    overwrite(
        lines.where(~is_loaded).select("line_id", "line", "status"),
        f"{output}/quarantine",
    )
    return overwrite(
        lines.select("line_id", "status", "item_id", "features"), f"{output}/report"
    )


def import_lines(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Parse text-format recommendation lists into the ``entries`` and ``quarantine`` tables under ``output``.

    Also writes and returns a ``report`` table with ``line_id, position, status, item_id, other_id, score`` and
    at least one row for every line.
    """
    lines = AFFILIATE_LINES.read(spark, lines_path)
    parsed = overwrite(parse_recommendation_lines(lines), f"{output}/report")
    overwrite(
        parsed.where(F.col("status") == "entry").drop("status"), f"{output}/entries"
    )
    malformed = lines.join(
        parsed.where(F.col("status") == "malformed"), "line_id", "left_semi"
    )
    overwrite(malformed, f"{output}/quarantine")
    return parsed


@scratch_scope()
def audit_export(
    spark: SparkSession, lines_path: str, movies_path: str, output: str
) -> DataFrame:
    """Write and return a report comparing each text-format list with the one computed from the catalog."""
    catalog = load_catalog(MOVIES.read(spark, movies_path))
    return overwrite(
        audit_lines(AFFILIATE_LINES.read(spark, lines_path), catalog), output
    )
