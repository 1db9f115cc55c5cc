"""Curation jobs that build derived tables from the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.operators.aliases import find_aliases, replace_aliases
from featurerec.operators.catalog import catalog_from_credits, load_catalog
from featurerec.operators.changes import build_catalog_history
from featurerec.operators.revision import (
    MISMATCH_STATUSES,
    rank_by_followers,
    reconcile_catalogs,
    reorder_catalog,
)
from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.recommenders.viewers import liked_items
from featurerec.sources.tables import (
    CHANGES,
    CREDITS,
    FEATURE_NAMES,
    LIKES,
    MOVIES,
    overwrite,
)


def merge_aliases(
    spark: SparkSession, movies_path: str, feature_names_path: str, output: str
) -> DataFrame:
    """Write the ``mapping`` from old to new feature ids, then write and return the remapped ``catalog``."""
    aliases = overwrite(
        find_aliases(FEATURE_NAMES.read(spark, feature_names_path)), f"{output}/mapping"
    )
    catalog = load_catalog(MOVIES.read(spark, movies_path))
    return overwrite(replace_aliases(catalog, aliases), f"{output}/catalog")


def write_history(
    spark: SparkSession, movies_path: str, changes_path: str, output: str
) -> DataFrame:
    """Write and return the versioned history of every movie's feature list."""
    catalog = load_catalog(MOVIES.read(spark, movies_path))
    return overwrite(
        build_catalog_history(catalog, CHANGES.read(spark, changes_path)), output
    )


@scratch_scope()
def reconcile_sources(
    spark: SparkSession, movies_path: str, credits_path: str, output: str
) -> DataFrame:
    """Write and return a ``catalog`` that combines each movie's listed features with its top-billed credits.

    Movies whose sources do not match are written to the ``disagreements`` table with both feature lists.
    """
    catalog = load_catalog(MOVIES.read(spark, movies_path))
    credits = CREDITS.read(spark, credits_path)
    reconciled = materialize(reconcile_catalogs(catalog, catalog_from_credits(credits)))
    mismatches = reconciled.where(F.col("status").isin(*MISMATCH_STATUSES))
    overwrite(mismatches.drop("shared", "features"), f"{output}/disagreements")
    return overwrite(
        reconciled.select("item_id", "status", "shared", "features"),
        f"{output}/catalog",
    )


@scratch_scope()
def reorder_by_likes(
    spark: SparkSession, movies_path: str, likes_path: str, output: str
) -> DataFrame:
    """Write a ``catalog`` reordered to prioritize the features that a movie's fans also follow in other movies.

    Also writes and returns the ``ranks`` table, which holds the old and new feature ranks.
    """
    catalog = materialize(load_catalog(MOVIES.read(spark, movies_path)))
    ranks = overwrite(
        rank_by_followers(catalog, liked_items(LIKES.read(spark, likes_path))),
        f"{output}/ranks",
    )
    overwrite(reorder_catalog(catalog, ranks), f"{output}/catalog")
    return ranks
