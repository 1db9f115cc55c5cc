"""Atomic publishing of top-N recommendations and side tables. Readers only see complete tables from a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurerec.functions.features import (
    is_well_formed,
    list_validation_errors,
    matching_condition_names,
)
from featurerec.functions.lists import LIST_LENGTH
from featurerec.operators.catalog import (
    catalog_from_credits,
    feature_postings,
    load_catalog,
)
from featurerec.operators.recommend import top_recommendations
from featurerec.plans.scratch import materialize, scratch_scope
from featurerec.recommenders.variants import find_common_features, top_without_features
from featurerec.sources.store import VersionedFolder
from featurerec.sources.tables import CREDITS, MOVIES


def read_published(
    spark: SparkSession, output: str, table: str = "recommendations"
) -> DataFrame:
    """Read a table from the latest published version in a job's output folder."""
    return spark.read.parquet(f"{VersionedFolder(spark, output).latest()}/{table}")


@scratch_scope()
def publish_top_recommendations(
    spark: SparkSession, movies_path: str, output: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Publish and return top-N recommendations among the movies with valid feature lists.

    Invalid movies are written to the ``quarantine`` table with a ``reason`` column.
    """
    catalog = materialize(load_catalog(MOVIES.read(spark, movies_path)))
    is_valid = is_well_formed(F.col("features"))
    reason = F.array_join(
        matching_condition_names(list_validation_errors(F.col("features"))), ","
    )
    quarantine = catalog.where(~is_valid).withColumn("reason", reason)
    return _publish(
        output,
        top_recommendations(catalog.where(is_valid), length),
        quarantine=quarantine,
    )


@scratch_scope()
def publish_from_credits(
    spark: SparkSession, credits_path: str, output: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Publish and return top-N recommendations based on each movie's five top-billed features.

    The ``catalog`` built from those features is published alongside them.
    """
    catalog = materialize(catalog_from_credits(CREDITS.read(spark, credits_path)))
    return _publish(output, top_recommendations(catalog, length), catalog=catalog)


@scratch_scope()
def publish_without_common_features(
    spark: SparkSession,
    movies_path: str,
    output: str,
    max_holders: int = 50,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Publish and return top-N recommendations, ignoring features found in more than ``max_holders`` items.

    Those features and their item counts are written to the ``ignored_features`` table.
    """
    postings = materialize(
        feature_postings(load_catalog(MOVIES.read(spark, movies_path)))
    )
    common_features = materialize(find_common_features(postings, max_holders))
    return _publish(
        output,
        top_without_features(postings, common_features, length),
        ignored_features=common_features,
    )


def _publish(
    output: str, recommendations: DataFrame, **side_tables: DataFrame
) -> DataFrame:
    with VersionedFolder(recommendations.sparkSession, output).draft() as staging_path:
        for name, df in {**side_tables, "recommendations": recommendations}.items():
            df.write.parquet(f"{staging_path}/{name}")
    return read_published(recommendations.sparkSession, output)
