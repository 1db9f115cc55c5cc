"""Resolve duplicate feature ids for the same entity, such as a person or genre, to one canonical id."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.plans.scratch import materialize
from featurerec.plans.skew import lookup


def find_aliases(feature_names: DataFrame) -> DataFrame:
    """Return ``feature_id, canonical_id`` for each feature with the same kind and name as one with a lower id.

    Case, Unicode composition and runs of spaces or tabs are normalized; accents are significant. Features
    with a blank kind or name never match.
    """
    normalized = feature_names.select(
        "feature_id",
        _normalize_text("kind").alias("kind"),
        _normalize_text("name").alias("name"),
    )
    valid_names = materialize(normalized).where(
        (F.col("kind") != "") & (F.col("name") != "")
    )
    canonical_ids = valid_names.groupBy("kind", "name").agg(
        F.min("feature_id").alias("canonical_id")
    )
    aliases = lookup(valid_names, canonical_ids, ["kind", "name"]).where(
        F.col("feature_id") != F.col("canonical_id")
    )
    return aliases.select("feature_id", "canonical_id")


def replace_aliases(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace aliases with their canonical ids, preserving feature order, and add a per-item ``replaced`` count."""
    item_features = catalog.select(
        "item_id", F.explode(F.array_distinct("features")).alias("feature_id")
    )
    alias_maps = (
        lookup(item_features, aliases, "feature_id")
        .groupBy("item_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("feature_id", "canonical_id"))
            ).alias("renames")
        )
    )

    def resolve_alias(feature: Column) -> Column:
        return F.try_element_at("renames", feature)

    replaced_count = F.array_size(
        F.filter("features", lambda feature: resolve_alias(feature).isNotNull())
    )
    return catalog.join(alias_maps, "item_id", "left").select(
        "item_id",
        F.transform(
            "features", lambda feature: F.coalesce(resolve_alias(feature), feature)
        ).alias("features"),
        F.zeroifnull(replaced_count).alias("replaced"),
    )


def _normalize_text(column: str) -> Column:
    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def to_lowercase_nfc(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_lowercase_nfc(column), "[ \t]+", " "))
