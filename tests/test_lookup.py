"""Tests for the columns that a lookup join adds to shuffled rows."""

from pyspark.sql import functions as F

from featurerec.plans.skew import lookup


def test_lookup_adds_only_constant_columns_before_join(spark, monkeypatch):
    facts = spark.range(100)
    left_dfs, original_join = [], type(facts).join
    monkeypatch.setattr(
        type(facts),
        "join",
        lambda left, *args: left_dfs.append(left) or original_join(left, *args),
    )
    assert (
        lookup(facts, facts.withColumn("twice", F.col("id") * 2), "id")
        .where("twice = 2 * id")
        .count()
        == 100
    )
    assert left_dfs[0].drop("id").distinct().count() == 1
