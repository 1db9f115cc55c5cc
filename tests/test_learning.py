"""Tests for learned models, using exact checks where possible and a naive baseline on held-out data otherwise."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurerec import candidate_pairs, feature_postings, load_catalog
from featurerec.learning.embeddings import learn_embeddings
from featurerec.learning.segments import learn_segments
from featurerec.sources.tables import CHANGES, FEATURE_NAMES, IMPRESSIONS, LIKES, MOVIES
from tests import awkward
from tests.support import create_catalog_df, rows


@pytest.fixture
def small_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_no_segment_is_empty_with_fewer_genres_than_segments(spark):
    rng = random.Random(6)
    catalog = {
        item: [item % 12, *rng.sample(range(100, 4000), 4)] for item in range(1200)
    }
    members = learn_segments(create_catalog_df(spark, catalog)).members
    assert sorted(rows(members.select("segment").distinct())) == [
        (segment,) for segment in range(20)
    ]


def test_splits_segment_containing_over_half_of_movies(spark):
    franchise = {item: [1, 2, 3, 4] for item in range(45)} | {
        item: [1, 2, 3, 4, item] for item in range(45, 80)
    }
    catalog = franchise | {item: [item] for item in range(80, 100)}
    members = learn_segments(
        create_catalog_df(spark, catalog), segments=3, max_passes=5
    ).members
    sizes = dict(rows(members.groupBy("segment").count()))
    assert len(sizes) == 3 and max(sizes.values()) <= 50


def test_learn_segments_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="nearer to another center"):
        learn_segments(
            create_catalog_df(spark, awkward.catalog()), tolerance=0, max_passes=1
        )


def test_embeddings_capture_similarity_without_shared_features(spark):
    rng = random.Random(2)
    catalog = {
        item: [100 * (item % 4) + feature for feature in rng.sample(range(40), 5)]
        for item in range(400)
    }
    embeddings = dict(
        rows(
            learn_embeddings(
                feature_postings(create_catalog_df(spark, catalog)), dimensions=6
            )
        )
    )
    vectors = np.array([embeddings[item] for item in catalog])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)

    for item, similarities in enumerate(vectors @ vectors.T):
        disjoint_items = [
            other for other in catalog if set(catalog[item]).isdisjoint(catalog[other])
        ]
        assert max(disjoint_items, key=similarities.__getitem__) % 4 == item % 4


def test_embeddings_recover_held_out_pairs(spark, small_dir):
    postings = feature_postings(load_catalog(MOVIES.load(spark, small_dir)))
    train_postings = postings.where(
        F.pmod(F.hash("item_id", "feature_id"), F.lit(5)) != 0
    )
    embeddings = dict(rows(learn_embeddings(train_postings)))
    held_out_pairs = sorted(
        rows(candidate_pairs(postings).exceptAll(candidate_pairs(train_postings)))
    )
    eval_pairs = [pair for pair in held_out_pairs if embeddings.keys() >= set(pair)]
    anchors, positives = (
        np.array([embeddings[item] for item in ids])
        for ids in zip(*eval_pairs, strict=True)
    )
    negatives = np.random.default_rng(0).permutation(positives)
    assert (
        np.mean((anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1))
        > 0.6
    )
