"""Test the label model on votes of known accuracy and the classifier against labels not used in training."""

import numpy as np
import pytest

from featurerec.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    estimate_labeller_accuracies,
    score_quality,
)
from featurerec.llm.queries import quality_scores
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows, sql_rows


def generate_corpus(seed, size):
    """Generate synthetic prose documents, deliberately corrupting every fifth one."""
    generator = TextGenerator(seed)
    corruptions = [
        lambda words: " | ".join(word for word in words if len(word) > 3),
        lambda words: " ".join(f"{word}$$$" for word in words),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(word for word in words[:3] for _ in words),
    ]
    return [
        (
            n,
            (
                generator.prose(20 + n % 150)
                if n % 5
                else corruptions[n % 4](generator.words(30 + n % 50))
            ),
        )
        for n in range(size)
    ]


def test_estimates_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    assert estimate_labeller_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.015)


def test_classifies_unseen_and_edge_case_documents(spark):
    model = fit_quality_model(
        create_documents_df(spark, generate_corpus(4, 400) + edge_case_documents())
    )
    records = generate_corpus(5, 200) + edge_case_documents()
    docs_df = create_documents_df(spark, records)
    predictions = rows(score_quality(docs_df, model).drop("score"))
    filtered_df = drop_low_quality(docs_df, model)
    # Accept either prediction for the half-uppercase text and the text that mixes scripts and symbols.
    ambiguous_ids = (9005, 9006)
    expected = [
        (n, bool((text or "").strip()) and n not in range(0, 200, 5))
        for n, text in records
    ]
    assert_same_rows(
        [(n, keep or n in ambiguous_ids) for n, keep in predictions], expected
    )
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n, keep in predictions if keep]
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    generator = TextGenerator(6)
    assert (
        drop_low_quality(
            create_documents_df(
                spark, [(n, generator.prose(1 + n)) for n in range(200)]
            )
        ).count()
        == 200
    )
    assert rows(score_quality(create_documents_df(spark, []))) == []


def test_accuracy_on_the_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    keep_by_doc = dict(rows(quality_scores(spark, data_dir).select("doc_id", "keep")))
    labels = sql_rows(data_dir, "SELECT doc_id, quality FROM labels")
    assert (
        np.mean([keep_by_doc[doc_id] for doc_id, quality in labels if quality == 1])
        >= 0.99
    )
    assert (
        np.mean([keep_by_doc[doc_id] for doc_id, quality in labels if quality == 0])
        <= 0.1
    )
