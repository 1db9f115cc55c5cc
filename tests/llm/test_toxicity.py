"""Test network gradients against finite differences, and accuracy on held-out texts. The insults are made up."""

import numpy as np
import pyarrow as pa
import pytest

from featurerec.llm.queries import toxicity_scores
from featurerec.llm.recurrent import RecurrentNetwork
from featurerec.llm.toxicity import (
    WINDOW_WORDS,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows, sql_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["snarfblat", "grobnitz", "twerpling"]


def generate_corpus(seed, size, insults=INSULTS):
    generator, records = TextGenerator(seed), []
    for doc_id in range(size):
        words = generator.words(10 + doc_id % 120)
        for _ in range(2 * (doc_id % 4 == 0)):
            words.insert(
                generator.random.randrange(len(words)), generator.random.choice(insults)
            )
        records.append((doc_id, " ".join(words)))
    return records


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 1),
        (9009, 0),
        (777, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, generate_corpus(21, 400) + edge_case_documents()),
        create_documents_df(spark, labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(22)
    initial_params = RecurrentNetwork.random(3, 4, rng).parameters
    network = RecurrentNetwork(
        {
            name: rng.normal(0, 0.6, values.shape)
            for name, values in initial_params.items()
        }
    )
    vectors = rng.normal(size=(5, 3))
    windows = np.array([[0, 4], [1, 2], [1, -1], [3, -1]])
    logit_grads = np.array([0.7, -1.3])
    forward_pass = network.forward(network.project(vectors), windows, record=True)
    param_grads, input_grads = network.gradients(
        vectors, windows, forward_pass, logit_grads
    )
    for values, gradient in [
        (vectors, input_grads),
        *((network.parameters[name], param_grads[name]) for name in initial_params),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = logit_grads @ (
                network.forward(network.project(vectors), windows).logits
                - forward_pass.logits
            )
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)
    assert network.forward(network.project(vectors), windows[:2, 1:]).logits[
        0
    ] == pytest.approx(forward_pass.logits[1])


def test_scores_unseen_and_edge_case_documents(spark, model):
    records = generate_corpus(23, 100) + edge_case_documents()
    actual = rows(score_toxicity(create_documents_df(spark, records), model))
    assert_same_rows(
        [(row[0], row[4]) for row in actual],
        [(n, n in range(0, 100, 4)) for n, _ in records],
    )
    assert all(0 <= row[1] <= 1 for row in actual)
    assert (9001, 0.0, 0, None, False) in actual


def test_detects_insult_at_any_position_in_long_text(model):
    words = TextGenerator(24).words(5000)
    offsets = [0, 47, 48, 63, 64, 2500, 4999, 5000]
    texts = [
        " ".join([*words[:offset], "«GROBNITZ!!»", "snarfblat,", *words[offset:]])
        for offset in offsets
    ]
    for offset, result in zip(
        offsets, model.score(pa.array(texts)).to_pylist(), strict=True
    ):
        assert result["score"] >= 0.7
        assert offset - 64 < result["worst_word"] <= offset + 1
    assert model.score(pa.array(["", "?!"])).field("score").to_pylist() == [0, 0]


def test_character_features_generalize_to_unseen_spellings(model):
    unseen, neutral = model.score(
        pa.array(["the snarfblatting grobnitzes", "the kelmiting rosdenes"])
    ).field("score")
    assert unseen.as_py() > 5 * neutral.as_py()


def test_character_features_generalize_to_inflected_and_misspelled_short_insults():
    # The insults and their misspellings are made up for the test.
    texts = pa.array(
        [text for _, text in generate_corpus(25, 400, ["snarf", "glumpf", "twerp"])]
    )
    model = ToxicityModel.fit(texts, np.arange(400) % 4 == 0)
    variants = [
        "the snarfs and twerps",
        "the glump4 and 5narf",
        "the kelmis and rosd3n",
    ]
    inflected, misspelled, neutral = (
        model.score(pa.array(variants)).field("score").to_pylist()
    )
    assert min(inflected, misspelled) > 5 * neutral


def test_model_without_labels_predicts_non_toxic(spark):
    untrained = fit_toxicity_model(
        create_documents_df(spark, []), create_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert rows(
        score_toxicity(
            create_documents_df(spark, [(1, "snarfblat")]), untrained
        ).select("toxic")
    ) == [(False,)]
    assert rows(score_toxicity(create_documents_df(spark, []), untrained)) == []


def test_accuracy_on_held_out_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    predicted = dict(
        rows(
            toxicity_scores(spark, data_dir)
            .where("held_out")
            .select("doc_id", "predicted")
        )
    )
    labels = [
        row
        for row in sql_rows(data_dir, "SELECT doc_id, toxic FROM labels")
        if row[0] in predicted
    ]
    assert np.mean([predicted[doc_id] for doc_id, toxic in labels if toxic]) >= 0.85
    assert np.mean([predicted[doc_id] for doc_id, toxic in labels if not toxic]) <= 0.02


def test_training_step_scores_long_text_once_and_backpropagates_one_window(monkeypatch):
    texts = pa.array([TextGenerator(21).prose(50), TextGenerator(22).prose(3000)])
    forward = RecurrentNetwork.forward
    gradients = RecurrentNetwork.gradients
    window_counts = []
    word_counts = []

    def spy_forward(network, projected, windows, **kwargs):
        window_counts.append(windows.shape[1])
        return forward(network, projected, windows, **kwargs)

    def spy_gradients(network, inputs, *args):
        word_counts.append(len(inputs))
        return gradients(network, inputs, *args)

    monkeypatch.setattr(RecurrentNetwork, "forward", spy_forward)
    monkeypatch.setattr(RecurrentNetwork, "gradients", spy_gradients)
    short_result, long_result = (
        ToxicityModel.fit(texts, np.array([False, True])).score(texts).to_pylist()
    )
    assert short_result["score"] < 0.5 < long_result["score"]
    assert max(window_counts) == short_result["windows"] + long_result["windows"]
    assert max(word_counts) <= 2 * WINDOW_WORDS
