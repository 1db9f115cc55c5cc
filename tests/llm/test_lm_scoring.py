"""Test the unigram baseline against exact counts and the context mixer against a bit-by-bit reference coder."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurerec.llm import context_mixing
from featurerec.llm.arrays import factorize_keys, approx_deduplicate
from featurerec.llm.columns import id_fold
from featurerec.llm.context_table import Blocks
from featurerec.llm.contexts import STEP, STEPS, Contexts, bit_log_odds, text_stream
from featurerec.llm.excerpts import Cells, ExcerptedTexts
from featurerec.llm.lm_scoring import context_counts, fit_mixer, language_model_scores
from featurerec.llm.queries import document_likelihoods
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows, sql_rows


def expected_baseline(records):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    holdout_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in records
    ]
    counts = Counter(
        token
        for (_, text), held_out in zip(records, holdout_mask, strict=True)
        if not held_out
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for (doc_id, text), held_out in zip(records, holdout_mask, strict=True):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, held_out, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


@pytest.fixture(scope="module")
def mixer():
    generator = TextGenerator(17)
    texts = pa.array([generator.prose(200) for _ in range(200)])
    contexts = Contexts.suited_to(text_stream(texts[:20])).covering(text_stream(texts))
    counts = contexts.new_counts(np.float32)
    contexts.count(text_stream(texts), counts)
    return context_mixing.ContextMixer.fit(contexts, counts, text_stream(texts[:20]))


@pytest.mark.parametrize("common_tokens", [0, 100])
def test_baseline_is_exact_regardless_of_broadcast_size(spark, common_tokens):
    generator = TextGenerator(18)
    records = [(n, generator.prose(n)) for n in range(120)] + edge_case_documents()
    scores_df = language_model_scores(
        create_documents_df(spark, records),
        id_fold(10) == 0,
        common_tokens=common_tokens,
    )
    actual = rows(scores_df)
    assert_same_rows([row[:6] for row in actual], list(expected_baseline(records)))
    assert all(-math.inf < row[6] < 0 for row in actual)
    assert len({row for row in actual if row[0] == 9009}) == 2


def test_empty_training_set_gives_uniform_bit_probabilities(spark):
    [row] = rows(
        language_model_scores(create_documents_df(spark, [(1, None)]), id_fold(1) == 0)
    )
    assert row == (1, True, 1, 0, 0, 0.0, pytest.approx(-4 * math.log10(2)), 1, 4.0)
    assert rows(language_model_scores(create_documents_df(spark, []))) == []


def test_mixer_outperforms_zlib_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    records = sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    actual = rows(document_likelihoods(spark, data_dir))
    assert_same_rows([row[:6] for row in actual], list(expected_baseline(records)))
    bits_by_doc = {row[0]: row[7] * row[8] for row in actual if row[1]}
    stream = text_stream(
        pa.array([text for doc_id, text in records if doc_id in bits_by_doc])
    )
    assert sum(bits_by_doc.values()) < 0.9 * 8 * len(zlib.compress(stream, 9))


def test_unseen_contexts_score_equally_with_large_training_set(spark):
    # Synthetic data: random letters give over a million training contexts, none containing the held-out digits.
    rng = TextGenerator(25).random
    records = [
        (n, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=1000)))
        for n in range(500)
    ]
    records += [
        (-n, "0" + "".join(rng.choices("123456789", k=200))) for n in range(1, 6)
    ]
    scores_df = language_model_scores(
        create_documents_df(spark, records), F.col("doc_id") < 0, warm_up_bytes=0
    )
    assert len(set(rows(scores_df.where("held_out").select("score")))) == 1


@pytest.mark.parametrize("block_bytes", [1 << 14, 1 << 24])
def test_sharded_and_unsharded_counts_give_same_scores(spark, block_bytes):
    generator = TextGenerator(26)
    records = [(n, generator.prose(n)) for n in range(160)]
    train_stream = text_stream(pa.array([text for _, text in records[:140]]))
    initial_mixer = fit_mixer(
        create_documents_df(spark, records[:140]), len(train_stream), 1 << 20
    )
    contexts = initial_mixer.contexts.covering(train_stream)
    counts = contexts.new_counts(np.float32)
    contexts.count(train_stream, counts)
    unsharded_mixer = replace(
        initial_mixer, contexts=contexts, votes=bit_log_odds(counts)
    )
    bits, sizes = unsharded_mixer.code_lengths(pa.array([text for _, text in records]))
    scores_df = language_model_scores(
        create_documents_df(spark, records),
        F.col("doc_id") >= 140,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        scores_df.select("doc_id", "bits_per_byte"),
        list(enumerate((bits / sizes).tolist())),
    )


@pytest.mark.parametrize("warm_up_bytes", [1 << 16, 1 << 24])
def test_encoding_weights_and_costs_are_fit_on_all_training_texts(spark, warm_up_bytes):
    generator = TextGenerator(28)
    records = [(n, generator.prose(n % 40)) for n in range(1500)]
    stream = text_stream(pa.array([text for _, text in records]))
    contexts = Contexts.suited_to(stream).covering(stream)
    counts = contexts.new_counts(np.float32)
    contexts.count(stream, counts)
    expected = context_mixing.ContextMixer.fit(contexts, counts, stream)
    actual = fit_mixer(create_documents_df(spark, records), len(stream), warm_up_bytes)
    assert np.array_equal(actual.contexts.spelling, contexts.spelling)
    assert np.array_equal(actual.weights, expected.weights)
    assert np.array_equal(actual.costs, expected.costs)
    assert (
        context_mixing.count_patterns(contexts, expected.votes, stream).sum()
        == 4 * contexts.lengths[stream].sum()
    )


def test_text_stream_normalizes_and_terminates_words_and_documents():
    assert (
        text_stream(pa.array(["", " A\t\nÉb ", " ", "c"])).tobytes()
        == "\na Éb \n\nc \n".encode()
    )


def test_counts_are_independent_of_partitioning(spark):
    records = edge_case_documents()
    stream = text_stream(pa.array([text or "" for _, text in records]))
    contexts = Contexts.suited_to(stream).covering(stream)
    expected = contexts.new_counts(np.float32)
    contexts.count(stream, expected)
    for cell_indices in zip(
        *(cells for cells, _ in contexts.cells(stream, 0, len(stream))), strict=True
    ):
        assert (
            expected[np.unique(np.concatenate(cell_indices))].sum()
            == contexts.lengths[stream].sum()
        )
    assert np.array_equal(
        context_counts(create_documents_df(spark, records), contexts, mergers=2),
        expected,
    )


def test_probabilities_sum_to_one(mixer):
    assert np.sum(16.0 ** -mixer.contexts.lengths.astype(int)) <= 1
    assert 2**-mixer.costs + 2 ** -mixer.costs[::-1] == pytest.approx(1)
    log_odds = bit_log_odds(np.arange(16.0)[None] ** 2).view(np.int8).reshape(16, 4)
    assert np.prod(
        2 ** -mixer.costs[STEPS + log_odds.astype(int)], axis=1
    ).sum() == pytest.approx(1)


def test_vectorized_coder_matches_bit_by_bit_reference(mixer):
    # The long, reversed synthetic text forces the weights and the probability map to adapt substantially.
    texts = [
        TextGenerator(19).prose(120),
        "",
        "Ünknown 漢字",
        TextGenerator(27).prose(1000)[::-1],
    ]
    for text, bits in zip(texts, mixer.code_lengths(pa.array(texts))[0], strict=True):
        stream = text_stream(pa.array([text]))
        weights = mixer.weights.astype(float)
        expected = 0.0
        prob_maps = np.tile(2**-mixer.costs, (4, 1))
        min_prob = 1 / (1 + math.exp(STEPS * STEP))
        [(cells, depths)] = mixer.contexts.cells(stream, 0, len(stream))
        for *cell_indices, depth in zip(*cells, depths, strict=True):
            log_odds = mixer.votes[cell_indices].view(np.int8).reshape(-1, 4)
            for bit in range(4):
                active_weights = weights[:, min((depth + 1) // 2, 4), bit]
                level = np.clip(round(active_weights @ log_odds[:, bit]), -STEPS, STEPS)
                expected -= math.log2(prob_maps[bit, STEPS + level])
                if level:
                    prob_maps[bit, STEPS + level] += (
                        1 - min_prob - prob_maps[bit, STEPS + level]
                    ) / 256
                    prob_maps[bit, STEPS - level] = 1 - prob_maps[bit, STEPS + level]
                active_weights += (
                    0.01 * STEP * log_odds[:, bit] / (1 + math.exp(level * STEP))
                )
        assert bits == pytest.approx(expected, rel=1e-3)


def test_score_is_independent_of_other_texts_in_batch(mixer):
    text = TextGenerator(20).prose(9000)
    (forward_bits, reversed_bits), _ = mixer.code_lengths(pa.array([text, text[::-1]]))
    assert (
        mixer.code_lengths(pa.array(["x" * 40_000, "", text, "after"]))[0][2]
        == forward_bits
    )
    assert forward_bits < 0.5 * reversed_bits


def test_repeated_words_are_not_rehashed(mixer, monkeypatch):
    hash_counts, original_keys = [], Contexts.keys

    def record_and_hash(*args):
        for keys, depths in original_keys(*args):
            hash_counts.append(len(depths))
            yield keys, depths

    monkeypatch.setattr(Contexts, "keys", record_and_hash)
    generator = TextGenerator(29)
    words = generator.prose(40).split()
    _, sizes = mixer.code_lengths(
        pa.array([" ".join(generator.random.choices(words, k=300)) for _ in range(100)])
    )
    assert 0 < sum(hash_counts) < sizes.sum() / 5


def test_excerpts_preserve_context_cells_of_every_nibble(mixer):
    # Synthetic edge cases: words of varying length, NUL bytes, and texts shorter than a context.
    edge_cases = [
        "",
        "a",
        "",
        "\0",
        "b\0\0\0\0\0c",
        "漢字" * 20,
        " ".join("abc"[n % 3] * n for n in range(40)),
        "a b c d e",
    ]
    streams = [
        text_stream(pa.array(texts, pa.string()))
        for texts in (edge_cases, [], [TextGenerator(30).prose(8000), *edge_cases])
    ]
    texts = ExcerptedTexts.of(streams)
    stream = np.concatenate(streams)
    cells = Cells.of(mixer.contexts, texts.excerpts())
    nibbles, _ = texts.nibbles(mixer.contexts, cells.bounds)
    keys, depths = map(
        np.hstack, zip(*mixer.contexts.keys(stream, 0, len(stream)), strict=True)
    )
    assert np.array_equal(
        [cells.keys[indices[nibbles]] for indices in cells.places], keys
    )
    assert np.array_equal(cells.depths[nibbles], depths)
    assert np.array_equal(
        cells.counts(texts.occurrences()), np.unique(keys, return_counts=True)[1]
    )


@pytest.mark.parametrize("limit", [3, 1 << 20, 1 << 64])
def test_factorize_and_approx_deduplicate_preserve_all_keys(limit):
    keys = np.tile(
        np.random.default_rng(31).integers(limit, size=30_000, dtype=np.uint64), 3
    )
    assert all(
        map(np.array_equal, factorize_keys(keys), np.unique(keys, return_inverse=True))
    )
    deduplicated, inverse_indices = approx_deduplicate(np.split(keys, [0, 50_000]))
    assert np.array_equal(deduplicated[np.concatenate(inverse_indices)], keys)
    assert len(deduplicated) < len(keys) / 2


def test_blocks_are_balanced_and_grouped_by_text_length(spark):
    docs_df = create_documents_df(
        spark, [(n, "x" * (50 if n % 10 else 1000)) for n in range(9000)]
    )
    blocks = Blocks.of(docs_df, "text", 200_000)
    block_stats = rows(
        blocks.rows.groupBy("block").agg(
            F.sum(F.length("text")), F.count_distinct("text")
        )
    )
    assert sorted(block for block, _, _ in block_stats) == list(range(blocks.ways))
    assert max(size for _, size, _ in block_stats) < 240_000
    assert sum(distinct_lengths > 1 for _, _, distinct_lengths in block_stats) <= 1
