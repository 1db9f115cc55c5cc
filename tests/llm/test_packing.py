"""Test that sequence packing preserves token ids, leaves no gaps and minimizes the number of sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featurerec.llm import tokens
from featurerec.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    pack_pieces,
    packing_layout,
)
from featurerec.llm.packing_plan import Knapsack, plan_sequences, solve_relaxation
from featurerec.llm.queries import packed_documents
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows, sql_rows


def expected_pieces(records, capacity, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(tokenizer_name))
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes()


def count_contiguous_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_fully_packed(layout_df, records):
    actual = rows(layout_df)
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(records, 4096)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    num_sequences = count_contiguous_sequences(
        [(row[5], row[6], row[3]) for row in actual], 4096
    )
    assert num_sequences == -(-sum(row[3] for row in actual) // 4096)


def test_packs_edge_case_documents(spark):
    boundary_records = [(1, "a " * 4095), (2, "a " * 4096)]
    records = edge_case_documents() + boundary_records
    assert_fully_packed(packing_layout(create_documents_df(spark, records)), records)
    assert rows(packing_layout(create_documents_df(spark, []))) == []


def test_packs_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    assert_fully_packed(
        packed_documents(spark, data_dir),
        sql_rows(data_dir, "SELECT doc_id, text FROM documents"),
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_assembled_sequences_contain_every_piece(spark, name):
    generator = TextGenerator(2)
    records = [(n, generator.prose(1 + n % 40)) for n in range(100)]
    packed_df = pack_pieces(
        tokens.token_pieces(
            create_documents_df(spark, records), tokens.tokenizer_file(name), 64, 1
        ),
        64,
    )
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, doc_ids, offsets, ids in rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64], strict=True)
    ]
    assert_same_rows(
        unpacked, [(piece[0], piece[4]) for piece in expected_pieces(records, 64, name)]
    )


def test_packs_skewed_piece_lengths(spark):
    pieces_df = create_documents_df(
        spark,
        [(n, 30 if n % 4 else 10) for n in range(4000)],
        "doc_id bigint, length bigint",
    )
    assert (
        count_contiguous_sequences(
            rows(pack_pieces(pieces_df, 100).select("sequence_id", "offset", "length")),
            100,
        )
        == 1000
    )
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_pieces(pieces_df, 20)


def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(TOKENIZER))
    encoder = tokens.Encoder(tokenizer.to_str())
    fragments = [
        *"aAsSΣİé\u09581 \n\u00a0\u0301\x1c\x85'.,!$(",
        "'ll",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_tokenizer()


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_assigns_every_piece_exactly_once(counts):
    histogram = np.array([0, *counts])
    assigned_counts = Counter()
    plan = plan_sequences(histogram)
    for configuration, num_sequences in plan.items():
        assert sum(length * copies for length, copies in configuration) <= len(counts)
        for length, copies in configuration:
            assigned_counts[length] += copies * num_sequences
    assert assigned_counts == +Counter(dict(enumerate(histogram.tolist())))
    assert solve_relaxation(histogram).lower_bound <= plan.total() * (1 + 1e-9)


def test_linear_program_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for these pieces; the optimum is 9,000.
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert plan_sequences(histogram).total() == 9000


def test_knapsack_finds_max_value_configuration():
    prices = np.full(21, -np.inf)
    prices[[4, 7, 9, 11]] = [4.1, 7.9, 10.0, 11.7]
    candidates = (
        combo
        for size in range(6)
        for combo in combinations_with_replacement([4, 7, 9, 11], size)
    )
    max_value = max(
        prices[list(combo)].sum() for combo in candidates if sum(combo) <= 20
    )
    knapsack = Knapsack(prices)
    assert knapsack.solve() == pytest.approx(max_value)
    assert sum(
        prices[length] * copies for length, copies in knapsack.configuration()
    ) == pytest.approx(max_value)
