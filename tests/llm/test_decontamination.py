"""Test fuzzy matching against a reference edit distance, using synthetic items and corrupted copies of them."""

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurerec.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_contamination,
)
from featurerec.llm.queries import benchmark_contamination
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows, sql_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


@cache
def fewest_edits(item, text):
    chars = np.array([*map(ord, normalize_text(text))])
    distances = np.zeros(len(chars) + 1, int)
    offsets = np.arange(len(chars) + 1)
    for row, char in enumerate(normalize_text(item), 1):
        costs = np.append(
            row, np.minimum(distances[1:] + 1, distances[:-1] + (chars != ord(char)))
        )
        distances = np.minimum.accumulate(costs - offsets) + offsets
    return int(distances.min())


def expected_matches(items, text, error_rate=0.1, min_chars=20):
    eligible = {
        (n, item) for n, item in items if len(normalize_text(item)) >= min_chars
    }
    candidates = [
        (n, fewest_edits(item, text), int(len(normalize_text(item)) * error_rate))
        for n, item in eligible
    ]
    return sorted(
        (n, edits) for n, edits, max_edits in candidates if edits <= max_edits
    )


def apply_random_edits(rng, text, num_edits):
    chars = list(text)
    for _ in range(num_edits):
        index = rng.randrange(len(chars))
        chars[index : index + 1] = rng.choice([[], ["q"], ["q", chars[index]]])
    return "".join(chars)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abB ", min_size=4, max_size=45), min_size=1, max_size=4),
    st.lists(st.text("ab, ", max_size=60), min_size=1, max_size=4),
    st.sampled_from([0, 0.05, 0.1, 0.25]),
    st.randoms(use_true_random=False),
)
def test_candidate_filter_has_no_false_negatives(items, fillers, error_rate, rng):
    items = list(enumerate(items))
    texts = fillers + [
        filler + apply_random_edits(rng, item, n) + filler[:n]
        for n, item in items
        for filler in fillers
    ]
    actual = ItemMatcher(items, error_rate, 4).matches(pa.array(texts)).to_pylist()
    for text, matches in zip(texts, actual, strict=True):
        assert sorted((m["item_id"], m["edits"]) for m in matches) == expected_matches(
            items, text, error_rate, 4
        )
        assert all(0 <= m["start"] < m["end"] <= len(text) for m in matches)


@pytest.mark.parametrize("block_chars", [1 << 20, 400])
def test_finds_items_within_max_edit_distance(spark, block_chars):
    generator = TextGenerator(11)
    items = [(n, generator.prose(6 + 4 * n)) for n in range(5)]
    edited_items = [
        apply_random_edits(generator.random, items[n % 5][1], n // 4) for n in range(90)
    ]
    records = [
        (n, f"{generator.prose(n % 7)} {copy} {generator.prose(n % 4)}")
        for n, copy in enumerate(edited_items)
    ]
    records += edge_case_documents() + [
        (100, f"{generator.prose(11_000)} {items[4][1].upper()}")
    ]
    items += [items[0], (7, None), (8, "the"), (None, "?!")]
    expected = [(n, expected_matches(items, text)) for n, text in records]
    assert 30 < sum(bool(matches) for _, matches in expected) < 80

    docs_df = create_documents_df(spark, records)
    benchmark_df = create_documents_df(spark, items, ITEMS_SCHEMA)
    actual = rows(find_contamination(docs_df, benchmark_df, block_chars=block_chars))
    assert_same_rows(
        [(n, [(match[0], match[3]) for match in matches]) for n, _, matches in actual],
        expected,
    )
    assert all(contaminated == bool(matches) for _, contaminated, matches in actual)
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id"), [(n,) for n, matches in expected if not matches]
    )


def test_spans_refer_to_the_original_text():
    matcher = ItemMatcher([(5, "What is the capital of Peru?")], 0.1, 20)
    text = "\U0001f600 -- so:  WHAT is\n\nthe capitol, of Peru!!! and so on"
    [[match]] = matcher.matches(pa.array([text])).to_pylist()
    assert (text[match["start"] : match["end"]], match["edits"]) == (
        "WHAT is\n\nthe capitol, of Peru",
        1,
    )


def test_empty_tables(spark):
    assert rows(
        find_contamination(
            create_documents_df(spark, [(1, "text")]),
            create_documents_df(spark, [], ITEMS_SCHEMA),
        )
    ) == [(1, False, [])]
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, []),
                create_documents_df(spark, [(1, "item " * 9)], ITEMS_SCHEMA),
            )
        )
        == []
    )


def test_flags_contaminated_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged_df = (
        benchmark_contamination(spark, data_dir).where("contaminated").select("doc_id")
    )
    assert_same_rows(flagged_df, sql_rows(data_dir, reference_sql))
