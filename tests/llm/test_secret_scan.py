"""Test secret detection against a brute-force regex scan. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurerec.llm.queries import secret_report
from featurerec.llm.secret_scan import (
    RULES,
    SecretRule,
    candidate_postings,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from featurerec.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import TextGenerator, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, final_plan, rows, sql_rows

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f600",
        "İ",
    ],
    *[
        "short",
        "longenough1",
        "AKIA",
        "AKIA" + "X" * 11,
        "Z9",
        "0123456789abcdef",
        "f" * 31,
    ],
]
SAMPLE_SECRETS = [
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_test_" + "x" * 16,
    "AIza" + "x" * 35,
    ".".join(["eyJ" + "x" * 9] * 3),
    "Authorization: Bearer " + "x" * 16,
    "ftp://someone:madeup@host.test",
]


def find_secret_spans(text, rules=RULES):
    matches = [
        (match.start(rule.span_group), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def expected_redaction(text):
    segments, offset = [], 0
    for _, start, end in find_secret_spans(text):
        if start >= offset:
            segments += [text[offset:start], "[REDACTED]"]
        offset = max(offset, end)
    return text and "".join(segments) + text[offset:]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def secret_edge_case_documents():
    rng = random.Random(15)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)] + [
        f"see {text} now" for text in SAMPLE_SECRETS
    ]
    texts += [
        "token=token: hiddenbyfailure",
        "é token=12345678 " * 700,
        "secret=" + "a" * 32,
    ]
    return [
        *enumerate(texts),
        *edge_case_documents(),
        (None, "passwd: 12345678"),
        (9009, "token='abcdefgh'"),
    ]


def test_indexed_scan_finds_all_matches(spark):
    records = secret_edge_case_documents()
    documents_df = create_documents_df(spark, records)
    expected = [(doc_id, find_secret_spans(text)) for doc_id, text in records]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    secrets_df = find_secrets(documents_df)
    assert_same_rows(secrets_df, expected)
    assert "Python" not in final_plan(secrets_df)
    assert_same_rows(
        find_secrets(documents_df, index=build_trigram_index(documents_df)), expected
    )
    assert rows(find_secrets(create_documents_df(spark, []))) == []


def test_redaction_changes_only_secrets(spark):
    records = [(doc_id, text, -1) for doc_id, text in secret_edge_case_documents()]
    documents_df = create_documents_df(
        spark, records, "doc_id bigint, text string, n_chars bigint"
    )
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars", "Spans"),
        [
            (
                n,
                expected_redaction(text),
                len(expected_redaction(text)) if find_secret_spans(text) else -1,
                "Spans",
            )
            for n, text, _ in records
        ],
    )


def test_candidates_contain_all_required_trigrams(spark):
    generator = TextGenerator(16)
    records = [(n, generator.prose(50)) for n in range(200)] + [
        (70, "a TOKEN"),
        (71, "toke oken"),
        (72, "toke"),
    ]
    candidates_df = candidate_postings(
        build_trigram_index(create_documents_df(spark, records)),
        [build_trigram_query("token=")],
    )
    assert rows(candidates_df) == []
    candidates_df = candidate_postings(
        build_trigram_index(create_documents_df(spark, records)),
        [build_trigram_query("token")],
    )
    assert rows(candidates_df) == [(1, [1 << 6 | 1 << 7])]


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    secrets_df = find_secrets(
        create_documents_df(spark, [(1, "pin 1234"), (2, None)]),
        [SecretRule("pin", r"\d{4}")],
    )
    assert_same_rows(secrets_df, [(1, [("pin", 4, 8)]), (2, [])])


def test_repeated_partial_matches_do_not_stall_scan(spark):
    prefix = "eyJ-" * 100_000
    token = ".".join(["eyJ" + "x" * 9] * 3)
    secrets_df = find_secrets(create_documents_df(spark, [(1, f"{prefix} {token}")]))
    assert rows(secrets_df) == [
        (1, [("jwt", len(prefix) + 1, len(prefix) + 1 + len(token))])
    ]


def test_tokens_after_hyphens_and_long_url_credentials_are_redacted(spark):
    # The token and URL credentials are fake.
    token = ".".join(["eyJ" + "x" * 9] * 3)
    incomplete_url = "://u:" * 50_000 + "p:" * 100_000
    cases = [
        (f"é session-{token} a-b--{token}", "é session-[REDACTED] a-b--[REDACTED]"),
        (f"x{token} keyJ-{token}", f"x{token} keyJ-[REDACTED]"),
        (f"https://{'u' * 129}:madeup@host.test", "https[REDACTED]host.test"),
        (f"https://someone:{'p' * 5000}@host.test", "https[REDACTED]host.test"),
        (incomplete_url, incomplete_url),
    ]
    redacted_df = redact_secrets(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("Abcd") == AllOf(frozenset({"abc", "bcd"}))
    assert build_trigram_query("ab[cd].*xyz") == AllOf(
        frozenset({AnyOf(frozenset({"abc", "abd"})), "xyz"})
    )
    for pattern in ["[0-9a-f]{32,}", "abc|d", "(abc)?", r"\p{L}abc", "[a-z&&[^x]]abc"]:
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        "(ab|c)+d?(efg|hi*j){2,4}k",
        "a[bB-D]{4}e(?=f)f?",
        "(?:abc.)*de+fgh",
        "x(yz){0}w[^a]vvv",
        RULES[0].pattern,
    ],
)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert not re.search(pattern, text, re.ASCII) or matches_query(
        build_trigram_query(pattern), text
    )


def test_secret_report_matches_reference_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    base_kinds = ("assign", "access", "hex")
    expected = []
    for doc_id, text in sql_rows(data_dir, "SELECT doc_id, text FROM documents"):
        spans = [":".join(map(str, span)) for span in find_secret_spans(text)]
        digest = hashlib.sha256(
            ",".join(span for span in spans if span.startswith(base_kinds)).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(s.startswith(kind) for s in spans) for kind in base_kinds),
                digest,
                ",".join(spans),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(secret_report(spark, data_dir), expected)
