"""Finding and redacting credentials through a trigram inverted index, in built-in functions only.

Every rule's pattern implies a Boolean query over trigrams. Intersecting and uniting the postings of those
trigrams gives the rule's candidate documents, and only they are searched with the pattern itself. A rule
without mandatory trigrams searches every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurerec.llm.columns import let, scan, unique_column_name, text_or_empty
from featurerec.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from featurerec.plans.scratch import materialize

REDACTED = "[REDACTED]"

_SPANS_TYPE = "array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern that never matches the empty string.

    Its leftmost non-overlapping matches are taken, and those whose ``group`` is under ``min_chars`` are dropped.
    The secret is the ``span_group``, which must end where the match does.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0
    span_group: int = 0


# Values assigned to telling names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    # Each run of the alphabet is tried once, at its first word that starts like a token: if that fails, so do the rest.
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?<![A-Za-z0-9_])(?=eyJ))"
        r"(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,})",
        span_group=1,
    ),
    SecretRule(
        "bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[A-Za-z0-9+/_.=-]{16,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """``trigram, block, postings``: which documents have three given bytes in a row, in lower case.

    A block is 64 consecutive ids and ``postings`` has a bit for each, so the most common trigram is spread over
    as many rows as the corpus has blocks. Rows with one id share a bit, and null ids share that of id 0. The
    index has all trigrams, for any later rules, unless it is limited to the given ``trigrams``.
    """
    lowered = documents.select(
        _doc_block_id().alias("block"),
        _doc_bitmask().alias("bit"),
        F.lower(text_or_empty()).cast("binary"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    occurrences = (
        lowered.toDF("block", "bit", "bytes")
        .withColumn("start", F.explode(starts))
        .select(
            "block",
            "bit",
            F.substr("bytes", "start", F.lit(3)).cast("string").alias("trigram"),
        )
    )
    wanted = (
        F.octet_length("trigram") == 3
        if trigrams is None
        else F.col("trigram").isin(sorted(trigrams))
    )
    return (
        occurrences.where(wanted)
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("postings"))
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """``doc_id, spans``, one row per input row, repeated rows and null ids included.

    A span is ``kind, start, end`` in code points, end exclusive. Spans are ordered by start and then as the
    rules are, and those of different rules may overlap. Null and empty texts have none. A stored
    :func:`trigram_index` of the same documents may be passed as ``index``.
    """
    return _with_spans(documents.select("doc_id", "text"), "spans", rules, index).drop(
        "text"
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTED
) -> DataFrame:
    """Replace what :func:`find_secrets` finds by ``marker``, once for spans that overlap.

    All rows stay. Those without a secret, null texts among them, are unchanged. In the others a column
    ``n_chars``, if there is one, follows the new text.
    """
    spans = unique_column_name(documents, "spans")
    found = F.size(spans) > 0
    marked = _with_spans(documents, spans, rules, None)
    redacted = marked.withColumn(
        "text",
        F.when(found, _redact_spans(F.col(spans), marker)).otherwise(F.col("text")),
    )
    if size_type := dict(documents.dtypes).get("n_chars"):
        size = F.when(found, F.length("text").cast(size_type)).otherwise(
            F.col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", size)
    return redacted.drop(spans)


def candidate_postings(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """``block, postings`` for the blocks that have a candidate. ``postings`` has a bitmap for each query."""

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(
                F.try_element_at("by_trigram", F.lit(query)), F.lit(0).cast("bigint")
            )
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right)
                if isinstance(query, AllOf)
                else left.bitwiseOR(right)
            ),
            map(evaluate, query.parts),
        )

    asked = index.where(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_in, queries))))
    )
    by_trigram = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("by_trigram")
    postings = F.array(*map(evaluate, queries)).cast("array<bigint>").alias("postings")
    blocks = asked.groupBy("block").agg(by_trigram).select("block", postings)
    return blocks.where(F.exists("postings", lambda bitmap: bitmap != 0))


def _doc_block_id() -> Column:
    return F.shiftright(F.zeroifnull(F.col("doc_id").cast("bigint")), 6)


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(zeroifnull(bigint(doc_id)) & 63))")


def _with_spans(
    documents: DataFrame,
    name: str,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
) -> DataFrame:
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_trigram_index(
            documents, set().union(*map(trigrams_in, queries.values()))
        )
    block, postings, text = (
        unique_column_name(documents, column)
        for column in ("block", "postings", "whole")
    )
    candidates = materialize(candidate_postings(index, list(queries.values()))).toDF(
        block, postings
    )
    joined = (
        documents.withColumn(block, _doc_block_id())
        .join(candidates, block, "left")
        .withColumn(text, text_or_empty())
    )

    nothing, parts = F.array().cast(_SPANS_TYPE), []
    for number, rule in enumerate(rules):
        matches = F.col(text).rlike(rule.pattern)
        if rule in queries:
            matches = F.when(
                F.col(postings)[list(queries).index(rule)].bitwiseAND(_doc_bitmask())
                != 0,
                matches,
            )
        parts.append(
            F.when(matches, _rule_spans(F.col(text), rule, number)).otherwise(nothing)
        )
    kinds = F.array(*(F.lit(rule.kind) for rule in rules)).cast("array<string>")
    spans = F.transform(
        F.sort_array(F.concat(nothing, *parts)),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    # Passing through a generator keeps the optimizer from repeating the search wherever the spans are used.
    return joined.withColumn(name, F.explode(F.array(spans))).drop(
        block, postings, text
    )


def _rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """A rule's spans. The lengths of the matches and of the gaps between them add up to their places."""

    def lengths(strings: Column, name: str) -> Column:
        return F.transform(strings, lambda string: F.length(string)).alias(name)

    steps = F.arrays_zip(
        lengths(F.split(text, rule.pattern), "gap"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0), "size"),
        lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), "measured"
        ),
        lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.span_group), "span"
        ),
    )

    def place(steps: Column) -> Column:
        advances = F.transform(steps, lambda step: step["gap"] + step["size"])
        ends = F.slice(
            scan(advances, lambda total, advance: total + advance), 2, F.size(steps)
        )
        return F.zip_with(
            steps,
            ends,
            lambda step, end: F.when(
                step.measured >= rule.min_chars,
                F.struct(end - step.span, F.lit(number), end),
            ),
        )

    return F.filter(let(steps, place), lambda span: span.isNotNull()).cast(_SPANS_TYPE)


def _redact_spans(spans: Column, marker: str) -> Column:
    """The text without its spans. It is cut as an array, since each substring would count from the text's start."""

    def rebuild(chars: Column) -> Column:
        def until(span: Column, covered: Column) -> Column:
            stop = F.coalesce(span["start"], F.size(chars))
            plain = F.array_join(F.slice(chars, covered + 1, stop - covered), "")
            return F.when(span.isNull(), plain).when(
                stop >= covered, F.concat(plain, F.lit(marker))
            )

        return F.array_join(
            F.zip_with(spans, scan(spans["end"], F.greatest), until), ""
        )

    return let(F.split(text_or_empty(), ""), rebuild)
