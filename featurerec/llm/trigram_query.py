"""Derive a Boolean trigram query from a regular expression (Cox, 2012).

A text can only match the expression if the trigrams of its lowercase form satisfy the query. The derivation
is conservative: unsupported constructs are assumed to match anything.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

# Maximum number of exact strings to enumerate for a subexpression.
_MAX_EXACT_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of ``parts``, each of which is a trigram or a subquery."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of ``parts``."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a pattern's query, or ``MATCH_ALL`` if it has no required trigrams or uses Java-specific syntax."""
    try:
        with warnings.catch_warnings(action="error"):
            tree = parser.parse(pattern)
    except (re.error, FutureWarning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(tree))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AllOf) else {query} for query in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subexpression's set of exact strings to a query. An existing query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    conjuncts, exact_strings = [], {""}
    for analysis in _analyze_nodes(nodes):
        if (
            isinstance(analysis, set)
            and len(exact_strings) * len(analysis) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
        elif isinstance(analysis, set):
            conjuncts, exact_strings = [*conjuncts, exact_strings], analysis
        else:
            conjuncts, exact_strings = [*conjuncts, exact_strings, analysis], {""}
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_nodes(nodes: Iterable[tuple]) -> Iterator[set[str] | Query]:
    for opcode, operand in nodes:
        if opcode is syntax.LITERAL:
            yield _analyze_character_class([(opcode, operand)])
        elif opcode is syntax.IN:
            yield _analyze_character_class(operand)
        elif opcode is syntax.SUBPATTERN:
            yield from _analyze_nodes(operand[-1])
        elif opcode is syntax.BRANCH:
            yield _analyze_alternation(map(_analyze_sequence, operand[1]))
        elif opcode in _REPEATS:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                yield _analyze_alternation([{""}, _analyze_sequence(body)])
            else:
                yield from _analyze_nodes(list(body) * min(min_repeats, 3))
                if max_repeats > min(min_repeats, 3):
                    yield MATCH_ALL
        elif opcode not in _ZERO_WIDTH:
            yield MATCH_ALL


def _analyze_alternation(branches: Iterable[set[str] | Query]) -> set[str] | Query:
    branches = list(branches)
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_character_class(members: list[tuple]) -> set[str] | Query:
    """Enumerate a character class only if it is printable ASCII, where both regex dialects and all case mappings agree."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        operand if opcode is syntax.RANGE else (operand, operand)
        for opcode, operand in members
    ]
    if any(low < ord(" ") or high > ord("~") for low, high in ranges):
        return MATCH_ALL
    chars = {chr(code).lower() for low, high in ranges for code in range(low, high + 1)}
    return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL
