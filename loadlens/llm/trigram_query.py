"""Compile a regular expression to a Boolean query of the trigrams that a matching text must contain (Cox, 2012).

A trigram is three UTF-8 bytes, ASCII-lowercased and packed into an integer. Patterns are parsed with Python's regex
parser. Unsupported constructs add no constraint, so a query may return false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

# Maximum number of alternative literals to track while expanding a pattern.
_MAX_LITERALS = 32
_MAX_CLASS_SIZE = 8
_REPEATS = (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset[Query]


Query = int | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the query for a pattern matched with ``re.ASCII``. Return ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(_parser.parse(pattern, re.ASCII))


def trigrams_in(query: Query) -> set[int]:
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.terms))
    )


def extract_trigrams(content: bytes) -> list[int]:
    return [
        int.from_bytes(content[start : start + 3].lower())
        for start in range(len(content) - 2)
    ]


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Build an AND query from a sequence's literals, starting a new term at the size limit or a non-literal part."""
    terms, literals = [], {b""}
    for part in _analyze_sequence(items):
        if isinstance(part, set) and len(literals) * len(part) <= _MAX_LITERALS:
            literals = {prefix + suffix for prefix in literals for suffix in part}
        else:
            terms.append(_literals_query(literals))
            literals = part if isinstance(part, set) else {b""}
            terms.append(MATCH_ALL if isinstance(part, set) else part)
    return _all_of([*terms, _literals_query(literals)])


def _analyze_sequence(items: Iterable[tuple]) -> Iterator[set[bytes] | Query]:
    """Yield, for each part of a sequence, the literals it can match if known, or else a query it must satisfy."""
    for opcode, value in items:
        if opcode is op.LITERAL:
            yield {_encode_code_point(value)}
        elif opcode is op.IN:
            yield _expand_character_class(value)
        elif opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
            yield {b""}
        elif opcode is op.SUBPATTERN and not value[1] & re.UNICODE:
            yield from _analyze_sequence(value[3])
        elif opcode is op.BRANCH:
            yield _analyze_alternation(value[1])
        elif opcode in _REPEATS and value[:2] == (0, 1):
            yield _analyze_alternation([[], value[2]])
        elif opcode in _REPEATS:
            min_repeats, max_repeats, body = value
            # Unroll at most three repetitions; a fourth would add no new trigrams.
            yield from _analyze_sequence(list(body) * min(min_repeats, 3))
            if max_repeats > min(min_repeats, 3):
                yield MATCH_ALL
        else:
            yield MATCH_ALL


def _analyze_alternation(branches: list) -> set[bytes] | Query:
    branch_literals = [_spellings(branch) for branch in branches]
    if all(branch_literals) and sum(map(len, branch_literals)) <= _MAX_LITERALS:
        return set().union(*branch_literals)
    return _any_of(map(_sequence_query, branches))


def _spellings(items: Iterable[tuple]) -> set[bytes] | None:
    literals = {b""}
    for part in _analyze_sequence(items):
        if not isinstance(part, set) or len(literals) * len(part) > _MAX_LITERALS:
            return None
        literals = {prefix + suffix for prefix in literals for suffix in part}
    return literals


def _expand_character_class(character_class: list[tuple]) -> set[bytes] | Query:
    if any(opcode not in (op.LITERAL, op.RANGE) for opcode, _ in character_class):
        return MATCH_ALL
    ranges = [
        (value, value) if opcode is op.LITERAL else value
        for opcode, value in character_class
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_CLASS_SIZE:
        return MATCH_ALL
    return {
        _encode_code_point(code_point)
        for first, last in ranges
        for code_point in range(first, last + 1)
    }


def _encode_code_point(code_point: int) -> bytes:
    return chr(code_point).encode(errors="surrogatepass").lower()


def _literals_query(literals: set[bytes]) -> Query:
    trigram_sets = {frozenset(extract_trigrams(literal)) for literal in literals}
    return _any_of(
        _all_of(trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(query.terms if isinstance(query, AllOf) else {query} for query in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
