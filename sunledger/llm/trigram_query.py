"""Convert a regular expression into a query for the trigrams a match requires (after Cox, 2012).

A trigram is three UTF-8 bytes, with A-Z lowercased, packed into an integer. Queries may produce
false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# Subexpressions that can match more strings than this are not expanded into exact string sets.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = int | AllOf | AnyOf
ANY_TEXT = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Return the query for `pattern` under `re.ASCII`, or `ANY_TEXT` if no trigram is required."""
    return _as_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[int]:
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact strings the concatenated nodes match, or a query if there are too many."""
    required_parts: list[set[bytes] | Query] = []
    exact_strings = {b""}
    for part in (_analyse_node(opcode.name, argument) for opcode, argument in nodes):
        if not isinstance(part, set):
            required_parts += [exact_strings, part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required_parts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*required_parts, exact_strings]))
        if required_parts
        else exact_strings
    )


def _analyse_node(opcode: str, argument) -> set[bytes] | Query:
    match opcode, argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_CLASS_SIZE:
            return _merge_alternatives(
                [_analyse_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _merge_alternatives(
                [_analyse_node(member.name, value) for member, value in members]
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, subpattern) if (
            not added_flags & re.UNICODE
        ):
            return _analyse_sequence(subpattern)
        case "ATOMIC_GROUP", subpattern:
            return _analyse_sequence(subpattern)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, subpattern):
            return _merge_alternatives([_analyse_sequence(subpattern), {b""}])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            subpattern,
        ):
            required = _analyse_sequence([*subpattern] * min(min_count, 3))
            return required if min_count == max_count <= 3 else _as_query(required)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return ANY_TEXT


def _merge_alternatives(alternatives: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _as_query(part: set[bytes] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2))
        for literal in sorted(part)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(query for query in queries if query != ANY_TEXT))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if ANY_TEXT in parts:
        return ANY_TEXT
    return parts[0] if len(parts) == 1 else AnyOf(parts)
