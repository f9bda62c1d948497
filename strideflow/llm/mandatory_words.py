"""Words that a text must hold for a regular expression to match in it.

The pattern's syntax tree is read from left to right. Pieces that can be spelled out
(literals, small character classes, alternatives, optional parts) extend the words read so
far; a piece that cannot ends them. Each ended run is a clause: one of its words occurs in
every match. Words are in lower case, for use on lower-cased text.

Patterns are Java's. Where Python reads one differently or not at all (nested classes,
possible set operations, Unicode case folding), there are no clauses, which is always safe.
"""

from __future__ import annotations

import re
import warnings
from re import _constants as syntax
from re import _parser

#: More alternatives than this end a run.
MOST_WORDS = 64
#: Characters of a class that is spelled out.
CLASS_SIZE = 8

Piece = tuple[set[str] | None, list[set[str]]]


def mandatory_words(pattern: str) -> list[set[str]]:
    """Clauses of words; every match holds at least one word of each clause."""
    if re.search(r"\(\?[a-zA-Z]*[uU]", pattern):
        return []
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        try:
            tree = _parser.parse(pattern)
        except (re.error, Warning):
            return []
    spelled, clauses = _sequence(tree)
    shortest = [{w for w in words if not any(v != w and v in w for v in words)}
                for words in ([spelled] if spelled is not None else clauses)]
    return [words for i, words in enumerate(shortest) if words != {""} and words not in shortest[:i]]


def _sequence(items) -> Piece:
    """All strings that the items can match, or None and the clauses of a match."""
    run, clauses, whole = {""}, [], True
    for kind, value in items:
        spelled, inner = _piece(kind, value)
        if spelled is not None and len(run) * len(spelled) <= MOST_WORDS:
            run = {a + b for a in run for b in spelled}
        else:
            clauses += [run, *inner]
            run, whole = spelled or {""}, False
    return (run, []) if whole else (None, [*clauses, run])


def _piece(kind, value) -> Piece:
    if kind is syntax.LITERAL and value < 128:
        return {chr(value).lower()}, []
    if kind is syntax.IN:
        return _characters(value), []
    if kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, []
    if kind is syntax.SUBPATTERN:
        return _sequence(value[-1])
    if kind is syntax.ATOMIC_GROUP:
        return _sequence(value)
    if kind is syntax.BRANCH:
        return _either([_sequence(branch) for branch in value[1]])
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        least, most, items = value
        once = _sequence(items)
        if most == 1:
            return once if least else _either([once, ({""}, [])])
        return None, ([once[0]] if once[0] is not None else once[1]) if least else []
    return None, []


def _characters(members) -> set[str] | None:
    """The characters of a class, or None if they are many or not all ASCII."""
    out: set[str] = set()
    for kind, value in members:
        if kind is syntax.LITERAL:
            low = high = value
        elif kind is syntax.RANGE:
            low, high = value
        else:
            return None
        if high > 127 or high - low >= CLASS_SIZE:
            return None
        out |= {chr(c).lower() for c in range(low, high + 1)}
    return out if len(out) <= CLASS_SIZE else None


def _either(branches: list[Piece]) -> Piece:
    """One of the branches: all their strings, or one clause made of each branch's best."""
    if all(spelled is not None for spelled, _ in branches):
        return set().union(*[spelled for spelled, _ in branches]), []
    best = [spelled if spelled is not None else max(clauses, key=lambda words: min(map(len, words)))
            for spelled, clauses in branches]
    return None, [set().union(*best)]
