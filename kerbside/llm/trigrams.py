"""Find candidate texts for a regular expression using an inverted trigram index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are taken over
UTF-8 bytes with A-Z lowercased, so one index serves case-sensitive and case-insensitive patterns.
Patterns are parsed with the private ``re`` parser, which is tested here on Python 3.13 only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as opcodes
from re import _parser

import numpy as np

# An exact-match set that would grow beyond this size is converted to a trigram query instead.
MAX_STRINGS = 64
_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    terms: frozenset[TrigramQuery | bytes]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(t.trigrams() if isinstance(t, TrigramQuery) else {t} for t in self.terms)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(
        _analyze_sequence(_parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """Posting lists for one shard of texts. Only the given trigrams are indexed."""

    def __init__(self, texts: list[str], trigrams: Iterable[bytes]) -> None:
        self._all = np.arange(len(texts))
        encoded = [text.encode().lower() for text in texts]
        end_offsets = np.cumsum([len(text) + 1 for text in encoded])
        data = np.frombuffer(b"\xff".join(encoded), np.uint8).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(2**24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(end_offsets, positions, "right")
        self._postings = np.unique(
            codes[positions].astype(np.int64) << 32 | text_indices
        )

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy the query."""
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            start, stop = np.searchsorted(
                self._postings, [code << 32, (code + 1) << 32]
            )
            return self._postings[start:stop] & 0xFFFFFFFF
        posting_lists = sorted(map(self.candidates, query.terms), key=len)
        combine = np.intersect1d if query.needs_all else np.union1d
        return reduce(combine, posting_lists) if posting_lists else self._all


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> set[str] | TrigramQuery:
    """Return the exact set of strings the nodes match if it is small and known, else a query."""
    required, exact = [], {""}
    for node in nodes:
        part = _analyze_node(*node, flags)
        if isinstance(part, set) and len(exact) * len(part) <= MAX_STRINGS:
            exact = {prefix + suffix for prefix in exact for suffix in part}
        elif isinstance(part, set):
            required.append(_to_query(exact))
            exact = part
        else:
            required += [_to_query(exact), part]
            exact = {""}
    return _all_of([*required, _to_query(exact)]) if required else exact


def _analyze_node(opcode: int, argument: object, flags: int) -> set[str] | TrigramQuery:
    if opcode is opcodes.LITERAL:
        return _analyze_char_class([argument], flags)
    if opcode is opcodes.IN and all(op is opcodes.LITERAL for op, _ in argument):
        return _analyze_char_class([code_point for _, code_point in argument], flags)
    if opcode is opcodes.SUBPATTERN:
        _, add_flags, del_flags, subpattern = argument
        return _analyze_sequence(subpattern, (flags | add_flags) & ~del_flags)
    if opcode is opcodes.BRANCH:
        return _merge_alternatives(
            [_analyze_sequence(branch, flags) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES:
        min_repeat, max_repeat, subpattern = argument
        part = _analyze_sequence(subpattern, flags)
        if (min_repeat, max_repeat) == (0, 1):
            return _merge_alternatives([{""}, part])
        return _to_query(part) if min_repeat else MATCH_ALL
    # Anchors are zero-width. Any other node is conservatively assumed to match anything.
    return {""} if opcode is opcodes.AT else MATCH_ALL


def _analyze_char_class(code_points: list[int], flags: int) -> set[str] | TrigramQuery:
    characters = {chr(code_point) for code_point in code_points}
    if flags & re.IGNORECASE and not flags & re.ASCII:
        # i, k and s have non-ASCII case variants, which lowercasing A-Z doesn't cover.
        if any(not c.isascii() or c in "iksIKS" for c in characters):
            return MATCH_ALL
    return {c.lower() if c.isascii() else c for c in characters}


def _merge_alternatives(
    alternatives: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))


def _to_query(part: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    encoded = (string.encode(errors="surrogatepass") for string in part)
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in encoded)


def _all_of(terms: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)
