"""Detect the licences in a text using cosine similarity, verified against their names and terms.

Related licences share most of their words, so similarity alone would misidentify them. The text
left over after matching is searched for licence terms and declarations that match no template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.tfidf import TfidfIndex, hash_trigrams, hash_words

UNKNOWN = "NOASSERTION"
RESERVED = "LicenseRef-All-Rights-Reserved"
# Templates with fewer words are treated as licence names, and all others as licence texts.
MIN_WORDING_WORDS = 20
# Minimum fraction of a licence text that a match must cover, and maximum number of consecutive
# inserted words (enough for an address).
LEAST_SHARE, MOST_ADDED = 0.7, 12
# Apart from placeholders, a match may omit one word per this many template words, to allow for a
# spelling variant or a missing appendix line.
WORDS_PER_MISMATCH = 150

# Words ignored in names, placeholders for a holder or work, and qualifiers that change the terms.
STOP_WORDS = set(
    "a an any at both conditions either international later license licensed licenses of only"
    " option or terms the under v version your".split()
)
PLACEHOLDER_WORDS = set(
    "and author authors contributors copyright holder holders its or program the this".split()
)
QUALIFIERS = set(
    "academic commercial educational evaluation except may military must no non noncommercial not"
    " only personal prohibited shall unless without".split()
)

# Matches a word or a version number.
TERM_PATTERN = re.compile(r"([^\W\d_]+|\d+(?:\.\d+)*)")
_URL_PATTERN = re.compile(r"(?:https?://|www\.)\S+")
# Phrases that introduce a licence name. Strong ones always count; weak ones count only if the text
# after them refers to a licence.
_STRONG_DECLARATION_PATTERN = r"spdx-license-identifier:|^[^\w\n]*license[ \t]*:|licensed\W+(?:\w+\W+){0,3}?under\b"
_WEAK_DECLARATION_PATTERN = (
    r"(?:released|distributed|available|provided|published|modify\W+it)\W+under\b"
    r"|subject\W+to\b|governed\W+by\b"
)
_NAMES_END_PATTERN = (
    r"(?<!\bv)[.!?;](?:\s|$)|\n[^\w\n]*\n|\*/|-->|\"{3}"
    r"|\b(?:see|as|that|which|found|for|you|copyright|spdx)\b"
)
_DECLARATION_PATTERN = re.compile(
    rf"(?ms)(\bnot\W+)?(?:({_STRONG_DECLARATION_PATTERN})|{_WEAK_DECLARATION_PATTERN})((?:(?!{_NAMES_END_PATTERN}).)*+)"
)
_CONJUNCTION_PATTERN = re.compile(r"(?<!-)\b(?:and|or|with)\b|(?<=\w)/(?=\w)")
# Grant phrases signal licence terms in any file; the broader stipulations only in a licence file.
_GRANT_PATTERN = (
    r"permission\W+(?:is\W+(?:hereby\W+)?granted|to\W+use\W+copy)|redistribution\W+and\W+use"
    r"|you\W+can\W+redistribute|free\W+and\W+unencumbered"
)
_STIPULATION_PATTERN = (
    rf"{_GRANT_PATTERN}|\b(?:permi(?:ssion|tted)|shall|must|may\W+(?:not|only)|prohibit|forbid|restrict"
    r"|(?:non)?commercial|exception|(?:use|purposes)\W+only|additional\W+(?:terms|conditions))"
)
_RIGHTS_RESERVED_PATTERN = r"all\W+rights\W+reserved"

Match = tuple[str, float | None]


class LicenceMatcher:
    """Match texts against an index of ``(licence, text)`` templates.

    ``cue`` is a prefilter regex: a text with no case-insensitive match for it has no licence.
    """

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_similarity: float
    ) -> None:
        self._licences = [name for name, _ in templates]
        self._min_similarity = min_similarity
        self._words = [
            TERM_PATTERN.findall(normalise_text(text)) for _, text in templates
        ]
        self._names, self._naming = {}, defaultdict(set)
        for template_id, words in enumerate(self._words):
            if len(words) < MIN_WORDING_WORDS:
                self._names[template_id] = _name_words(" ".join(words))
                self._naming[self._licences[template_id]] |= self._names[template_id]
        if not (templates and all(self._names.values())):
            raise ValueError("there must be templates, and each needs a telling word")
        self._wordings = {
            template_id: _LicenceText(words, self._naming[self._licences[template_id]])
            for template_id, words in enumerate(self._words)
            if template_id not in self._names
        }
        terms = [
            (
                hash_words([*self._names[template_id]])
                if template_id in self._names
                else _terms(words)
            )
            for template_id, words in enumerate(self._words)
        ]
        self._index = TfidfIndex(terms, self._licences)
        base_pattern = rf"licen[cs]|{_WEAK_DECLARATION_PATTERN}|{_GRANT_PATTERN}|{_RIGHTS_RESERVED_PATTERN}"
        uncovered_templates = (
            words
            for words in self._words
            if not re.search(base_pattern, " ".join(words))
        )
        self.cue = "|".join(
            [
                base_pattern,
                *sorted({_prefilter_pattern(words) for words in uncovered_templates}),
            ]
        )

    def find(self, text: str, is_licence_file: bool) -> list[Match]:
        """Return each detected licence with its similarity, and ``UNKNOWN`` for unrecognised ones."""
        matches, remainder = self._copies(normalise_text(text))
        for negation, is_strong, names in _DECLARATION_PATTERN.findall(remainder):
            declared = [(UNKNOWN, None)] if negation else list(self._listed(names))
            if (
                is_strong
                or "licens" in names
                or any(licence != UNKNOWN for licence, _ in declared)
            ):
                matches += declared
        remainder = _DECLARATION_PATTERN.sub("\n", remainder)
        matches += filter(
            None, (self._named(line, in_full=True) for line in remainder.splitlines())
        )
        if re.search(
            _STIPULATION_PATTERN if is_licence_file else _GRANT_PATTERN, remainder
        ):
            matches.append((UNKNOWN, None))
        return matches or [(RESERVED, None)] * bool(
            re.search(_RIGHTS_RESERVED_PATTERN, remainder)
        )

    def _copies(self, text: str) -> tuple[list[Match], str]:
        """Return the licence text matches, longest first, and the text with them removed."""
        parts = TERM_PATTERN.split(text)
        words, matches = np.array(parts[1::2], object), []
        unigrams = hash_words(words)
        trigrams = hash_trigrams(unigrams)
        is_matched = np.zeros(len(words), bool)
        _, coverage = self._index.compare(np.r_[unigrams, trigrams])
        candidates = [
            template_id
            for template_id in self._wordings
            if coverage[template_id] >= LEAST_SHARE
        ]
        for template_id in sorted(candidates, key=lambda i: -len(self._words[i])):
            for start, stop in self._wordings[template_id].copies(
                words, trigrams, is_matched
            ):
                span_terms = np.r_[unigrams[start:stop], trigrams[start : stop - 2]]
                similarities, _ = self._index.compare(span_terms)
                if similarities[template_id] >= self._min_similarity:
                    matches.append(
                        (self._licences[template_id], similarities[template_id])
                    )
                    is_matched[start:stop] = True
                    parts[2 * start + 1 : 2 * stop] = ["\n\n"] + [""] * (
                        2 * (stop - start - 1)
                    )
        return matches, "".join(parts)

    def _listed(self, names: str) -> Iterator[Match]:
        """Yield a match for each licence name in a declaration.

        A list without a full stop runs into the following text, so parsing stops at an entry that
        matches only when truncated to its first line.
        """
        for name in filter(_name_words, _CONJUNCTION_PATTERN.split(names)):
            match = self._named(name)
            if not match and (match := self._named(name.partition("\n")[0])):
                yield match
                return
            yield match or (UNKNOWN, None)

    def _named(self, passage: str, in_full: bool = False) -> Match | None:
        """Return the most similar licence name that matches the passage, if any.

        The passage must contain all of the name's words, including its version, and no significant
        word outside that licence's names.
        """
        words = _name_words(passage)
        if not any(
            words <= name_words for name_words in self._naming.values() if words
        ):
            return None
        similarities, _ = self._index.compare(hash_words([*words]))
        for template_id in sorted(self._names, key=lambda i: -similarities[i]):
            licence = self._licences[template_id]
            if similarities[template_id] >= self._min_similarity:
                is_partial = (
                    in_full
                    and "license" in self._words[template_id]
                    and "license" not in passage
                )
                if (
                    self._names[template_id] <= words <= self._naming[licence]
                    and not is_partial
                ):
                    return licence, similarities[template_id]
        return None


class _LicenceText:
    """A licence notice or full-text template, with the trigrams that make up its title flagged."""

    def __init__(self, words: list[str], name_words: set[str]) -> None:
        self._words = np.array(words, object)
        self._version = _version(words)
        self._phrases = hash_trigrams(hash_words(words))
        name_words = name_words | {"license", "version"}
        is_name_word = np.array(
            [word.removesuffix(".0") in name_words for word in words]
        )
        self._is_title = is_name_word[:-2] & is_name_word[1:-1] & is_name_word[2:]

    def copies(
        self, words: np.ndarray, trigrams: np.ndarray, is_matched: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the word spans that match this template, allowing for filled-in placeholders."""
        is_shared = _phrase_coverage_mask(_is_in(trigrams, self._phrases)) & ~is_matched
        shared_positions = np.flatnonzero(is_shared)
        run_bounds = np.r_[
            0,
            np.flatnonzero(np.diff(shared_positions) > MOST_ADDED + 1) + 1,
            len(shared_positions),
        ]
        for run in np.flatnonzero(
            np.diff(run_bounds) >= LEAST_SHARE * len(self._words)
        ):
            start = shared_positions[run_bounds[run]]
            stop = shared_positions[run_bounds[run + 1] - 1] + 1
            # Nearby text may share a trigram, so trim to the template's first and last matches.
            span_trigrams = trigrams[start : stop - 2]
            first, last = self._phrases[_is_in(self._phrases, span_trigrams)][[0, -1]]
            start = start + np.argmax(span_trigrams == first)
            stop = stop - np.argmax(span_trigrams[::-1] == last)
            is_present = _is_in(self._phrases, trigrams[start : stop - 2])
            added = words[start:stop][~is_shared[start:stop]]
            missing = [
                word
                for word in self._words[~_phrase_coverage_mask(is_present)]
                if word not in PLACEHOLDER_WORDS
            ]
            if (
                is_present[self._is_title].all()
                and self._version in (None, _version(words[start:stop]))
                and len(missing) <= len(self._words) // WORDS_PER_MISMATCH
                and QUALIFIERS.isdisjoint([*added, *missing])
            ):
                yield start, stop


def normalise_text(text: str) -> str:
    return _URL_PATTERN.sub(" ", text.lower()).replace("licenc", "licens")


def _terms(words: Sequence[str]) -> np.ndarray:
    unigrams = hash_words(words)
    return np.r_[unigrams, hash_trigrams(unigrams)]


def _name_words(name: str) -> set[str]:
    """Return the significant words of a lowercased licence name.

    "gplv3", "gpl-3.0-only" and "version 3 of the gpl" all produce the same set.
    """
    words = TERM_PATTERN.findall(re.sub(r"v(?=\d)", " ", name))
    return {word.removesuffix(".0") for word in words} - STOP_WORDS


def _version(words: Sequence[str]) -> str | None:
    versions = (
        b for a, b in pairwise(words) if a in ("version", "v") and b[0].isdigit()
    )
    return next(versions, None)


def _prefilter_pattern(words: list[str]) -> str:
    """Build a regex for the template's longest alphabetic bigram, or its longest word if none."""
    bigrams = [rf"{a}[\W_]+{b}" for a, b in pairwise(words) if (a + b).isalpha()]
    return r"(?:^|[\W\d_])" + max(
        bigrams or words, key=lambda term: (not term[0].isdigit(), len(term))
    )


def _is_in(terms: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(terms, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _phrase_coverage_mask(trigram_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by at least one selected trigram."""
    return np.convolve(trigram_mask, np.ones(3, bool))
