"""Sparse TF-IDF cosine similarity between a passage and templates, using an inverted index."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from kerbside.llm.texts import expand_ranges

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_words(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def hash_trigrams(hashes: np.ndarray) -> np.ndarray:
    """Combine every three consecutive word hashes into a trigram hash."""
    return (
        hashes[:-2] * _HASH_MULTIPLIERS[0]
        + hashes[1:-1] * _HASH_MULTIPLIERS[1]
        + hashes[2:] * _HASH_MULTIPLIERS[2]
    )


class TfidfIndex:
    """An inverted index of templates, with terms weighted by ``(1 + log(count)) * idf``.

    Document frequency is the number of distinct ``labels`` with a template containing the term.
    Unseen terms get the highest IDF, so they lower a passage's similarity instead of being ignored.
    """

    def __init__(self, templates: Sequence[np.ndarray], labels: Sequence[str]) -> None:
        terms, counts = zip(
            *(np.unique(template, return_counts=True) for template in templates),
            strict=True,
        )
        self._sizes = np.array([len(template_terms) for template_terms in terms])
        template_ids = np.repeat(np.arange(len(terms)), self._sizes)
        self._terms, term_ids = np.unique(np.concatenate(terms), return_inverse=True)
        classes, class_ids = np.unique(labels, return_inverse=True)
        doc_freqs = np.bincount(
            np.unique(term_ids * len(classes) + class_ids[template_ids]) // len(classes)
        )
        self._rarity = 1 + np.log((1 + len(classes)) / (1 + np.r_[doc_freqs, 0]))

        weights = (1 + np.log(np.concatenate(counts))) * self._rarity[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        term_order = np.argsort(term_ids, kind="stable")
        self._owners = template_ids[term_order]
        self._weights = weights[term_order]
        self._starts = np.cumulative_sum(np.bincount(term_ids), include_initial=True)

    def compare(self, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each template's cosine similarity and the fraction of its terms in the passage."""
        terms, counts = np.unique(passage, return_counts=True)
        term_ids = np.searchsorted(self._terms, terms)
        is_known = self._terms.take(term_ids, mode="clip") == terms
        weights = (1 + np.log(counts)) * self._rarity[np.where(is_known, term_ids, -1)]
        starts = self._starts[term_ids[is_known]]
        sizes = self._starts[term_ids[is_known] + 1] - starts
        postings = expand_ranges(starts, sizes)
        products = np.repeat(weights[is_known], sizes) * self._weights[postings]
        template_ids = self._owners[postings]
        n_templates = len(self._sizes)
        cosines = np.bincount(template_ids, products, n_templates) / (
            np.linalg.norm(weights) or 1
        )
        return (
            cosines.round(9),
            np.bincount(template_ids, minlength=n_templates) / self._sizes,
        )
