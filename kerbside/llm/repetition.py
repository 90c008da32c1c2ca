"""Word, symbol and repetition counts that don't require a tokenizer vocabulary."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from kerbside.llm.texts import TokenizedTexts

WINDOW_WORDS = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WHITESPACE = " \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_counts(texts: list[str], words: TokenizedTexts) -> np.ndarray:
    """Return one row of ``COUNT_COLUMNS`` values per text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a window of ``WINDOW_WORDS`` words that occurs more than once in the text,
    including its first occurrence.
    """
    return np.column_stack(
        [
            np.diff(words.offsets),
            words.totals(pc.utf8_length(words.distinct).to_numpy()),
            words.totals(
                pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()
            ),
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words),
        ]
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> list[int]:
    """Count the words covered by repeated windows in each text.

    Window hashes rule out most texts cheaply. The remaining candidates are compared exactly.
    """
    hashes = words.indices.astype(np.uint64)
    for shift in range(1, WINDOW_WORDS):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + words.indices[shift:].astype(
            np.uint64
        )
    counts = []
    for start, end in pairwise(words.offsets.tolist()):
        window_hashes = hashes[start : max(start, end - WINDOW_WORDS + 1)]
        sorted_hashes = np.sort(window_hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        covered = np.zeros(end - start, bool)
        if len(duplicate_hashes):
            candidates = np.flatnonzero(np.isin(window_hashes, duplicate_hashes))
            spans = candidates[:, None] + np.arange(WINDOW_WORDS)
            windows = list(map(bytes, words.indices[start + spans]))
            window_counts = Counter(windows)
            covered[spans[[window_counts[window] > 1 for window in windows]]] = True
        counts.append(np.count_nonzero(covered))
    return counts
