from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from kerbside.llm.fertility import (
    ToleranceBand,
    apply_fertility_rules,
    measure_fertility,
)
from kerbside.llm.repetition import text_counts
from kerbside.llm.texts import TokenizedTexts
from kerbside.llm.vocabularies import vocabulary_path
from kerbside.sources.frames import create_small_df
from tests.llm.corpus import collect_by_id, documents, edge_case_rows, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TO_GEORGIAN = {ord("a") + offset: 0x10D0 + offset for offset in range(26)}


def get_vocabulary_paths():
    return [
        vocabulary_path("piece_bpe_32k.model"),
        vocabulary_path("byte_bpe_multi_50k.tiktoken"),
    ]


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a a a a a ", "b#😀 ", "\n", "\r", "\x0b", "\u00a0", "\x1c"]
            )
        ),
        min_size=1,
        max_size=4,
    )
)
def test_text_counts_match_reference_implementation(fragments):
    texts = ["".join(parts) for parts in fragments]
    assert text_counts(texts, TokenizedTexts.of(pa.array(texts))).tolist() == list(
        map(plain_counts, texts)
    )


def test_fertility_metrics_match_tokenizer_output(spark):
    text = generate_text(1, 5) + " 𓀀𓀁"
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_vocabulary_paths()[0]
    )
    ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    row = measure_fertility(
        documents(spark, [(1, text)]), get_vocabulary_paths()
    ).first()
    n_chars = len(text.replace(" ", ""))
    n_fallbacks = sum(map(tokenizer.is_byte, ids))
    expected = (
        len(ids),
        n_chars / len(ids),
        n_fallbacks / len(ids),
        entropy / math.log2(len(ids)),
    )
    assert row.script == "LATIN" and row.fertility[0] == pytest.approx(expected)
    assert row.fertility[1].fallback_share > 0


def test_tolerance_bands_are_computed_per_script_and_language(spark):
    rows = [(n, generate_text(n, 20)) for n in range(30)]
    rows += [
        (n, generate_text(n, 20).lower().translate(TO_GEORGIAN)) for n in range(30, 60)
    ]
    # Synthetic outliers: Latin text with a hieroglyph before each space, and low-entropy text
    # made of three words in arbitrary order.
    garbled_text = generate_text(60, 20).replace(" ", "𓀀 ")
    low_entropy_text = " ".join(
        ["ka", "lo", "mi"][len(word) % 3] for word in generate_text(61, 12).split()
    )
    rows += [
        (60, garbled_text),
        (61, low_entropy_text),
        (62, generate_text(62, 20)),
        (63, "too short"),
    ]
    df = documents(spark, rows).withColumn("lang", when(col("doc_id") == 62, "rare"))
    actual = collect_by_id(
        apply_fertility_rules(measure_fertility(df, get_vocabulary_paths()))
    )
    assert [n for n in sorted(actual) if not actual[n].kept] == [60, 61, 63]
    assert actual[30].script == "GEORGIAN"
    assert (
        actual[30].fertility[0].chars_per_token
        < actual[60].fertility[0].chars_per_token + 0.3
    )
    assert (
        "fallback_share" in actual[60].broken_bands
        and "entropy_ratio" in actual[61].broken_bands
    )
    assert actual[63].base_failed and not actual[60].base_failed


def test_handles_edge_case_rows(spark):
    def run_filter(rows):
        return apply_fertility_rules(
            measure_fertility(documents(spark, rows), get_vocabulary_paths())
        ).collect()

    actual = run_filter(edge_case_rows())
    assert sorted(row.doc_id or 0 for row in actual if row.kept) == [
        0,
        904,
        905,
        905,
        906,
        906,
    ]
    assert sorted(row.doc_id or 0 for row in actual if row.base_failed) == [
        0,
        901,
        902,
        903,
        909,
    ]
    assert run_filter([]) == []


def run_band_filter(spark, rows, band):
    """Return the ``kept`` flag per ``(language, n_words, value)`` row, for one script and metric."""
    metrics_df = create_small_df(
        spark,
        [
            (n, lang, "LATIN", n_words, 0, [(value,)])
            for n, (lang, n_words, value) in enumerate(rows)
        ],
        "doc_id long, language string, script string, n_words long, n_repeat_words long,"
        f" fertility array<struct<{band.measure} double>>",
    )
    return [
        row.kept
        for row in apply_fertility_rules(metrics_df, [band]).orderBy("doc_id").collect()
    ]


def test_bands_match_reference_quartiles(spark):
    rng = np.random.default_rng(1)
    languages = np.array(["en"] * 300 + ["de"] * 60 + ["fi"] * 8)
    values = (rng.standard_t(3, 368) * 0.3 + np.where(languages == "en", 4, 3)).round(2)
    sizes = rng.integers(10, 400, 368)

    def robust_stats(mask):
        q1, median, q3 = np.percentile(values[mask], [25, 50, 75])
        return np.array([median, (q3 - q1) / 1.349])

    expected = []
    rows = list(zip(languages.tolist(), sizes.tolist(), values.tolist(), strict=True))
    for language, size, value in rows:
        in_group = (sizes >= 20) & (languages == language)
        median, spread = (
            in_group.sum() * robust_stats(in_group) + 20 * robust_stats(sizes >= 20)
        ) / (in_group.sum() + 20)
        margin = max(1.5 * spread, 0.1) * math.sqrt(1 + 100 / size)
        expected.append(size >= 20 and abs(value - median) <= margin)
    assert (
        run_band_filter(
            spark, rows, ToleranceBand("chars_per_token", 0.1, deviations=1.5)
        )
        == expected
    )
    assert 250 < sum(expected) < 350


def test_band_bounds_are_inclusive(spark):
    # At 80 words, the margin is scaled by exactly 1.5.
    rows = [("en", 80, value) for value in [4.0] * 30 + [3.25, 4.75, 3.2499, 4.7501]]
    assert (
        run_band_filter(spark, rows, ToleranceBand("chars_per_token", 0.5))
        == [True] * 32 + [False] * 2
    )
