from __future__ import annotations

import re
from collections import Counter

import pytest
import tokenizers
from pyspark.sql.functions import expr

from kerbside.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from kerbside.llm.vocabularies import vocabulary_path
from kerbside.sources.frames import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text

RANKS = "byte_bpe_50k.tiktoken"
JSON = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    "rule, name", [*((rule, RANKS) for rule in ATTRIBUTION_RULES), ("majority", JSON)]
)
def test_section_counts_match_per_character_attribution(spark, rule, name):
    texts = [generate_text(1, 5), "Größe 漢字 😀😀 naïve understanding\n\nof it"]
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(JSON))
    tokenizer.post_processor = None
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for start, end in tokenizer.encode(text).offsets:
            char_sections = [position // 3 for position in range(start, end)]
            assigned_section = (
                char_sections[0]
                if rule == "first"
                else max(char_sections, key=char_sections.count)
            )
            for section in (
                char_sections
                if rule == "fractional"
                else [assigned_section] * len(char_sections)
            ):
                expected[doc_id, section] += 1 / len(char_sections)
    docs_df = documents(spark, list(enumerate(texts)))
    section_pattern = re.compile("...", re.DOTALL)
    counts = count_section_tokens(
        docs_df, vocabulary_path(name), section_pattern, rule
    ).collect()
    actual = {(row.doc_id, row.section): row.tokens for row in counts if row.tokens}
    assert actual == pytest.approx(dict(expected))
    assert any(row.crossing_tokens for row in counts)


def test_field_separators_are_counted_separately(spark):
    records_df = create_small_df(
        spark,
        [(1, "Hello world", None, "Bye")],
        "doc_id long, title string, id string, text string",
    )
    counts_df = count_field_tokens(
        records_df, vocabulary_path(RANKS), ["title", "id", "text"], "|"
    )
    assert [(row.name, row.tokens) for row in counts_df.collect()] == [
        ("title", 2),
        (None, 1),
        ("id", 0),
        (None, 0),
        ("text", 2),
    ]


def test_overlapping_and_invalid_sections_are_clipped_or_ignored(spark):
    sections = expr(
        "array(('b', 2, 99), ('a', -5, 7), ('c', cast(null AS int), 3), null)"
    ).cast("array<struct<name string, start int, end int>>")
    docs_df = documents(spark, [(1, "one two three")])
    counts = count_section_tokens(docs_df, vocabulary_path(RANKS), sections).collect()
    assert [row[2:6] for row in counts] == [("a", 0, 7, 2), ("b", 7, 13, 1)]


def test_section_counts_sum_to_document_totals_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (910, " " * 1_100_000 + "end")]
    counts = count_section_tokens(
        documents(spark, rows), vocabulary_path(RANKS)
    ).collect()
    first_sections = [row for row in counts if row.start == 0]
    assert Counter(row.doc_id for row in first_sections) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sum(row.tokens for row in counts) == sum(
        row.doc_tokens for row in first_sections
    )
    assert [row.tokens for row in counts if row.doc_id in (901, 902)] == [0, 0]
    assert (
        count_section_tokens(documents(spark, []), vocabulary_path(RANKS)).collect()
        == []
    )


def test_counts_for_long_whitespace_runs_match_full_text_encoding(spark):
    run_lengths = [2047, 2048, 2049, 2050, 4097, 4098, 300_001]
    texts = [
        f"a{char * length}{suffix}"
        for length in run_lengths
        for char in "\n "
        for suffix in ("b", "")
    ]
    texts.append("a" + "\n" * 1_200_001 + "b")
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(JSON))
    counts_df = count_section_tokens(
        documents(spark, list(enumerate(texts))), vocabulary_path(RANKS)
    )
    assert dict(counts_df.select("doc_id", "doc_tokens").collect()) == {
        doc_id: len(encoded)
        for doc_id, encoded in enumerate(tokenizer.encode_batch_fast(texts))
    }
