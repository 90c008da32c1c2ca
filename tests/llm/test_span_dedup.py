from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from kerbside.llm.span_dedup import SpanConfig, remove_repeated_spans
from tests.builders import to_multiset
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    words,
)


def test_keeps_first_occurrence_of_repeated_span(spark):
    passage = generate_text(1, 4)
    two_long_sentences = generate_text(2, 2, length=26)
    short_sentences = "Yes. No. Thanks. Bye."
    rows = [
        (
            1,
            f"{generate_text(11, 2)} {passage}\n{short_sentences}\n{two_long_sentences}",
        ),
        (
            2,
            f"{generate_text(12, 1)} {passage.upper().replace(' ', '  ')}\n{generate_text(13, 1)}",
        ),
        (3, f"{short_sentences}\n{generate_text(14, 3)}"),
        (4, f"{generate_text(15, 1)}\n{two_long_sentences}\n{generate_text(16, 1)}"),
        (5, f"{generate_text(17, 3)}\n{generate_text(18, 1)}\n{generate_text(17, 3)}"),
        (6, passage),
    ]
    actual = collect_by_id(remove_repeated_spans(documents(spark, rows[::-1])))
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: rows[0][1],
        2: f"{generate_text(12, 1)} \n{generate_text(13, 1)}",
        3: rows[2][1],
        4: f"{generate_text(15, 1)}\n{generate_text(16, 1)}",
        5: f"{generate_text(17, 3)}\n{generate_text(18, 1)}\n",
        6: "",
    }
    assert actual[6].removed == [(0, len(passage))]
    assert all(
        actual[doc_id].removed_chars == len(text) - len(actual[doc_id].text)
        for doc_id, text in rows
    )


def test_matches_brute_force_reference_for_three_sentence_spans(spark):
    rng = random.Random(1)
    sentence_pool = [generate_text(seed, 1) for seed in range(5)]
    corpus = [rng.choices(sentence_pool, k=rng.randint(1, 9)) for _ in range(40)]
    seen, expected = set(), {}
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for i in range(len(sentences) - 2):
            if (span := tuple(sentences[i : i + 3])) in seen:
                duplicate_indices |= {i, i + 1, i + 2}
            seen.add(span)
        expected[doc_id] = " ".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        )
    rows = [(doc_id, " ".join(sentences)) for doc_id, sentences in enumerate(corpus)]
    actual = collect_by_id(remove_repeated_spans(documents(spark, rows, partitions=4)))
    assert {doc_id: row.text.strip() for doc_id, row in actual.items()} == expected


def test_duplicate_documents_with_variable_length_sentences_become_empty(spark):
    lengths_per_doc = [(30, 12, 3, 2), (45, 4), (9, 9, 9, 20, 1, 1, 1), (5, 38, 6, 30)]
    texts = [
        " ".join(
            generate_text(10 * doc_id + i, 1, length)
            for i, length in enumerate(lengths)
        )
        for doc_id, lengths in enumerate(lengths_per_doc)
    ]
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, list(enumerate(texts * 2))))
    )
    assert [actual[doc_id].text for doc_id in range(8)] == texts + [""] * 4


def test_matches_brute_force_reference_for_variable_length_sentences(spark):
    rng = random.Random(2)
    sentence_pool = [
        generate_text(seed, 1, length)
        for seed, length in enumerate([1, 3, 8, 14, 22, 41])
    ]
    corpus = [
        rng.choices(sentence_pool, [4, 4, 4, 3, 2, 1], k=rng.randint(1, 12))
        for _ in range(200)
    ]

    def meets_min_length(span):
        word_count = len(" ".join(span).split())
        return word_count >= 40 or (word_count >= 25 and len(span) >= 3)

    seen, expected = set(), {}
    for doc_id, sentences in enumerate(corpus):
        bounds = combinations(range(len(sentences) + 1), 2)
        span_bounds = [
            (start, stop)
            for start, stop in bounds
            if meets_min_length(sentences[start:stop])
        ]
        duplicate_indices = set()
        for start, stop in span_bounds:
            if (start, stop - 1) not in span_bounds or (
                start + 1,
                stop,
            ) not in span_bounds:
                if (span := tuple(sentences[start:stop])) in seen:
                    duplicate_indices.update(range(start, stop))
                seen.add(span)
        expected[doc_id] = " ".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        )
    rows = [(doc_id, " ".join(sentences)) for doc_id, sentences in enumerate(corpus)]
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, rows[::-1], partitions=4))
    )
    assert {doc_id: row.text.strip() for doc_id, row in actual.items()} == expected


def test_partially_repeated_sentence_is_kept_intact(spark):
    head = " ".join(words(1, 60))
    middle = generate_text(2, 4)
    tail = " ".join(words(3, 60))
    rows = [(n, f"Start {n} {head}. {middle} {tail} end {n}.") for n in (1, 2)]
    actual = collect_by_id(remove_repeated_spans(documents(spark, rows)))
    assert (actual[1].text, actual[2].text) == (
        rows[0][1],
        f"Start 2 {head}. {tail} end 2.",
    )


def test_edge_case_rows_are_unchanged_and_null_ids_rank_last(spark):
    rows = edge_case_rows()
    result_df = remove_repeated_spans(
        documents(spark, [*rows, (None, generate_text(905, 6))])
    )
    assert to_multiset(result_df, "doc_id", "text") == Counter([*rows, (None, "")])
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_config_rejects_zero_min_words():
    with pytest.raises(ValueError):
        SpanConfig(min_words=0)
