from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kerbside.llm.decontamination import (
    CommonItemsWarning,
    EvidenceThresholds,
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
)
from kerbside.operators import key_filter
from kerbside.sources.frames import create_small_df
from tests.builders import to_multiset
from tests.llm.corpus import collect_by_id, documents, edge_case_rows, words


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def replace_tokens(tokens, positions):
    return ["other" if i in positions else token for i, token in enumerate(tokens)]


def get_overlap_entries(row):
    return [(entry.item_class.first_item, *entry[1:]) for entry in row.overlaps]


def get_items_by_document(result):
    """Map each document id to its overlapping benchmark item ids by expanding item classes."""
    items_by_class = defaultdict(set)
    for item_class, item_id in result.members.collect():
        items_by_class[item_class].add(item_id)
    return {
        row.doc_id: sorted(
            set().union(*(items_by_class[entry.item_class] for entry in row.overlaps))
        )
        for row in result.documents.collect()
    }


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = words(1, 13)
    cases = [*combinations(range(13), 2), (0, 1, 2), (3, 6, 9), (10, 11, 12)]
    rows = [
        (n, " ".join(words(100 + n, n % 4) + replace_tokens(item, p)))
        for n, p in enumerate(cases)
    ]
    items_df = benchmark(spark, [(7, " ".join(item))])
    actual = collect_by_id(find_overlaps(documents(spark, rows), items_df).documents)
    assert [actual[n].contaminated for n in range(len(rows))] == [
        len(p) == 2 for p in cases
    ]
    assert get_overlap_entries(actual[0]) == [(7, 0, 13, 2)]


def test_substitution_tolerance_scales_with_item_length(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(1, 13)}
    cases = [(s, c) for s in items for n in range(3) for c in combinations(range(s), n)]
    rows = [
        (
            n,
            " ".join(
                words(n, n % 3)
                + replace_tokens(items[size], positions)
                + words(n, n % 2)
            ),
        )
        for n, (size, positions) in enumerate(cases)
    ]
    docs_df = documents(spark, rows)
    items_df = benchmark(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    actual = collect_by_id(find_overlaps(docs_df, items_df).documents)
    expected = [
        (
            [(size, n % 3, n % 3 + size, len(positions))]
            if len(positions) <= (size >= 7)
            else []
        )
        for n, (size, positions) in enumerate(cases)
    ]
    assert [get_overlap_entries(actual[n]) for n in range(len(cases))] == expected
    clean_docs = collect_by_id(drop_contaminated(docs_df, items_df))
    assert sorted(clean_docs) == [n for n in range(len(cases)) if not expected[n]]


def test_matches_brute_force_with_saturated_key_filters(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 4)
    rng = random.Random(1)
    items = [words(seed, size) for seed, size in enumerate([5, 8, 12, 13, 20, 40])]
    items += [items[5][:14] + words(6, 9), replace_tokens(items[4], {7, 9})]
    corpus = []
    for doc_id in range(150):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 1, 5]) :]
        positions = rng.sample(range(len(excerpt)), rng.randint(0, len(excerpt) // 3))
        corpus.append(
            words(50 + doc_id, 15)
            + replace_tokens(excerpt, positions)
            + words(500 + doc_id, 15)
        )

    def has_overlap(text, item):
        size = min(len(item), 13)
        return any(
            sum(text[i + k] != item[j + k] for k in range(size)) <= 2 * size // 13
            for i in range(len(text) - size + 1)
            for j in range(len(item) - size + 1)
        )

    docs_df = documents(
        spark, [(n, ", ".join(text).title()) for n, text in enumerate(corpus)]
    )
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    expected = [
        [n for n, item in enumerate(items) if has_overlap(text, item)]
        for text in corpus
    ]
    assert get_items_by_document(find_overlaps(docs_df, items_df)) == dict(
        enumerate(expected)
    )
    assert 20 < sum(map(bool, expected)) < 130
    clean_docs = collect_by_id(drop_contaminated(docs_df, items_df))
    assert sorted(clean_docs) == [n for n in range(150) if not expected[n]]


def test_overly_common_item_is_ignored_with_warning(spark):
    rows = [(n, " ".join(["the", *words(n, 20)])) for n in range(100)] + [
        (100, "a rare name")
    ]
    docs_df = documents(spark, rows)
    items_df = benchmark(spark, [(41, "The"), (42, "rare name"), (43, rows[5][1])])
    with pytest.warns(CommonItemsWarning, match=r"^1 .*: 41 \(in 100 texts\)$"):
        clean_df = drop_contaminated(docs_df, items_df)
    assert sorted(collect_by_id(clean_df)) == [n for n in range(100) if n != 5]
    assert drop_contaminated(
        docs_df, items_df, evidence=EvidenceThresholds(word_share=1)
    ).isEmpty()


def test_drops_documents_quoting_instruction_shared_by_all_items(spark):
    instruction, count = words(1, 30), 3000
    items = [(n, " ".join(instruction + words(10_000 + n, 10))) for n in range(count)]
    contaminated_rows = [
        (
            n,
            " ".join(
                words(20_000 + n, 5)
                + replace_tokens(instruction, {n % 30})
                + words(30_000 + n, 5)
            ),
        )
        for n in range(count)
    ]
    clean_rows = [
        (-1, " ".join(words(2, 40))),
        (-2, " ".join(instruction[:10] + words(3, 30))),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    items_df = benchmark(spark, items)
    assert sorted(collect_by_id(drop_contaminated(docs_df, items_df))) == [-2, -1]

    result = find_overlaps(docs_df, items_df)
    classes_per_doc = [
        [e.item_class for e in row.overlaps] for row in result.documents.collect()
    ]
    assert (
        sum(any(c.n_items == count for c in classes) for classes in classes_per_doc)
        == count
    )
    assert sum(map(len, classes_per_doc)) + result.members.count() < 8 * count


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    rows = edge_case_rows()
    leaked_text = " ".join(words(1, 20))
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E10)))
    leaked_rows = [
        (None, leaked_text),
        (905, leaked_text),
        (1, f"{rows[3][1]} {leaked_text}"),
        (2, f"x{cjk_text}y"),
    ]
    docs_df = documents(spark, rows + leaked_rows + leaked_rows[:1])
    items_df = benchmark(
        spark,
        [(1, None), (2, ""), (None, leaked_text), (None, leaked_text), (3, cjk_text)],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(rows)
    overlaps_df = find_overlaps(docs_df, items_df).documents
    assert to_multiset(overlaps_df, "contaminated") == {(True,): 5, (False,): len(rows)}


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, edge_case_rows()[:3]), benchmark(spark, [])
        ).count()
        == 3
    )
    assert find_overlaps(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).documents.isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapConfig(masks=("11111111",))
