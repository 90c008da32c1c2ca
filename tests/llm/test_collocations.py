from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from kerbside.llm import collocations, queries, sql
from kerbside.llm.collocations import (
    CollocationConfig,
    find_collocations,
    split_point_score,
)
from kerbside.sources.frames import create_small_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import edge_case_rows


def texts(spark, rows):
    df = create_small_df(spark, rows, "lang string, text string")
    return df.withColumns(
        {name: lit("extra") for name in ("key", "count", "shard", "rank")}
    )


def runs(words, max_length):
    sizes = range(1, max_length + 1)
    return [tuple(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)]


def reference_collocations(rows, config):
    counts_by_lang, result = defaultdict(Counter), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts_by_lang["und" if lang is None else lang].update(
                runs(words, config.max_words)
            )
    for lang, freq in counts_by_lang.items():
        candidates = {p for p in freq if len(p) > 1 and freq[p] >= config.min_count}
        subsumed = {
            subphrase
            for p in candidates
            for subphrase in runs(p, len(p) - 1)
            if 100 * freq[p] >= config.absorbed_percent * freq[subphrase]
        }
        scored, total_words = [], sum(count for p, count in freq.items() if len(p) == 1)
        for p in candidates - subsumed:
            split_scores = (
                (10**6 * freq[p] ** 2 // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            score, k = min(split_scores)
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize(
    "mining",
    [CollocationConfig(), CollocationConfig(4, 2, 70, 300)],
    ids=["usual", "longer"],
)
def test_matches_reference_implementation(spark, monkeypatch, mining):
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 100_000)
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "￠",
        "x y",
        "\x00",
        "new york city",
        "it's",
    ]
    separators = [*" " * 20, "  ", "\t", *".,;:!?\n\v\f\r"]
    rows = [
        (
            rng.choice(["en", "de", "", "und", None]),
            "".join(rng.choice(separators) + rng.choice(words) for _ in range(i % 80)),
        )
        for i in range(300)
    ]
    rows += [("odd", text) for _, text in edge_case_rows()] + [
        ("la", "la " * 30),
        ("quiet", None),
    ]
    rows += [("ends", "one"), ("ends", "two")] * 12 + [
        ("ties", "p q r. s t. 😀 t. ￠ t")
    ] * 10
    actual = sorted(find_collocations(texts(spark, rows), mining).collect())
    assert actual == reference_collocations(rows, mining)
    assert {"und", "la", "ties"} <= {row.lang for row in actual}


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.top_collocations(spark, small_dir), small_dir, sql.COLLOCATIONS
    )


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**13, 10**13, 10**13),
        (10**13, 10**13 + 1, 10**13),
        (3 * 10**9, 7 * 10**9, 2**45),
    ]
    counts_df = create_small_df(spark, rows, "a long, l long, r long")
    scores = counts_df.select(split_point_score(*map(col, "alr"))).collect()
    assert scores == [(10**6 * a * a // (left * right),) for a, left, right in rows]


def test_empty_input_returns_no_collocations(spark):
    assert find_collocations(texts(spark, [])).collect() == []


def test_rejects_max_words_below_two():
    with pytest.raises(ValueError):
        CollocationConfig(max_words=1)
