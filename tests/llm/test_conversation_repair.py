"""Tests for conversation repair. All conversations and their defects are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, format_string, lit

from kerbside.llm import conversation_repair, edit_paths, queries
from kerbside.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    repair_in_parts,
)
from kerbside.llm.edit_paths import Prefix
from kerbside.sources.frames import create_small_df
from tests.llm.corpus import collect_by_id, generate_text
from tests.llm.plain_repair import reference_repair


def turns(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("id", "part", "digest", "edits")}
    )


def collect_repairs(df, costs=EditCosts()):
    return {row[0]: row[1:] for row in repair_conversations(df, costs).collect()}


@pytest.mark.parametrize("modulus", [edit_paths.HASH_MODULUS, 3, 1])
def test_prefixes_sort_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_paths, "HASH_MODULUS", modulus)

    @settings(deadline=None, max_examples=200)
    @given(*[st.text("DK", max_size=40)] * 4)
    def check_ordering(base, common, left_suffix, right_suffix):
        ancestor = Prefix().extended(base)
        left = ancestor.extended(common + left_suffix)
        right = ancestor.extended(common + right_suffix)
        assert (str(left), left < right) == (
            base + common + left_suffix,
            left_suffix < right_suffix,
        )
        assert left.shortened(len(base)) is ancestor

    check_ordering()


def test_applies_expected_edit_for_each_defect_type(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because. \n"),
        (1, 5, "user", " \t"),
        (1, 6, "user", "And then"),
        (2, 0, "assistant", "Hello!"),
        *((3, turn, "user", f"Call {turn}.") for turn in range(3)),
    ]
    expected_turns = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because. \n"),
    ]
    assert collect_repairs(turns(spark, rows[::-1])) == {
        1: (2, 1, 1, 1, 4, 7, "KKDRDD", expected_turns),
        2: (0, 0, 0, 0, 0, 2, "D", []),
        3: (0, 0, 0, 0, 2, 3, "DKR", [("user", "Call 1."), ("assistant", "Call 2.")]),
    }
    [part] = repair_in_parts(turns(spark, rows[6:7]), EditCosts(delete=9)).collect()
    assert part.edits == [
        ("I", 5, None, None, None, "user", ""),
        ("K", 0, 0, None, "assistant", "assistant", "Hello!"),
    ]


@pytest.mark.parametrize(
    "costs, part_turns",
    [
        (EditCosts(), 4096),
        (EditCosts(), 3),
        (EditCosts(3, 3, 1, 1), 7),
        (EditCosts(0, 2, 1, 0), 16),
    ],
)
def test_matches_reference_implementation(spark, monkeypatch, costs, part_turns):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", part_turns)
    rng, conversations = random.Random(part_turns), {}
    for conv_id, size in enumerate([300, *rng.choices(range(1, 10), k=250)]):
        roles = rng.choices(
            ["user", "assistant", "system", "tool", ""], [5, 5, 2, 1, 1], k=size
        )
        texts = [
            "",
            " ",
            *(f"Line {n}{end}" for n in range(size) for end in (".", "? ", "")),
        ]
        turn_numbers = [None, *range(2 * size)]
        conversations[conv_id] = [
            (rng.choice(turn_numbers), r, rng.choice(texts)) for r in roles
        ]
    df = turns(spark, [(n, *row) for n, rows in conversations.items() for row in rows])
    expected = {
        conv_id: reference_repair(rows, costs)
        for conv_id, rows in conversations.items()
    }
    assert collect_repairs(df, costs) == expected


def test_large_conversation_with_cost_ties_is_repaired_in_parts(spark):
    size = 30_001
    text = format_string("Line %d.", col("id") % size)
    df = spark.range(size + 5000).select(
        lit(1).alias("conv_id"),
        col("id").alias("turn"),
        lit("user").alias("role"),
        text.alias("text"),
    )
    parts = repair_in_parts(df).select("part", array_join("edits.edit", "")).collect()
    assert (
        max(len(edit_path) for _, edit_path in parts) <= conversation_repair.PART_TURNS
    )
    assert (
        "".join(edit_path for _, edit_path in sorted(parts))
        == "D" + "KR" * (size // 2) + "D" * 5000
    )


def test_handles_nulls_long_texts_and_empty_conversations(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (None, 1, "assistant", long_text),
        (None, None, None, "Who?"),
        (None, 2, "assistant", f"{long_text} More"),
        (4, None, None, None),
    ]
    df = turns(spark, rows)
    empty_digest = hashlib.sha256().hexdigest()
    actual = collect_by_id(
        queries.repair_digests(df, turns(spark, [*rows, (5, 0, "", "")])), "conv_id"
    )
    digest = hashlib.sha256(f"user:Who?\nassistant:{long_text}".encode()).hexdigest()
    assert {key: row[1:] for key, row in actual.items()} == {
        None: (0, 0, 0, 1, 2, 3, "RKD", digest),
        4: (0, 1, 0, 0, 0, 2, "D", empty_digest),
        5: (0, 0, 0, 0, 0, 0, "", empty_digest),
    }
    assert collect_repairs(turns(spark, [])) == {}


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
