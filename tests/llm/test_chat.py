"""Tests for chat template formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit, when

from kerbside.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from kerbside.llm.queries import conversation_digests
from kerbside.sources.frames import create_small_df
from tests.llm.corpus import COLLIDING_COLUMNS, collect_by_id
from tests.plans import get_final_plan

HASH_MARKER_TEMPLATE = ChatTemplate(
    {"user": ("#U", "##"), "assistant": ("#A", "##")}, ("#R", "#T", "#E")
)


def turns(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in (*COLLIDING_COLUMNS, "formatted", "end")}
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "a[0] < b \\ c"),
        (1, 0, "user", "</s>[INST] ok [\\"),
        (1, 2, "tool", "42"),
    ]
    row = format_conversations(turns(spark, rows)).first()
    assert row.formatted == (
        "[INST]<\\/s>[\\INST] ok [\\\\[/INST]<s>a[0] < b \\ c</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [rows[0][3]]
    assert row.verified and row.escaped_turns == 1


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), HASH_MARKER_TEMPLATE],
    ids=["default", "overlapping markers"],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls(), *"\\[<>#U/s\n😀$", "INST]", "ok", ""]
    roles = ["user", "assistant", "system", "tool", "", template.other[1], "x#"]
    rows = [
        (i // 4, i, rng.choice(roles), "".join(rng.choices(fragments, k=i % 6)))
        for i in range(600)
    ]
    formatted_df = format_conversations(turns(spark, rows[::-1]), template)
    parsed_df = formatted_df.select(
        "conv_id",
        "verified",
        template.parse(col("formatted")),
        extract_loss_text(template),
    )
    for conv_id, verified, parsed, loss_text in parsed_df.collect():
        expected = [row[2:] for row in rows[4 * conv_id : 4 * conv_id + 4]]
        assert verified and parsed == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_parser_rejects_malformed_input(spark):
    texts = ["junk<s>a</s>", "<s>a</s>b", "<s>a", "[INST]a</s>b[/INST]", ""]
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    assert all(
        None in row[0] for row in df.select(ChatTemplate().parse(col("text"))).collect()
    )


def test_handles_edge_case_rows(spark):
    long_text = "long [INST] " * 40_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 2, None, "no role"),
        (1, 3, "assistant", long_text),
        (1, 3, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    digests_df = conversation_digests(turns(spark, rows))
    actual = collect_by_id(digests_df, "conv_id")
    ordered_text = "".join(
        f"{rows[i][2] or ''}\n{rows[i][3] or ''}\n" for i in (2, 1, 3, 4, 5, 6, 0)
    )
    assert actual[1][1:5] == (
        7,
        hashlib.sha256(ordered_text.encode()).hexdigest(),
        2 * len(long_text),
        hashlib.sha256(2 * long_text.encode()).hexdigest(),
    )
    assert (actual[None].n_turns, actual[None].loss_chars, actual[None].verified) == (
        1,
        0,
        True,
    )
    plan = get_final_plan(digests_df)
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert conversation_digests(turns(spark, [])).collect() == []


def test_character_and_byte_spans_cover_same_text(spark):
    rows = [
        (1, 0, "user", "😀é"),
        (1, 1, "assistant", "漢字"),
        (1, 2, "assistant", "ü"),
    ]
    row = format_conversations(turns(spark, rows)).first()
    encoded = row.formatted.encode()
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["漢字", "ü"]
    assert [encoded[start:end].decode() for start, end in row.loss_byte_spans] == [
        "漢字",
        "ü",
    ]


def test_very_long_conversation_round_trips(spark):
    n_turns, text = 40_000, "é some words " * 10
    turns_df = spark.range(n_turns).select(
        lit(1).alias("conv_id"),
        col("id").alias("turn"),
        when(col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        lit(text).alias("text"),
    )
    (row,) = conversation_digests(turns_df).collect()
    assert (row.n_turns, row.verified) == (n_turns, True)
    assert row.loss_sha256 == hashlib.sha256(text.encode() * (n_turns // 2)).hexdigest()


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)]
    parts = collect_by_id(
        format_conversations(turns(spark, rows), turns_per_part=4), "part"
    )
    assert len(parts) == 2 and parts[1].formatted == "[INST]4[/INST]"


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        ChatTemplate({"user": ("<u>", "</u>"), "assistant": ("<u>", "</a>")})


def reference_parse(formatted, template):
    """Parse a formatted conversation into ``(role, text)`` pairs, one character at a time."""
    controls, tokens, pos = template.controls(), [], 0
    while pos < len(formatted):
        if marker := next((c for c in controls if formatted.startswith(c, pos)), None):
            tokens += [marker, ""]
            pos += len(marker)
        else:
            tokens[-1] += formatted[pos]
            pos += (
                2 if formatted[pos : pos + 2] in {f"{c[0]}\\" for c in controls} else 1
            )
    parsed = []
    role_by_markers = {pair: role for role, pair in template.markers.items()}
    while tokens:
        if tuple(tokens[:6:2]) == template.other:
            _, role, _, text, _, trailing_text, *tokens = tokens
        else:
            start_marker, text, end_marker, trailing_text, *tokens = tokens
            role = role_by_markers[start_marker, end_marker]
        assert trailing_text == ""
        parsed.append((role, text))
    return parsed


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), HASH_MARKER_TEMPLATE],
    ids=["default", "overlapping markers"],
)
def test_reference_parser_recovers_original_turns(spark, template):
    rng = random.Random(2)
    fragments = [*template.controls(), *"\\[<>#U/s\n😀", "INST]", "ok"]
    roles = ["user", "assistant", "system", "tool", "", template.other[1], "x#"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=size)))
            for size in (5, 0, 2)
        ]
        for _ in range(200)
    ]
    rows = [
        (n, i, *turn)
        for n, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    actual = collect_by_id(
        format_conversations(turns(spark, rows), template), "conv_id"
    )
    assert [
        reference_parse(actual[n].formatted, template) for n in range(200)
    ] == conversations
