"""Render conversations as training text with a chat template, and verify that they round-trip.

A user could inject the template's markers to forge a turn that ends up in the training loss. To
prevent this, each rendered turn is parsed and compared with its source, and the escape level is
raised until they match. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from kerbside.llm.texts import sanitize_text

# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ChatTemplate:
    """Grammar for a conversation: a sequence of turns, each wrapped in its role's ``markers``.

    Any other role is rendered as ``other[0] + role + other[1] + text + other[2]``. Texts and roles
    must not contain unescaped markers. A backslash following the first character of any marker is
    an escape, which the parser removes.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=lambda: ROLE_MARKERS)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        all_markers = self.controls()
        if any(len(marker) < 2 or "\\" in marker for marker in all_markers):
            raise ValueError("a marker needs two characters, and no backslash")
        openers = [opener for opener, _ in self.markers.values()] + [self.other[0]]
        if len(set(openers)) < len(openers) or any(
            a in b for a, b in permutations(all_markers, 2)
        ):
            raise ValueError(
                "roles need openers of their own, and no marker may contain another"
            )

    def controls(self) -> list[str]:
        return sorted(
            {*self.other, *(m for pair in self.markers.values() for m in pair)}
        )

    def escape(self, text: Column, level: int) -> Column:
        """Escape markers in the text at the given level.

        Level 0 is a no-op. Level 1 escapes complete markers and existing escape sequences. Level 2
        escapes every character that could start a marker.
        """
        if level == 0:
            return text
        lookahead = (
            f"(?={_regex_alternation(self.controls())}|{self._lead()}\\\\)"
            if level == 1
            else ""
        )
        return regexp_replace(text, f"{lookahead}({self._lead()})", "$1\\\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, f"({self._lead()})\\\\", "$1")

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn as a struct of ``head``, escaped ``body`` and ``tail``."""
        prefix, separator, suffix = map(lit, self.other)
        head = concat(prefix, self.escape(role, level), separator)
        tail = suffix
        for role_name, (opener, closer) in self.markers.items():
            head = when(role == role_name, opener).otherwise(head)
            tail = when(role == role_name, closer).otherwise(tail)
        return struct(
            head.alias("head"),
            self.escape(text, level).alias("body"),
            tail.alias("tail"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of ``(role, text)``, with null for each malformed segment."""
        opener_pattern = _regex_alternation(
            [self.other[0], *(opener for opener, _ in self.markers.values())]
        )
        return transform(
            split(formatted, f"(?<!\\A)(?={opener_pattern})"), self._parse_turn
        )

    def _parse_turn(self, segment: Column) -> Column:
        pattern = _regex_alternation(self.controls())
        matches = regexp_extract_all(segment, lit(pattern), 0)
        parts = split(segment, pattern)

        def is_delimited_by(*expected: str) -> Column:
            is_anchored = segment.startswith(expected[0]) & (
                element_at(parts, -1) == ""
            )
            return is_anchored & (matches == lit(list(expected)))

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        parsed = when(
            is_delimited_by(*self.other), build_turn(self.unescape(parts[1]), parts[2])
        )
        for role_name, pair in self.markers.items():
            parsed = parsed.when(
                is_delimited_by(*pair), build_turn(lit(role_name), parts[1])
            )
        return parsed

    def _lead(self) -> str:
        return (
            f"[{''.join(sorted({re.escape(marker[0]) for marker in self.controls()}))}]"
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per conversation with its ``formatted`` text and ``loss_spans``.

    ``loss_spans`` holds the code point ranges of the ``loss_role`` texts, and ``loss_byte_spans``
    holds the same ranges in UTF-8 bytes. ``escaped_turns`` counts the turns that needed escaping,
    and ``verified`` is true if the full text parses back to its source turns.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null text or role is treated as empty, and rows with a null id form a single
    conversation. Each conversation becomes one string, so it must fit in a task's memory. For
    larger ones, set ``turns_per_part`` to split them by turn number before aggregation, producing
    one row per ``part``.
    """
    turn_number = col(turn_column)
    part = (
        floor(turn_number / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    turn = struct(
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    source_df = turns_df.select(
        col(id_column).alias("id"),
        part.alias("part"),
        turn_number.alias("number"),
        turn.alias("turn"),
    )
    rendered = source_df.withColumn(
        "rendered", _render_with_minimal_escaping(template, col("turn"))
    )
    rendered_text = _concat_rendered_turn(col("rendered"))
    cumulative_window = (
        Window.partitionBy("id", "part")
        .orderBy(asc_nulls_last("number"), "turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = rendered.withColumns(
        {
            "end": F.sum(length(rendered_text)).over(cumulative_window),
            "byte_end": F.sum(octet_length(rendered_text)).over(cumulative_window),
        }
    )
    conversations_df = offsets_df.groupBy("id", "part").agg(
        sort_array(collect_list(struct("end", "byte_end", "turn", "rendered"))).alias(
            "turns"
        )
    )

    def get_loss_spans(end_field: str, length_fn: Callable[[Column], Column]) -> Column:
        def get_body_span(entry: Column) -> Column:
            end = entry[end_field] - length_fn(entry["rendered"]["tail"])
            start = end - length_fn(entry["rendered"]["body"])
            return struct(start.alias("start"), end.alias("end"))

        loss_turns = F.filter("turns", lambda entry: entry["turn"]["role"] == loss_role)
        return transform(loss_turns, get_body_span)

    escaped_turns = F.filter(
        "turns", lambda entry: entry["rendered"]["body"] != entry["turn"]["text"]
    )
    formatted_df = conversations_df.withColumn(
        "formatted", array_join(transform("turns.rendered", _concat_rendered_turn), "")
    )
    return formatted_df.select(
        col("id").alias(id_column),
        "part",
        "formatted",
        get_loss_spans("end", length).alias("loss_spans"),
        get_loss_spans("byte_end", octet_length).alias("loss_byte_spans"),
        size(escaped_turns).alias("escaped_turns"),
        template.parse(col("formatted"))
        .eqNullSafe(col("turns.turn"))
        .alias("verified"),
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Unescape and concatenate the text in the loss spans of ``format_conversations`` output.

    Slices by byte offset. Finding a code point offset requires scanning from the start of the
    string, which would take quadratic time across the turns of a long conversation.
    """

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            body = substring(encoded, span["start"] + 1, span["end"] - span["start"])
            return template.unescape(body.cast("string"))

        return array_join(transform("loss_byte_spans", extract_span), "")

    # Bind the bytes to a lambda variable so the text is encoded once rather than once per span.
    return transform(array(col("formatted").cast("binary")), concat_spans)[0]


def _render_with_minimal_escaping(template: ChatTemplate, turn: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips through the parser."""
    *candidates, fallback = (
        template.render(turn["role"], turn["text"], n) for n in ESCAPE_LEVELS
    )
    verified_candidates = [
        when(
            template.parse(_concat_rendered_turn(candidate)).eqNullSafe(array(turn)),
            candidate,
        )
        for candidate in candidates
    ]
    return coalesce(*verified_candidates, fallback)


def _concat_rendered_turn(rendered: Column) -> Column:
    return concat(rendered["head"], rendered["body"], rendered["tail"])


def _regex_alternation(literals: list[str]) -> str:
    return "|".join(map(re.escape, literals))
