"""Repair malformed conversations with minimum-cost edits and record an audit trail.

A conversation is valid if it is empty or its role initials match ``s?(ua)+``: an optional system
turn followed by one or more user/assistant pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    min_by,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    try_subtract,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbside.llm.edit_paths import Move, advance_paths, init_paths
from kerbside.llm.texts import sanitize_text
from kerbside.sources.scratch import checkpoint

BLANKS, SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Maximum number of turns from one conversation that a task processes at a time.
PART_TURNS = 4096
PREFIX_CHARS = 64
# States of the automaton that accepts valid conversations.
EMPTY, INSTRUCTED, ASKED, ANSWERED, FINISHED = range(5)
# During the search, J and S encode an I and an R with the assistant role, preserving sort order.
_SEARCHED, _AUDITED = "JS", "IR"
_MOVES_SCHEMA = "array<struct<source int, target int, cost long, edits string>>"


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; ``truncated`` is added unless that turn is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def moves(self, initial: str, fault: str | None) -> list[Move]:
        """Return a turn's cheapest move per state pair, including any insertions before it."""
        moves = []
        penalty = self.truncated * (fault == TRUNCATED)
        for source, state, cost, inserted in self._insertions():
            moves.append(Move(source, state, cost + self.delete, f"{inserted}D"))
            if fault not in (BLANK, DUPLICATE):
                expected, target, edit = (
                    ("a", ANSWERED, "S") if state == ASKED else ("u", ASKED, "R")
                )
                moves.append(
                    Move(source, target, cost + penalty + self.rerole, inserted + edit)
                )
                if initial == expected or (initial, state) == ("s", EMPTY):
                    target = target if initial == expected else INSTRUCTED
                    moves.append(Move(source, target, cost + penalty, f"{inserted}K"))
        return list({move[:2]: move for move in sorted(moves, reverse=True)}.values())

    def endings(self) -> list[Move]:
        accepting = (
            move for move in self._insertions() if move.target in (EMPTY, ANSWERED)
        )
        return [move._replace(target=FINISHED) for move in accepting]

    def _insertions(self) -> Iterator[Move]:
        """Yield moves that insert up to two turns; a third would only revisit a state."""
        for source in range(FINISHED):
            yield Move(source, source, 0, "")
            if source == ASKED:
                yield Move(source, ANSWERED, self.insert, "J")
            else:
                yield Move(source, ASKED, self.insert, "I")
                yield Move(source, ANSWERED, 2 * self.insert, "IJ")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per conversation with its fault counts, ``audit`` and ``repaired`` turns.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, ``illegal`` counts
    invalid role transitions between adjacent turns, and each of the ``FAULTS`` has its own count.
    ``audit`` has one letter per edit and ``cost`` is their total cost. Input rows are handled as in
    ``repair_in_parts``; use that for conversations too large to fit in one row.
    """
    whole_df, split_df = _compute_repairs(
        _normalize_turns(turns, id_column, turn_column, role_column, text_column), costs
    )
    sorted_parts = sort_array(collect_list(struct("part", "edits")))
    merged_df = split_df.groupBy("id").agg(
        flatten(sorted_parts["edits"]).alias("edits")
    )

    input_turns = F.filter("edits", lambda edit: edit["edit"] != "I")
    turn_numbers = array_distinct(array_compact("edits.turn"))
    gaps = (
        try_subtract(array_max(turn_numbers), array_min(turn_numbers))
        - size(turn_numbers)
        + 1
    )
    initials = transform(input_turns, lambda edit: left(edit["old_role"], lit(1)))
    role_pairs = zip_with(
        initials, F.slice(initials, 2, size("edits")), lambda a, b: concat(a, b)
    )
    output_turns = F.filter("edits", lambda edit: edit["edit"] != "D")

    def count_if(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate)).cast("long")

    return (
        whole_df.drop("part")
        .unionByName(merged_df)
        .select(
            col("id").alias(id_column),
            when(size(turn_numbers) > 0, gaps).otherwise(0).alias("gaps"),
            *(
                count_if("edits.fault", lit(fault).eqNullSafe).alias(fault)
                for fault in FAULTS
            ),
            count_if(
                role_pairs, lambda pair: ~pair.isin(*VALID_ROLE_TRANSITIONS)
            ).alias("illegal"),
            aggregate("edits.cost", lit(0).cast("long"), lambda acc, x: acc + x).alias(
                "cost"
            ),
            array_join("edits.edit", "").alias("audit"),
            transform(
                output_turns,
                lambda edit: struct(
                    edit["role"].alias("role"), edit["text"].alias("text")
                ),
            ).alias("repaired"),
        )
    )


def repair_in_parts(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return each conversation's ``edits`` in bounded-size rows, sequenced by ``part``.

    An ``edit`` is ``K`` (keep the turn), ``R`` (change ``old_role`` to ``role``), ``D`` (delete it)
    or ``I`` (insert an empty turn). Each has its ``cost`` and the ``turn``, ``text`` and first
    ``fault`` of its input row. A row is blank if it contains only ``BLANKS``, a duplicate if its
    role and text appeared earlier, and truncated if it lacks sentence-ending punctuation. Blank and
    duplicate rows are always deleted. Cost ties go to the lexicographically smallest edit string.

    Rows are ordered by turn (nulls first), then by role, text prefix and hash. A null text or role
    is treated as empty, a repeated row is a duplicate, and null ids form one conversation. Texts
    are compared and kept in full, whatever their length. Empty input produces no rows.

    A single global sort spreads conversations of any size across tasks. Each part of a split
    conversation is solved for every pair of start and end states, and only those costs are
    collected per conversation to pick the best path. The result matches solving it unsplit.
    """
    whole_df, split_df = _compute_repairs(
        _normalize_turns(turns, id_column, turn_column, role_column, text_column), costs
    )
    return whole_df.unionByName(split_df).withColumnRenamed("id", id_column)


def _normalize_turns(
    turns: DataFrame,
    id_column: str,
    turn_column: str,
    role_column: str,
    text_column: str,
) -> DataFrame:
    return turns.select(
        col(id_column).cast("long").alias("id"),
        col(turn_column).cast("long").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )


def _compute_repairs(rows: DataFrame, costs: EditCosts) -> tuple[DataFrame, DataFrame]:
    """Return the edits for whole conversations and for parts of possibly split conversations."""
    parts = checkpoint(_split_into_parts(rows))
    whole_df = _add_faults_and_moves(parts.where("is_whole"), costs).withColumn(
        "choice", lit(0)
    )
    split_df = checkpoint(
        _add_faults_and_moves(
            _resolve_cross_part_duplicates(parts.where("NOT is_whole")), costs
        )
    )
    columns = "id", "part", _align_edits_with_turns(costs).alias("edits")
    return whole_df.select(*columns), split_df.join(
        _select_part_moves(split_df), "part"
    ).select(*columns)


def _split_into_parts(rows: DataFrame) -> DataFrame:
    """Split conversations into runs of ``turns``; ``firsts`` indexes each first occurrence."""
    last_char = right(rtrim("text", lit(BLANKS)), lit(1))
    # The source partition id is the last sort key, so identical rows can also span partitions.
    sort_keys = [
        "id",
        "turn",
        "role",
        left("text", lit(PREFIX_CHARS)),
        "digest",
        "task",
    ]
    max_turns = PART_TURNS
    return (
        rows.withColumns(
            {
                "flaw": when(last_char == "", BLANK).when(
                    ~last_char.isin(*SENTENCE_ENDS), TRUNCATED
                ),
                "digest": _turn_digest(col("role"), col("text")),
                "task": spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _group_turn_batches(batches, max_turns),
            "id long, part long, is_whole boolean, firsts array<int>,"
            " turns array<struct<turn long, role string, text string, flaw string>>",
        )
    )


def _turn_digest(role: Column, text: Column) -> Column:
    return unhex(sha2(concat_ws(":", length(role), role, text), 256))


def _group_turn_batches(
    batches: Iterator[pa.RecordBatch], max_turns: int
) -> Iterator[pa.RecordBatch]:
    next_part = TaskContext.get().partitionId() << 32
    for rows in (
        batch[i : i + max_turns]
        for batch in batches
        for i in range(0, len(batch), max_turns)
    ):
        ids, digests = rows["id"].to_pylist(), rows["digest"].to_pylist()
        starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1])]
        offsets, first_indices = [*starts, len(ids)], []
        for start, stop in pairwise(offsets):
            index_by_digest = {
                digests[i]: i - start for i in reversed(range(start, stop))
            }
            first_indices.append(list(index_by_digest.values()))
        turns = rows.select(["turn", "role", "text", "flaw"]).to_struct_array()
        part_indices = np.arange(len(starts))
        yield pa.record_batch(
            {
                "id": rows["id"].take(starts),
                "part": next_part + part_indices,
                "is_whole": (part_indices > 0) & (part_indices < part_indices[-1]),
                "firsts": pa.array(first_indices, pa.list_(pa.int32())),
                "turns": pa.ListArray.from_arrays(offsets, turns),
            }
        )
        next_part += len(starts)


def _resolve_cross_part_duplicates(split_df: DataFrame) -> DataFrame:
    """Remove turns from ``firsts`` if they appear in an earlier part of the same conversation."""
    candidates = split_df.select(
        "id", "part", "turns", explode("firsts").alias("place")
    )
    turn = get("turns", col("place"))
    first_occurrences = (
        candidates.groupBy(_turn_digest(turn["role"], turn["text"]), "id")
        .agg(F.min("part").alias("part"), min_by("place", "part").alias("place"))
        .groupBy("part")
        .agg(collect_list("place").alias("firsts"))
    )
    return split_df.drop("firsts").join(first_occurrences, "part", "left")


def _add_faults_and_moves(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each turn's fault and each part's best ``moves``, without sending text to Python."""

    def solve_parts(*columns: pa.Array) -> Iterator[tuple]:
        # Cache the results, since most conversations share a few role/fault sequences.
        best_moves = lru_cache(maxsize=1024)(_best_moves)
        for initials, text_faults, first_indices, is_whole in zip(
            *map(pa.Array.to_pylist, columns)
        ):
            first_indices = set(first_indices or ())
            faults = [
                f if f == BLANK or i in first_indices else DUPLICATE
                for i, f in enumerate(text_faults)
            ]
            yield faults, best_moves(
                tuple(zip(initials, faults, strict=True)), is_whole, costs
            )

    initials = transform("turns.role", lambda role: left(role, lit(1)))
    solve_udf = _make_arrow_udf(
        solve_parts, f"faults array<string>, moves {_MOVES_SCHEMA}"
    )
    solved = parts.withColumn(
        "solved", solve_udf(initials, "turns.flaw", "firsts", "is_whole")
    )
    return solved.select("id", "part", "turns", "solved.*")


def _best_moves(
    shape: tuple[tuple, ...], is_whole: bool, costs: EditCosts
) -> list[Move]:
    """Return the cheapest path through these turns per state pair, sorted by edit string."""
    moves_by_turn = {turn: costs.moves(*turn) for turn in set(shape)}
    best_moves = []
    for source in [EMPTY] if is_whole else range(FINISHED):
        paths = advance_paths(init_paths(source), map(moves_by_turn.get, shape))
        paths = advance_paths(paths, [costs.endings()]) | ({} if is_whole else paths)
        best_moves += [
            Move(source, target, cost, str(edits))
            for target, (cost, edits) in paths.items()
        ]
    return sorted(best_moves, key=lambda move: move.edits)


def _select_part_moves(split_df: DataFrame) -> DataFrame:
    """Select each part's move. Ranks replace the edit strings, since they sort the same way."""

    def select_moves(conversations: pa.Array) -> Iterator[list[tuple]]:
        for parts in conversations:
            steps = (
                [
                    Move(**move, edits=chr(rank))
                    for rank, move in enumerate(moves.as_py())
                ]
                for moves in parts.values.field("moves")
            )
            _, ranks = advance_paths(init_paths(EMPTY), steps)[FINISHED]
            yield list(
                zip(parts.values.field("part").to_pylist(), map(ord, str(ranks)))
            )

    move_costs = transform("moves", lambda move: move.dropFields("edits")).alias(
        "moves"
    )
    candidates = split_df.groupBy("id").agg(
        collect_list(struct("part", move_costs)).alias("parts")
    )
    choices = _make_arrow_udf(select_moves, "array<struct<part long, choice int>>")(
        sort_array("parts")
    )
    return candidates.select(choices.alias("choices")).select(inline("choices"))


def _align_edits_with_turns(costs: EditCosts) -> Column:
    """Pair each turn with its edit and preceding insertions. Trailing insertions have no turn."""

    def build_edit(op_code: Column, row: Column) -> Column:
        edit = translate(op_code, _SEARCHED, _AUDITED)
        turn, fault = (when(edit != "I", row[name]) for name in ("turns", "faults"))
        penalty = when(fault == TRUNCATED, costs.truncated).otherwise(0)
        cost = when(edit == "I", costs.insert).when(edit == "D", costs.delete)
        cost = cost.when(edit == "R", penalty + costs.rerole).otherwise(penalty)
        role = when(op_code.isin(*_AUDITED), "user").when(
            op_code.isin(*_SEARCHED), "assistant"
        )
        return struct(
            edit.alias("edit"),
            cost.cast("long").alias("cost"),
            turn["turn"].alias("turn"),
            fault.alias("fault"),
            turn["role"].alias("old_role"),
            role.when(edit == "K", turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
        )

    edit_string = get("moves", col("choice"))["edits"]
    ops_by_turn = regexp_extract_all(edit_string, lit("[IJ]*[^IJ]|[IJ]+"), 0)
    return flatten(
        zip_with(
            ops_by_turn,
            arrays_zip("turns", "faults"),
            lambda ops, row: transform(
                split(ops, ""), lambda op_code: build_edit(op_code, row)
            ),
        )
    )


def _make_arrow_udf(
    func: Callable[..., Iterator], return_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a generator that takes Arrow arrays and yields one value per row."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(func(*columns)), arrow_type)

    return arrow_udf(apply, return_type).asNondeterministic()
