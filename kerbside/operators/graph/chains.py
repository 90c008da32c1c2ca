"""List ranking by pointer doubling: number the nodes along chains of any length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kerbside.sources.frames import union_all
from kerbside.sources.scratch import CheckpointWorkspace

# Approximate number of rows a task buffers at a time to build local segments.
CHUNK_ROWS = 2**20


def rank_chains(links: DataFrame, workspace: CheckpointWorkspace) -> DataFrame:
    """Replace each row's ``previous`` with its chain's ``head`` and its 1-based ``position``.

    ``links`` has one row per ``node``. ``previous`` is its predecessor or null, and no two nodes
    may share a predecessor. Each task first merges its locally linked rows into segments, and only
    the segments are ranked iteratively, so co-locating linked rows improves performance. Raises
    ``ValueError`` if there is a cycle.
    """
    columns = links.drop("previous").columns
    node = col("node")
    segment_cols = {
        "_piece": node,
        "_head": node,
        "_is_done": lit(True),
        "_place": expr("1L"),
    }
    schema = links.select(*columns).withColumns(segment_cols).schema
    df = workspace.store(
        links.mapInArrow(partial(_segment_batches, chunk_rows=CHUNK_ROWS), schema)
    )

    segments = df.filter("node = _piece").selectExpr(
        "node",
        "_head AS head",
        "_place AS steps",
        "_is_done AS is_done",
        "_place AS length",
    )
    pending = segments.filter("NOT is_done")
    linked_heads = segments.filter("is_done").join(
        pending.selectExpr("head AS node"), "node", "left_semi"
    )
    offsets = _rank_segments(
        workspace.store(pending.union(linked_heads)), workspace
    ).selectExpr("node AS _piece", "head AS _first", "steps - length AS _before")
    head_segment_rows = df.filter("_is_done").selectExpr(
        "*", "_head AS _first", "0L AS _before"
    )
    return head_segment_rows.unionByName(
        df.filter("NOT _is_done").join(offsets, "_piece")
    ).select(
        *columns,
        col("_first").alias("head"),
        expr("_before + _place").alias("position"),
    )


def _rank_segments(pending: DataFrame, workspace: CheckpointWorkspace) -> DataFrame:
    """Return each segment with its chain's ``head`` and the ``steps`` from there to its last node.

    Each iteration doubles the distance a segment points back, and the segment is resolved once it
    reaches the head. No two segments point to the same one in an iteration, so even a chain
    containing a third of all nodes does not create a hot key.
    """
    resolved, pending_count = [], None
    while True:
        resolved.append(pending.filter("is_done"))
        pending = pending.filter("NOT is_done")
        previous_count = pending_count
        pending_count = pending.agg(F.sum("length")).first()[0]
        if not pending_count:
            return union_all(resolved)
        if pending_count == previous_count:
            raise ValueError(f"{pending_count} nodes lead back to no head")
        pointers = union_all([*resolved, pending]).drop("length")
        pointers = pointers.toDF("head", "its_head", "its_steps", "it_is_done")
        pending = workspace.store(
            pending.join(pointers, "head").selectExpr(
                "node",
                "its_head AS head",
                "steps + its_steps AS steps",
                "it_is_done AS is_done",
                "length",
            )
        )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += len(batch)
        if row_count >= chunk_rows:
            yield from _build_segments(pa.Table.from_batches(chunk)).to_batches()
            chunk, row_count = [], 0
    if row_count:
        yield from _build_segments(pa.Table.from_batches(chunk)).to_batches()


def _build_segments(links: pa.Table) -> pa.Table:
    """Add each row's segment ID, its position in the segment and the segment's back pointer.

    A segment is identified by its last node. It points to its own first node if it starts a chain,
    and otherwise to the preceding segment.
    """
    nodes = links["node"].combine_chunks()
    previous = links["previous"].combine_chunks()
    indices = np.arange(len(links))
    parent = pc.index_in(previous, nodes).fill_null(-1).to_numpy()
    first = np.where(parent < 0, indices, parent)
    steps = (parent >= 0).astype(np.int64)
    for _ in range(len(links).bit_length()):
        if (parent[first] < 0).all():
            break
        first, steps = first[first], steps + steps[first]
    # Leave the nodes of a cycle as single-node segments so that _rank_segments detects the cycle.
    in_cycle = parent[first] >= 0
    first = np.where(in_cycle, indices, first)
    steps = np.where(in_cycle, 0, steps)

    order = np.argsort(first * len(links) + steps)
    first, steps = first[order], steps[order]
    last = order[np.searchsorted(first, first, "right") - 1]
    segment_cols = {
        "_piece": nodes.take(last),
        "_head": pc.coalesce(previous, nodes).take(first),
        "_is_done": previous.is_null().take(first),
        "_place": pa.array(steps + 1),
    }
    table = links.drop_columns("previous").take(order)
    return pa.table(
        dict(zip(table.column_names, table.columns, strict=True)) | segment_cols
    )
