"""Simple reference implementation of conversation repair, used to validate the operator."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise

from kerbside.llm.conversation_repair import EditCosts

ROLES = ("user", "assistant")


def reference_repair(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the operator's output columns, excluding the id, for one conversation.

    Rows are ``(turn, role, text)`` tuples with non-null roles and texts. Edit sequences are
    searched by cost, with ties broken lexicographically, until one yields a valid conversation.
    """
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    defects, seen = [], set()
    for _, role, text in rows:
        chars = re.findall(r"[^\x20\x09-\x0D]", text)
        end_defect = "truncated" if chars and chars[-1] not in ".!?" else None
        defects.append(
            "blank"
            if not chars
            else "duplicate" if (role, text) in seen else end_defect
        )
        seen.add((role, text))

    heap, visited = [(0, "", 0, [])], set()
    while True:
        cost, edit_path, pos, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            break
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (pos, role_codes[-1:]) in visited
        ):
            continue
        visited.add((pos, role_codes[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ROLES]
        if pos < len(rows):
            (_, role, text), penalty = rows[pos], costs.truncated * (
                defects[pos] == "truncated"
            )
            edits.append((costs.delete, "D", 1, []))
            if defects[pos] in (None, "truncated"):
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ROLES
                ]
        for edit_cost, op, step, added in edits:
            heapq.heappush(
                heap, (cost + edit_cost, edit_path + op, pos + step, repaired + added)
            )

    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return gaps, *defect_counts, invalid_transitions, cost, edit_path, repaired
