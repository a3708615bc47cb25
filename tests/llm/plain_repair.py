"""Reference implementation of conversation repair, using uniform-cost search over edits."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise


def reference_reports(rows: list[tuple]) -> list[tuple]:
    """Build one repair report per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [
        (conv_id, *reference_report(turns)) for conv_id, turns in conversations.items()
    ]


def reference_report(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in turns]
    turn_numbers = {row[0] for row in turns} - {None}
    faults = [
        _classify_fault(*message, messages[:i]) for i, message in enumerate(messages)
    ]
    cost, audit, repaired = find_min_cost_repair(messages, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ["blank", "duplicate", "truncated"]),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def _classify_fault(role: str, text: str, previous_messages: list[tuple]) -> str | None:
    if not (non_whitespace := re.findall(r"[^\x20\x09-\x0D]", text)):
        return "blank"
    if (role, text) in previous_messages:
        return "duplicate"
    return None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(messages: list[tuple], faults: list) -> tuple[int, str, tuple]:
    """Return the cheapest repair as (cost, audit, turns), breaking ties by the audit string."""
    queue = [(0, "", 0, ())]
    visited = set()
    solutions = []
    while queue and not (solutions and queue[0][0] > solutions[0][0]):
        cost, audit, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        state = position, initials[-1:], len(audit) - len(audit.rstrip("I"))
        if state in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add(state)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            solutions.append((cost, audit, repaired))
        moves = [(3, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if position < len(messages):
            moves.append((4, "D", 1, ()))
        if position < len(messages) and faults[position] in (None, "truncated"):
            penalty = 3 * (faults[position] == "truncated")
            moves.append((penalty, "K", 1, (messages[position],)))
            text = messages[position][1]
            moves += [
                (3 + penalty, "R", 1, ((role, text),)) for role in ("user", "assistant")
            ]
        for edit_cost, edit, consumed, added in moves:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, position + consumed, repaired + added),
            )
    return min(solutions)
