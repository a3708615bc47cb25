"""Linear-space search for the minimum-cost path through a sequence of steps over a few states.

As in Hirschberg's alignment (1975), no backpointer table is stored. Forward and backward costs are
combined at the middle step to find the state on the optimal path, then each half is solved
recursively. Ties are broken by the lexicographically smallest sequence of labels.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple


class Move(NamedTuple):
    """A state transition. Within a step, moves from the same `source` have distinct labels."""

    source: int
    target: int
    cost: int
    label: str | int


Steps = Sequence[Sequence[Move]]


def find_min_cost_path(steps: Steps, start: int, end: int) -> list[Move]:
    """Return the minimum-cost path from `start` to `end`, one move per step. A path must exist."""
    if len(steps) == 1:
        return [
            min(move for move in steps[0] if (move.source, move.target) == (start, end))
        ]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    costs_to_end = min_costs_to_end(right, end)
    mid_state = min(
        condense_steps(left, start),
        key=lambda move: (
            move.cost + costs_to_end.get(move.target, math.inf),
            move.label,
        ),
    ).target
    return find_min_cost_path(left, start, mid_state) + find_min_cost_path(
        right, mid_state, end
    )


def condense_steps(steps: Steps, start: int) -> list[Move]:
    """Collapse the best path from `start` to each reachable final state into a single move.

    Each move is labelled with its path's lexicographic rank, which is enough to break later ties.
    """
    best_by_state = {start: (0, 0)}
    for moves in steps:
        candidates: dict[int, tuple] = {}
        for source, target, cost, label in moves:
            if source in best_by_state:
                path_cost, rank = best_by_state[source]
                candidate = path_cost + cost, rank, label
                candidates[target] = min(candidates.get(target, candidate), candidate)
        ranked = sorted(candidates, key=lambda state: candidates[state][1:])
        best_by_state = {
            state: (candidates[state][0], rank) for rank, state in enumerate(ranked)
        }
    return [
        Move(start, state, cost, rank) for state, (cost, rank) in best_by_state.items()
    ]


def min_costs_to_end(steps: Steps, end: int) -> dict[int, int]:
    """Return the minimum cost to `end` from each initial state that can reach it."""
    costs = {end: 0}
    for moves in reversed(steps):
        next_costs, costs = costs, {}
        for source, target, cost, _ in moves:
            if target in next_costs:
                costs[source] = min(
                    costs.get(source, math.inf), cost + next_costs[target]
                )
    return costs
