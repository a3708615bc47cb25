"""Edit operations and costs for enforcing role alternation in a conversation.

A conversation is well formed if it is empty, or has at most one leading system turn followed by
user/assistant turn pairs. Roles are identified by their first letter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tallyforge.llm.hirschberg import Move, Steps, find_min_cost_path

STATES = OPENING, INSTRUCTED, ASKED, ANSWERED = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Number of turns needed to complete a conversation that ends in each state.
_MISSING_TURNS = {OPENING: 0, INSTRUCTED: 2, ASKED: 1, ANSWERED: 0}
_REPAIR_CACHE_SIZE = 512


class TurnShape(NamedTuple):
    """The properties of a turn that determine its edit: role initial and fault, if any."""

    initial: str
    fault: str | None


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but retaining a `truncated` one adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every change must cost something")

    def of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying `edit` to a turn with the given fault."""
        base_costs = {
            KEEP: 0,
            REROLE: self.rerole,
            DELETE: self.delete,
            INSERT: self.insert,
        }
        return base_costs[edit] + self.truncated * (
            fault == TRUNCATED and edit != DELETE
        )


def next_expected_role(state: int) -> tuple[str, int]:
    """Return the role that is always valid next in `state`, and the resulting state."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


class TurnEditor:
    """Finds minimum-cost edits. Results are cached, as most conversations share a few shapes."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._moves: dict[TurnShape, list[Move]] = {}
        self._repairs: dict[tuple, list[Move]] = {}

    def moves(self, shape: TurnShape) -> list[Move]:
        """Return all state transitions for a turn, labelled with their edit codes.

        Two consecutive insertions before a turn never help, as the expected role stays the same.
        """
        if shape not in self._moves:
            self._moves[shape] = [
                Move(
                    state,
                    next_state,
                    self._price(insertion + edit, shape),
                    insertion + edit,
                )
                for state in STATES
                for insertion, pre_edit_state in (
                    ("", state),
                    (INSERT, next_expected_role(state)[1]),
                )
                for edit, next_state in _allowed_edits(shape, pre_edit_state)
            ]
        return self._moves[shape]

    def repair(
        self, shapes: tuple[TurnShape, ...], start: int, end: int | None
    ) -> list[Move]:
        """Return the minimum-cost moves: one per turn, plus a closing move if `end` is None."""
        if (cache_key := (shapes, start, end)) not in self._repairs:
            if len(self._repairs) == _REPAIR_CACHE_SIZE:
                self._repairs.clear()
            self._repairs[cache_key] = self.cheapest(
                [self.moves(shape) for shape in shapes], start, end
            )
        return self._repairs[cache_key]

    def cheapest(self, steps: Steps, start: int, end: int | None) -> list[Move]:
        """Return the minimum-cost moves as in `repair`, where each step may span multiple turns."""
        if end is not None:
            return find_min_cost_path(steps, start, end)
        closing_moves = [
            Move(state, ANSWERED, num_missing * self.costs.insert, num_missing * INSERT)
            for state, num_missing in _MISSING_TURNS.items()
        ]
        return find_min_cost_path([*steps, closing_moves], start, ANSWERED)

    def _price(self, edits: str, shape: TurnShape) -> int:
        return sum(map(self.costs.of, edits[:-1])) + self.costs.of(
            edits[-1], shape.fault
        )


def _allowed_edits(shape: TurnShape, state: int) -> Iterator[tuple[str, int]]:
    """Yield the valid (edit, next state) pairs for a turn in the given state."""
    yield DELETE, state
    if shape.fault not in (BLANK, DUPLICATE):
        role, next_state = next_expected_role(state)
        yield (KEEP if shape.initial == role[0] else REROLE), next_state
        if (state, shape.initial) == (OPENING, "s"):
            yield KEEP, INSTRUCTED
