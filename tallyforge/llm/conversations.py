"""Repair chat logs with minimum-cost edits so that user and assistant turns alternate.

A log has the columns `conv_id`, `turn`, `role` and `text`; others are ignored. Turns are sorted by
number (nulls first), then by role and text. A null role or text is treated as empty, and rows with
a null id form one conversation. Empty input gives an empty result.

No task holds more than one segment of a conversation. Each segment of a long conversation is
condensed into a single step, the same search over those steps determines each segment's start and
end states, and all segments are then repaired in parallel.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    struct,
    to_json,
    when,
)

from tallyforge.llm.corpus import text_or_empty
from tallyforge.llm.hirschberg import Move, condense_steps
from tallyforge.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    OPENING,
    REROLE,
    STATES,
    TRUNCATED,
    EditCosts,
    TurnEditor,
    TurnShape,
    next_expected_role,
)
from tallyforge.llm.workers import map_sorted_groups
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_row_number
from tallyforge.sources.workspace import materialize

TURNS_PER_SEGMENT = 1024

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENT_KEY = ("conv_id", "segment")
_WHITESPACE = " \t\n\x0b\x0c\r"
_MOVES_SCHEMA = "moves array<array<long>>"
_BOUNDS_SCHEMA = "position long, start long, end long"
_EDITS_SCHEMA = """step long, edit string, cost long, turn long, role string, fault string,
    new_role string, text string"""


def repair_conversations(
    chat_log: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return the minimum-cost `edit` per turn, plus insertions, sequenced by `segment` and `step`.

    An edit is K (keep), R (assign `new_role`), D (delete) or I (insert an empty turn); ties go to
    the lexicographically smallest edit sequence. A turn's `fault` is the first match among blank,
    duplicate (same role and text as an earlier turn) and truncated (no terminal punctuation). Blank
    and duplicate turns are always deleted. `segment_turns` does not affect which repair is chosen.
    """
    if segment_turns < 2:
        raise ValueError("Segments must hold at least two turns")
    rows = chat_log.select(
        "conv_id",
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    editor = TurnEditor(costs)
    join_key = struct("conv_id").alias("key")
    long_conversations = materialize(
        rows.groupBy(join_key).count().filter(col("count") > segment_turns)
    )

    def repair_segments(segments: DataFrame) -> DataFrame:
        return map_sorted_groups(
            segments,
            _SEGMENT_KEY,
            partial(_generate_edits, editor=editor),
            _EDITS_SCHEMA,
        )

    if long_conversations.isEmpty():
        return repair_segments(_segment_short_conversations(rows))
    joined = lookup_join(
        rows.select("*", join_key), long_conversations, ["key"], "left"
    )
    short_conv_segments = _segment_short_conversations(
        joined.filter("count IS NULL").select(rows.columns)
    )
    long_conv_segments = _segment_long_conversations(
        joined.filter("count IS NOT NULL").select(rows.columns), editor, segment_turns
    )
    return repair_segments(short_conv_segments).union(
        repair_segments(long_conv_segments)
    )


def apply_turn_edits(edits: DataFrame) -> DataFrame:
    """Return the `role` and `text` of the repaired turns, sequenced by `segment` and `step`."""
    remaining_turns = edits.filter(col("edit") != DELETE)
    return remaining_turns.select(
        *_SEGMENT_KEY, "step", col("new_role").alias("role"), "text"
    )


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    is_truncated = ~last_char.isin(".", "!", "?")
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(is_truncated, TRUNCATED)
    )


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Make each short conversation a single segment, with its turns colocated and sorted."""
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    zero = lit(0).cast("long")
    null = lit(None).cast("long")
    new_columns = {
        "fault": _classify_fault(occurrence > 1),
        "segment": zero,
        "start": null,
        "end": null,
    }
    classified = rows.repartition("conv_id").withColumns(new_columns)
    return classified.sortWithinPartitions(
        "conv_id", *_TURN_SORT_COLUMNS, col("fault").eqNullSafe(DUPLICATE)
    )


def _segment_long_conversations(
    rows: DataFrame, editor: TurnEditor, segment_size: int
) -> DataFrame:
    """Split long conversations into segments, each with its `start` and `end` state."""
    content_hash = sha2(to_json(struct("conv_id", "role", "text")), 256).alias("said")
    numbered = with_row_number(
        rows, ["conv_id", *_TURN_SORT_COLUMNS], "position"
    ).select("*", content_hash)
    first_positions = materialize(
        numbered.groupBy("said").agg(F.min("position").alias("first"))
    )
    fault = _classify_fault(col("first") < col("position")).alias("fault")
    classified = lookup_join(numbered, first_positions, ["said"]).select(
        *rows.columns, "position", fault
    )
    turns = materialize(classified)
    bounds = _compute_segment_bounds(
        turns.drop("text"), turns.count(), editor, segment_size
    )
    return _partition_by_segment(turns, segment_size, bounds).drop("position")


def _compute_segment_bounds(
    steps: DataFrame, max_position: int, editor: TurnEditor, segment_size: int
) -> DataFrame:
    """Compute segment boundary states for steps up to `max_position`; the final `end` is null.

    If a conversation may have too many segments for one task, they are condensed recursively.
    """
    condense = partial(_condense_segment, editor=editor)
    find_states = partial(_find_boundary_states, editor=editor)
    condensed = map_sorted_groups(
        _partition_by_segment(steps, segment_size),
        _SEGMENT_KEY,
        condense,
        _MOVES_SCHEMA,
    )
    condensed = materialize(condensed.withColumnRenamed("segment", "position"))
    parent_bounds = (
        _compute_segment_bounds(
            condensed, max_position // segment_size, editor, segment_size
        )
        if max_position >= segment_size**2
        else None
    )
    bounds = map_sorted_groups(
        _partition_by_segment(condensed, segment_size, parent_bounds),
        _SEGMENT_KEY,
        find_states,
        _BOUNDS_SCHEMA,
    )
    return materialize(
        bounds.selectExpr("conv_id", "position AS segment", "start", "end")
    )


def _partition_by_segment(
    steps: DataFrame, segment_size: int, bounds: DataFrame | None = None
) -> DataFrame:
    key = struct(*_SEGMENT_KEY).alias("key")
    steps = steps.withColumn("segment", expr(f"position div {segment_size}")).select(
        "*", key
    )
    if bounds is not None:
        steps = steps.join(bounds.select(key, "start", "end"), "key")
    return steps.repartition("key").sortWithinPartitions("key", "position").drop("key")


def _get_turn_shape(turn: dict) -> TurnShape:
    return TurnShape(turn["role"][:1], turn["fault"])


def _moves(step: dict, editor: TurnEditor) -> Sequence[Move]:
    """Return the candidate moves for a condensed segment or a single turn."""
    if "moves" in step:
        return [Move(*move) for move in step["moves"]]
    return editor.moves(_get_turn_shape(step))


def _bounds(step: dict) -> tuple[int, int | None]:
    return step.get("start") or OPENING, step.get("end")


def _condense_segment(rows: Iterable[dict], editor: TurnEditor) -> Iterator[tuple]:
    steps = [_moves(step, editor) for step in rows]
    yield ([move for state in STATES for move in condense_steps(steps, state)],)


def _find_boundary_states(rows: Iterable[dict], editor: TurnEditor) -> Iterator[tuple]:
    steps = list(rows)
    start, end = _bounds(steps[0])
    moves = editor.cheapest([_moves(step, editor) for step in steps], start, end)
    for step, move in zip(steps, moves):
        yield step["position"], move.source, end if step is steps[-1] else move.target


def _generate_edits(rows: Iterable[dict], editor: TurnEditor) -> Iterator[tuple]:
    turns = list(rows)
    step_counter = count()
    costs = editor.costs
    moves = editor.repair(tuple(map(_get_turn_shape, turns)), *_bounds(turns[0]))
    for turn, move in zip_longest(turns, moves):
        state = move.source
        for edit in move.label:
            role, state = next_expected_role(state)
            if edit == INSERT:
                yield next(step_counter), edit, costs.of(
                    edit
                ), None, None, None, role, ""
            else:
                new_role = {REROLE: role, DELETE: None}.get(edit, turn["role"])
                source_fields = turn["turn"], turn["role"], turn["fault"]
                cost = costs.of(edit, turn["fault"])
                yield next(step_counter), edit, cost, *source_fields, new_role, turn[
                    "text"
                ]
