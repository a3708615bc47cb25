"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyforge.llm.conversations import repair_conversations, apply_turn_edits
from tallyforge.llm.repair_report import build_repair_report
from tallyforge.llm.turn_edits import OPENING, EditCosts, TurnEditor, TurnShape
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize
from tests.llm.plain_repair import find_min_cost_repair, reference_reports
from tests.support import assert_same_rows

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
TEXTS = [
    "Hello.",
    "Hello.",
    "Why? \r\n",
    "cut of",
    "end.\xa0",
    " \t\x0b",
    "",
    None,
    "é😀!",
]


def make_log_df(spark, rows: list[tuple]):
    log_df = small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    conflicting_columns = (
        "key count segment position fault start end moves edit step said a.b".split()
    )
    return log_df.withColumns({name: lit(name) for name in conflicting_columns})


def generate_conversation(
    conv_id: int | None, num_turns: int, rng: random.Random
) -> list[tuple]:
    turn_numbers = [None, *range(-2, 2 * num_turns)]
    texts = (
        f"Turn {n}." if rng.random() < 0.7 else rng.choice(TEXTS)
        for n in range(num_turns)
    )
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), text) for text in texts
    ]


def test_short_conversation_repairs_match_reference_cost_and_tie_breaking():
    shape_options = [
        *(TurnShape(initial, None) for initial in "suat"),
        TurnShape("u", "blank"),
    ]
    shape_options += [TurnShape("a", "truncated"), TurnShape("s", "truncated")]
    editor = TurnEditor(EditCosts())
    for shapes in (
        seq for length in range(5) for seq in product(shape_options, repeat=length)
    ):
        moves = editor.repair(shapes, OPENING, None)
        actual = sum(move.cost for move in moves), "".join(move.label for move in moves)
        messages = [(shape.initial, "") for shape in shapes]
        assert (
            actual
            == find_min_cost_repair(messages, [shape.fault for shape in shapes])[:2]
        )


@pytest.mark.parametrize("segment_turns", [1024, 7])
def test_reports_match_reference_regardless_of_segment_size(
    spark, as_on_a_cluster, segment_turns
):
    rng = random.Random(3)
    rows = [
        row
        for conv_id in range(150)
        for row in generate_conversation(conv_id, 1 + conv_id % 10, rng)
    ]
    rows += [
        *generate_conversation(-1, 400, rng),
        *generate_conversation(None, 30, rng),
        *rows[:40],
    ]
    rows += [(900, 0, "user", "la " * 200_000 + "?"), *[(901, None, None, None)] * 20]
    edits_df = materialize(
        repair_conversations(make_log_df(spark, rows), segment_turns=segment_turns)
    )
    expected = reference_reports(rows)
    for partitioned_df in (edits_df, edits_df.repartition(3)):
        assert_same_rows(build_repair_report(partitioned_df), expected)
    segment_sizes_df = (
        edits_df.filter("edit != 'I'").groupBy("conv_id", "segment").count()
    )
    assert segment_sizes_df.agg(F.max("count")).first()[0] == min(segment_turns, 400)


def test_repaired_turns_depend_on_edit_costs(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Anyone?"),
    ]
    log_df = make_log_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )

    def run_repair(costs: EditCosts) -> list[tuple]:
        turns_df = apply_turn_edits(repair_conversations(log_df, costs)).orderBy(
            "segment", "step"
        )
        return [(row.role, row.text) for row in turns_df.collect()]

    assert run_repair(EditCosts()) == [*messages[:2], ("assistant", "Anyone?")]
    assert run_repair(EditCosts(insert=1)) == [
        *messages[:2],
        ("assistant", ""),
        messages[3],
        ("assistant", ""),
    ]
    assert build_repair_report(repair_conversations(log_df.limit(0))).isEmpty()
