"""Per-conversation repair report: fault counts, edits and a digest of the repaired text."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyforge.llm.turn_edits import DELETE, FAULTS, INSERT
from tallyforge.llm.workers import map_sorted_groups

VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SUMMARY_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _METRIC_COLUMNS), "audit string"]
)
_TURN_SCHEMA = "struct<initial: string, turn: long>"
# Only gaps between extreme turn numbers can reach the maximum long value.
_MAX_LONG = 2**63 - 1


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Aggregate edits by `conv_id` into fault counts, `cost`, an `audit` string and a digest.

    `gaps` counts missing turn numbers and `illegal` counts invalid role transitions. `audit`
    concatenates the edit codes, and the SHA-256 covers the repaired "role:text" lines. Contiguous
    edits are pre-aggregated within their partition. Partial SHA-256 digests cannot be merged, so
    the results then stream through one task per conversation, which buffers only the audit string.
    """
    edit, zero = col("edit"), lit(0)
    turn = when(edit != INSERT, struct(left("role", lit(1)).alias("initial"), "turn"))
    line = when(edit != DELETE, concat_ws(":", "new_role", "text").cast("binary"))
    summary_cols = {name: col("fault").eqNullSafe(name).cast("int") for name in FAULTS}
    summary_cols |= {
        "gaps": zero,
        "illegal": zero,
        "audit": edit,
        "first": turn,
        "last": turn,
    }
    run_id = col("step") - monotonically_increasing_id()
    per_edit_df = edits.withColumns(summary_cols | {"lines": line, "stretch": run_id})

    keys = ["conv_id", "segment", "stretch"]
    schema = f"step long, {_SUMMARY_SCHEMA}, first {_TURN_SCHEMA}, last {_TURN_SCHEMA}, lines binary"
    per_edit_df = per_edit_df.select(*keys, "step", "cost", *summary_cols, "lines")
    partials_df = map_sorted_groups(
        per_edit_df, keys, _summarize_segment, schema
    ).repartition("conv_id")
    sorted_df = partials_df.sortWithinPartitions("conv_id", "segment", "step")
    schema = f"{_SUMMARY_SCHEMA}, repaired_sha256 string"
    return map_sorted_groups(sorted_df, ["conv_id"], _summarize_conversation, schema)


def _summarize_segment(edits: Iterable[dict]) -> Iterator[tuple]:
    edits, lines = list(edits), bytearray()
    summary, first_turn, last_turn = _added_up(edits, lines.extend)
    yield edits[0]["step"], *summary, first_turn, last_turn, bytes(lines)


def _summarize_conversation(stretches: Iterable[dict]) -> Iterator[tuple]:
    digest = sha256()
    summary, _, _ = _added_up(stretches, digest.update)
    yield *summary, digest.hexdigest()


def _added_up(rows: Iterable[dict], write: Callable[[bytes], None]) -> tuple:
    """Merge consecutive summary rows, passing their repaired lines to `write`.

    Returns the combined summary and the first and last original (non-inserted) turns.
    """
    metrics = Counter()
    audit = bytearray()
    separator = b""
    first_turn = None
    last_turn = None
    for row in rows:
        metrics.update({name: row[name] for name in _METRIC_COLUMNS if row[name]})
        audit += row["audit"].encode()
        if row["lines"]:
            write(separator + row["lines"])
            separator = b"\n"
        if last_turn and (next_turn := row["first"]):
            metrics["illegal"] += (
                last_turn["initial"] + next_turn["initial"]
                not in VALID_ROLE_TRANSITIONS
            )
            if last_turn["turn"] is not None:
                metrics["gaps"] += max(next_turn["turn"] - last_turn["turn"] - 1, 0)
        first_turn = first_turn or row["first"]
        last_turn = row["last"] or last_turn
    return (
        (*(min(metrics[name], _MAX_LONG) for name in _METRIC_COLUMNS), audit.decode()),
        first_turn,
        last_turn,
    )
