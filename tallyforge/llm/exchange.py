"""Exchange clustering: reassign words between classes while the class bigram likelihood improves.

In each pass, all tasks count the left and right context classes of half the words. Slices of those
words are then reassigned in parallel, each against its own copy of the class counts (Uszkoreit and
Brants, "Distributed Word Clustering for Large Scale Class-Based Language Modeling", 2008). Partial
counts are combined by tree aggregation, so the work per slice does not grow with the corpus.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyforge.llm.workers import Batches
from tallyforge.operators.sizing import estimate_input_splits

# Reserved word ids. Each is the only member of the class with the same id.
END, RARE = 0, 1
NUM_RESERVED_WORDS = 2

# Reassigning all words at once would optimize each one against stale class assignments.
_ROUNDS_PER_SWEEP = 2
# Words are sliced by rank. The most frequent must see each other's updates, or they never converge.
_WORDS_PER_SLICE = 2048
_CONTEXTS_SCHEMA = "slice long, cells binary, counts binary, pairs binary"
# Approximate maximum number of upstream tasks whose counts a single task merges.
FAN_IN = 256


class Clustering(NamedTuple):
    """The class of each word id, class transition counts, and the likelihood gain per sweep."""

    classes: np.ndarray
    pairs: np.ndarray
    gains: list[float]
    converged: bool


def fit_exchange_clustering(
    streams: DataFrame, words: int, width: int, max_sweeps: int | None, tolerance: float
) -> Clustering:
    """Cluster `words` word ids (reserved first, then by descending count) into `width` classes.

    The binary column `numbers` holds whole documents as 32-bit word ids, each terminated by END.
    The most frequent words start in singleton classes, and the rest in the last class. The search
    converges when a sweep gains at most `tolerance` in log likelihood per token, which must happen
    because the likelihood is bounded. A sweep whose parallel updates lower it is rolled back.
    """
    classes = np.minimum(np.arange(words), width - 1)
    pair_counts = count_class_transitions(streams, classes, width)
    gains = []
    while len(gains) != max_sweeps:
        new_classes = classes.copy()
        for round_index in range(_ROUNDS_PER_SWEEP):
            moves = _moves(streams, new_classes, width, round_index)
            new_classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
        new_pair_counts = count_class_transitions(streams, new_classes, width)
        gains.append(
            mutual_information(new_pair_counts) - mutual_information(pair_counts)
        )
        if gains[-1] > 0:
            classes = new_classes
            pair_counts = new_pair_counts
        if gains[-1] <= tolerance:
            return Clustering(classes, pair_counts, gains, True)
    return Clustering(classes, pair_counts, gains, False)


def mutual_information(pair_counts: np.ndarray) -> float:
    """Return the per-token log likelihood gain of the class model over a unigram model."""
    left, right = np.nonzero(pair_counts)
    joint_probs = pair_counts / max(pair_counts.sum(), 1)
    independent_probs = joint_probs.sum(axis=1)[left] * joint_probs.sum(axis=0)[right]
    return float(
        joint_probs[left, right] @ np.log(joint_probs[left, right] / independent_probs)
    )


def count_class_transitions(
    streams: DataFrame, classes: np.ndarray, width: int
) -> np.ndarray:
    """Count how often each class (row) is followed by each class (column)."""

    def count_transitions(batches: Batches) -> Batches:
        pair_counts = np.zeros(width * width, np.int64)
        for word_ids in _iter_token_streams(batches):
            pair_counts += _count_pairs(classes[word_ids], width)
        yield pa.record_batch(
            [np.arange(len(pair_counts)), pair_counts], ["cell", "count"]
        )

    partial_counts = streams.select("numbers").mapInArrow(
        count_transitions, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    pair_counts = np.zeros(width * width, np.int64)
    pair_counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return pair_counts.reshape(width, width)


def reassign_word_classes(
    contexts: np.ndarray, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Greedily reassign each word in turn to the class with the highest likelihood gain.

    A word's context holds its left class counts followed by its right ones, and a class's profile
    is the sum of its words' contexts. With f(n) = n log n, the likelihood is the sum of f over
    profile cells minus the sum over profile totals. A word keeps its class unless another is better.
    """
    profiles = np.hstack([pair_counts.T, pair_counts]).astype(float)[
        NUM_RESERVED_WORDS:
    ]
    totals = profiles.sum(axis=1)
    assignments = classes - NUM_RESERVED_WORDS
    for word, context in enumerate(contexts):
        cells = np.flatnonzero(context)
        weight = context.sum()
        old_class = assignments[word]
        profiles[old_class] -= context
        totals[old_class] -= weight
        gains = _xlogx_delta(profiles[:, cells], context[cells]).sum(
            axis=1
        ) - _xlogx_delta(totals, weight)
        assignments[word] = new_class = (
            gains.argmax() if gains.max() > gains[old_class] else old_class
        )
        profiles[new_class] += context
        totals[new_class] += weight
    return assignments + NUM_RESERVED_WORDS


def _xlogx_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return f(counts + delta) - f(counts) for f(n) = n log n, avoiding catastrophic cancellation."""
    return delta * np.log(counts + delta) + counts * np.log1p(
        delta / np.maximum(counts, 1)
    )


def _iter_token_streams(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed_ids in batch["numbers"]:
            yield np.frombuffer(packed_ids.as_buffer(), np.int32)


def _count_pairs(token_classes: np.ndarray, width: int) -> np.ndarray:
    # Rolling puts the final END before the first word, where it marks the start of the document.
    return np.bincount(
        np.roll(token_classes, 1) * width + token_classes, minlength=width * width
    )


def _moves(
    streams: DataFrame, classes: np.ndarray, width: int, round_index: int
) -> pa.Table:
    """Return the `target` class of each `word` that is active in this round."""
    active_words = np.arange(
        NUM_RESERVED_WORDS + round_index, len(classes), _ROUNDS_PER_SWEEP
    )

    def count_contexts(batches: Batches) -> Batches:
        row_by_word = np.full(len(classes), -1)
        row_by_word[active_words] = np.arange(len(active_words))
        contexts = np.zeros(len(active_words) * 2 * width, np.uint32)
        pair_counts = np.zeros(width * width, np.int64)
        for word_ids in _iter_token_streams(batches):
            token_classes = classes[word_ids]
            word_rows = row_by_word[word_ids]
            pair_counts += _count_pairs(token_classes, width)
            positions = np.flatnonzero(word_rows >= 0)
            row_offsets = word_rows[positions] * 2 * width
            np.add.at(
                contexts, row_offsets + token_classes[positions - 1], np.uint32(1)
            )
            np.add.at(
                contexts,
                row_offsets + width + token_classes[positions + 1],
                np.uint32(1),
            )
        slice_size = _WORDS_PER_SLICE * 2 * width
        for slice_id, start in enumerate(range(0, len(contexts), slice_size)):
            yield _to_sparse_row(
                slice_id, contexts[start : start + slice_size], pair_counts
            )

    def reassign_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = active_words[key[0].as_py() * _WORDS_PER_SLICE :][:_WORDS_PER_SLICE]
        contexts, pair_counts = _sum_slice_counts(batches, width)
        contexts = contexts.reshape(_WORDS_PER_SLICE, -1)[: len(words)].astype(float)
        new_classes = reassign_word_classes(
            contexts, classes[words], pair_counts.reshape(width, -1)
        )
        yield pa.record_batch([words, new_classes], ["word", "target"])

    partial_counts = streams.select("numbers").mapInArrow(
        count_contexts, _CONTEXTS_SCHEMA
    )
    num_tasks = max(
        estimate_input_splits(streams),
        streams.sparkSession.sparkContext.defaultParallelism,
    )
    slices = _tree_aggregate_counts(partial_counts, num_tasks, width).groupBy("slice")
    return slices.applyInArrow(reassign_slice, "word long, target long").toArrow()


def _tree_aggregate_counts(
    partial_counts: DataFrame, rows: int, width: int
) -> DataFrame:
    """Merge each slice's `rows` partial counts, level by level, until at most FAN_IN remain."""

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row = _to_sparse_row(key[0].as_py(), *_sum_slice_counts(batches, width))
        yield row.append_column("branch", pa.repeat(key[1], 1))

    partial_counts = partial_counts.withColumn("branch", spark_partition_id())
    while rows > FAN_IN:
        rows = math.ceil(rows / FAN_IN)
        branches = partial_counts.withColumn("branch", col("branch") % rows).groupBy(
            "slice", "branch"
        )
        partial_counts = branches.applyInArrow(
            merge, partial_counts.schema.toNullable()
        )
    return partial_counts.drop("branch")


def _to_sparse_row(
    number: int, contexts: np.ndarray, pair_counts: np.ndarray
) -> pa.RecordBatch:
    """Serialize a slice as one row, storing nonzero context counts in the smallest dtype that fits."""
    cells = np.flatnonzero(contexts).astype(np.int32)
    counts = contexts[cells].astype(np.min_scalar_type(contexts.max()))
    packed = ([array.tobytes()] for array in (cells, counts, pair_counts))
    return pa.record_batch([[number], *packed], ["slice", "cells", "counts", "pairs"])


def _sum_slice_counts(batches: Batches, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the context counts and class pair counts over the given rows of one slice."""
    contexts = np.zeros(_WORDS_PER_SLICE * 2 * width, np.int64)
    pair_counts = np.zeros(width**2, np.int64)
    for batch in batches:
        for cells, counts, partial_pair_counts in zip(
            batch["cells"], batch["counts"], batch["pairs"]
        ):
            indices = np.frombuffer(cells.as_buffer(), np.int32)
            if len(indices):
                dtype = f"u{counts.as_buffer().size // len(indices)}"
                contexts[indices] += np.frombuffer(counts.as_buffer(), dtype).astype(
                    np.int64
                )
            pair_counts += np.frombuffer(partial_pair_counts.as_buffer(), np.int64)
    return contexts, pair_counts
