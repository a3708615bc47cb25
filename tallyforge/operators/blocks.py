"""Distributed matrix arithmetic over DataFrame partitions.

Each task reads its rows as blocks of numpy arrays and reduces them to a partial aggregate whose
size does not depend on the row count. A tree reduction merges these into a single result.
"""

import functools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.operators.batches import batches_of
from tallyforge.operators.sizing import estimate_input_splits, target_parallelism

BLOCK_ROWS = 4096
# Arrow batch size for wide rows and serialised blocks, regardless of partition size.
BATCH_BYTES = 4 << 20
# Approximate limit on the partial aggregates received by any one task or collect.
FAN_IN = 64

_SERIALIZED_SCHEMA = "block binary"

Arrays = tuple[np.ndarray, ...]
Batches = Iterable[pa.RecordBatch]


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector, or equal-length arrays to a matrix; null maps to NaN."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def add(a: Arrays, b: Arrays) -> Arrays:
    """Merge two partial aggregates by element-wise addition."""
    return tuple(x + y for x, y in zip(a, b))


class Blocks:
    """A DataFrame viewed as blocks of a few thousand rows, with one numpy array per column.

    `read` converts a partition's Arrow batches to blocks. At most `num_tasks` tasks have data.
    """

    def __init__(
        self, df: DataFrame, read: Callable[[Batches], Iterator[Arrays]], num_tasks: int
    ):
        self._df = df
        self._read = read
        self._tasks = num_tasks

    @classmethod
    def of(cls, df: DataFrame) -> "Blocks":
        """Create blocks for a single pass over a DataFrame of numeric and numeric array columns."""
        num_tasks = max(
            4 * target_parallelism(df.sparkSession), estimate_input_splits(df)
        )
        return cls(df.coalesce(num_tasks), _batches_to_blocks, num_tasks)

    def map(self, change: Callable[..., Arrays]) -> "Blocks":
        """Lazily apply `change(*block)` to each block."""
        read = self._read
        return Blocks(
            self._df,
            lambda batches: (change(*block) for block in read(batches)),
            self._tasks,
        )

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Persist the blocks on the executors for repeated passes; lost blocks are recomputed."""
        read = self._read
        cached_df = self._df.mapInArrow(
            lambda batches: map(_serialize_block, read(batches)), _SERIALIZED_SCHEMA
        ).persist()
        try:
            # A low block count lets every pass skip the intermediate merge stage.
            with batches_of(cached_df.sparkSession, BATCH_BYTES):
                num_tasks = (
                    min(self._tasks, cached_df.count())
                    if self._tasks > FAN_IN
                    else self._tasks
                )
            yield Blocks(cached_df, _deserialize_blocks, num_tasks)
        finally:
            cached_df.unpersist()

    def reduce(
        self,
        aggregate: Callable[..., Arrays],
        merge: Callable[[Arrays, Arrays], Arrays] = add,
    ) -> Arrays | None:
        """Tree-reduce `aggregate(*block)` over all blocks, or return None if there are no rows."""
        partials_df = self.map(aggregate)._merged_per_task(merge)
        num_tasks = self._tasks
        while num_tasks > FAN_IN:
            num_tasks = math.ceil(num_tasks / FAN_IN)
            partials_df = Blocks(
                partials_df.repartition(num_tasks), _deserialize_blocks, num_tasks
            )._merged_per_task(merge)
        with batches_of(partials_df.sparkSession, BATCH_BYTES):
            partials = list(_deserialize_blocks(partials_df.toArrow().to_batches()))
        return functools.reduce(merge, partials) if partials else None

    def _merged_per_task(self, merge: Callable[[Arrays, Arrays], Arrays]) -> DataFrame:
        read = self._read

        def merge_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            blocks = read(batches)
            if (first := next(blocks, None)) is not None:
                yield _serialize_block(functools.reduce(merge, blocks, first))

        return self._df.mapInArrow(merge_partition, _SERIALIZED_SCHEMA)


def _batches_to_blocks(batches: Batches) -> Iterator[Arrays]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield tuple(map(as_numpy, batch.slice(start, BLOCK_ROWS).columns))


def _serialize_block(block: Arrays) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["block"])


def _deserialize_blocks(batches: Batches) -> Iterator[Arrays]:
    for batch in batches:
        for payload in batch.column(0):
            yield pickle.loads(payload.as_buffer())
