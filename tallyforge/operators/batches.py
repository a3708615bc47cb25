"""Control the size of the Arrow batches that tasks send to Python workers."""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _BatchSizeRequests:
    """Tracks each session's original batch size, followed by the sizes running jobs requested."""

    def __init__(self):
        self.sizes: dict[SparkSession, list] = defaultdict(list)
        self.lock = threading.Lock()

    def __reduce__(self):
        """Pickle as empty: task closures include globals, but sessions and locks cannot be sent."""
        return type(self), ()


_batch_size_requests = _BatchSizeRequests()


@contextmanager
def batches_of(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about `batch_bytes` for jobs run in this context.

    Batches are allocated off-heap, and the allocator rarely releases the memory used by large ones.
    The setting is session-wide, so the smallest requested size applies while contexts overlap.
    """
    with _batch_size_requests.lock:
        sizes = _batch_size_requests.sizes[spark]
        sizes += (
            [batch_bytes]
            if sizes
            else [spark.conf.get(_BATCH_BYTES_SETTING), batch_bytes]
        )
        spark.conf.set(_BATCH_BYTES_SETTING, min(sizes[1:]))
    try:
        yield
    finally:
        with _batch_size_requests.lock:
            sizes.remove(batch_bytes)
            spark.conf.set(
                _BATCH_BYTES_SETTING, min(sizes[1:]) if sizes[1:] else sizes.pop()
            )
