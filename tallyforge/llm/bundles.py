"""Pack many small values into one binary bundle to amortize per-row shuffle overhead."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tallyforge.operators.sizing import estimate_input_splits

# Whitespace never occurs inside a word, so it is a safe delimiter.
_SEPARATOR = b"\r"
_SPARK_HASH_SEED = 42
_BUCKET_BYTES, _BUCKETS_PER_CORE = 8 << 20, 8


def estimate_num_buckets(*dfs: DataFrame) -> int:
    """Estimate a bucket count that uses all cores and limits each bucket to a few MB of input."""
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        _BUCKETS_PER_CORE * num_cores,
        *(estimate_input_splits(df, _BUCKET_BYTES) for df in dfs)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word, matching Spark's xxhash64."""
    digests = map(
        xxh64_intdigest, words.to_numpy(zero_copy_only=False), repeat(_SPARK_HASH_SEED)
    )
    return np.fromiter(digests, np.uint64).view(np.int64)


def find_run_bounds(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of an ascending array and the offsets that delimit their runs."""
    values, run_starts = np.unique(sorted_values, return_index=True)
    return values, np.append(run_starts, len(sorted_values))


def bundled(
    values: pa.Array | np.ndarray, bounds: np.ndarray | None = None
) -> pa.Array:
    """Pack words or numbers into one bundle per pair of adjacent `bounds` (default: one bundle)."""
    bounds = np.array([0, len(values)] if bounds is None else bounds, np.int32)
    if isinstance(values, pa.Array):
        return pc.binary_join(pa.ListArray.from_arrays(bounds, values), _SEPARATOR)
    buffers = (
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    )
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_words(bundles: pa.Array) -> pa.Array:
    """Unpack bundles, in order, into a flat word array. An empty bundle yields one empty word."""
    return pc.split_pattern(bundles, _SEPARATOR).values


def unpack_numbers(
    bundles: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack bundles, in order, into a flat array of numbers or records."""
    return np.frombuffer(b"".join(bundles.to_pylist()), dtype)
