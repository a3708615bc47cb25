"""Helpers for processing text in Python workers with bounded memory."""

import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.llm.corpus import select_texts
from tallyforge.operators.batches import batches_of

# Bytes of text converted to Python objects at a time. A block ends with the text that crosses this limit.
BLOCK_BYTES = 1 << 20
# Number of distinct words a task buffers before flushing its partial counts.
_MAX_BUFFERED_WORDS = 650_000
# Number of streamed rows held as Python objects at a time.
_STREAM_BATCH_ROWS = 128

# Parquet options for tables with large rows. By default a page has at least 100 rows, and a reader
# loads 4096 rows per batch unless the row group ends first.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(4 * BLOCK_BYTES),
}

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# Table for bytes.translate: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_NORMALIZE_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

Batches = Iterable[pa.RecordBatch]


def limit_arrow_batch_size(
    spark: SparkSession, block_bytes: int = BLOCK_BYTES
) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to about `block_bytes`."""
    return batches_of(spark, block_bytes)


def select_binary_texts(docs: DataFrame, key: Column | str = "doc_id") -> DataFrame:
    """Select the key and `text` as UTF-8 bytes, for which `lower` and `split` are ASCII-only."""
    return select_texts(docs).select(key, col("text").cast("binary"))


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield (keys, texts) from `select_binary_texts` batches, about `block_bytes` of text at a time."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        block_ids = (np.cumsum(lengths) - lengths) // block_bytes
        _, starts, sizes = np.unique(block_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            block = batch.slice(start, size)
            yield block[0], block["text"].to_pylist()
        pa.default_memory_pool().release_unused()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string such as "id long, name string" to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build an Arrow record batch from `rows`, which may be empty."""
    return pa.record_batch(list(zip(*rows)) or [[]] * len(schema), schema=schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[bytes], tuple],
    result_ddl: str,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Apply `func` to each document's text and return the key plus the `result_ddl` columns."""
    texts_df = select_binary_texts(docs, key)
    result_schema = arrow_schema(result_ddl)
    output_schema = StructType([texts_df.schema[0], *StructType.fromDDL(result_ddl)])

    def map_partition(batches: Batches) -> Batches:
        for keys, texts in iter_text_blocks(batches):
            yield to_record_batch(list(map(func, texts)), result_schema).add_column(
                0, output_schema[0].name, keys
            )

    return texts_df.mapInArrow(map_partition, output_schema)


def map_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each group's rows and return the group key plus the `result_ddl` columns.

    A group is a run of consecutive rows with the same key, so partition and sort the input first.
    Rows are streamed one at a time, so a group does not need to fit in memory.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in group_cols), *StructType.fromDDL(result_ddl)]
    )
    batch_schema = to_arrow_schema(output_schema)
    get_key = itemgetter(*group_cols)

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, _STREAM_BATCH_ROWS):
                yield from batch.slice(start, _STREAM_BATCH_ROWS).to_pylist()

    def iter_results(batches: Batches) -> Iterator[tuple]:
        for key, group in groupby(iter_rows(batches), get_key):
            key_values = key if len(group_cols) > 1 else (key,)
            yield from (key_values + result for result in func(group))

    def map_partition(batches: Batches) -> Batches:
        return (
            to_record_batch(chunk, batch_schema)
            for chunk in batched(iter_results(batches), _STREAM_BATCH_ROWS)
        )

    return df.mapInArrow(map_partition, output_schema)


def count_words(
    docs: DataFrame, tokenize: Callable[[bytes], Iterable[bytes]]
) -> DataFrame:
    """Return each `word` produced by `tokenize` with its total `count`, pre-aggregating per task."""
    schema = arrow_schema("word binary, count long")

    def count_partition_words(batches: Batches) -> Batches:
        counts: Counter[bytes] = Counter()
        for _, texts in iter_text_blocks(batches):
            if len(counts) > _MAX_BUFFERED_WORDS:
                yield pa.record_batch(
                    [list(counts), list(counts.values())], schema=schema
                )
                counts.clear()
            for text in texts:
                counts.update(tokenize(text))
        yield pa.record_batch([list(counts), list(counts.values())], schema=schema)

    partial_counts_df = select_binary_texts(docs).mapInArrow(
        count_partition_words, "word binary, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a task-side getter that lazily builds `factory(*args)` once per Python worker.

    Workers retain broadcast values across tasks, so the instance stored in the broadcast value is
    reused, along with anything it has cached.
    """
    broadcast = spark.sparkContext.broadcast({"data": cloudpickle.dumps(args)})

    def get_instance() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cloudpickle.loads(cache["data"]))
        return cache["tool"]

    return get_instance


def broadcast_word_index(
    spark: SparkSession, words: list[bytes]
) -> Callable[[], dict[bytes, int]]:
    """Broadcast a bounded word list and return a task-side getter for its word-to-index mapping."""
    return cache_per_worker(
        spark, dict, [(word, index) for index, word in enumerate(words)]
    )
