"""Join blocks of text with a word lookup table that is too large to broadcast.

Each block requests each of its distinct words once, and its requests for one hash bucket are packed
into a single row for the shuffle. The number of buckets scales with the corpus. Only one bucket of
the lookup table is held in memory at a time; requests are streamed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tallyforge.llm.bundles import (
    estimate_num_buckets,
    bundled,
    unpack_numbers,
    find_run_bounds,
    hash_words,
    unpack_words,
)
from tallyforge.llm.workers import Batches

BUCKETED_WORDS_SCHEMA = "bucket long, words binary, notes binary"
# The lookup result for one word, where `word` is its index in the block's word list.
LOOKUP_RESULT_DTYPE = np.dtype([("word", "i4"), ("class", "i2"), ("count", "i8")])


def bucket_words(
    words: pa.Array, payloads: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition words and their payloads into one row per bucket."""
    bucket_ids = hash_words(words) % num_buckets
    order = bucket_ids.argsort(kind="stable")
    distinct_buckets, bounds = find_run_bounds(bucket_ids[order])
    packed_columns = bundled(words.take(order), bounds), bundled(
        payloads[order], bounds
    )
    return pa.record_batch(
        [distinct_buckets, *packed_columns], ["bucket", "words", "notes"]
    )


def lookup_words(
    blocks: DataFrame,
    lookup_table: DataFrame,
    process_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema_ddl: str,
) -> DataFrame:
    """Look up the packed `words` of each `block` and apply `process_block(row, results)`.

    `lookup_table` has `word`, `class` and `count` columns. Words missing from it get no result.
    """
    num_buckets = estimate_num_buckets(blocks, lookup_table)

    def build_requests(batches: Batches) -> Batches:
        for row in iter_single_row_batches(batches):
            words = unpack_words(row["words"])
            bucketed = bucket_words(
                words, np.arange(len(words), dtype=np.int32), num_buckets
            )
            yield bucketed.append_column(
                "block", pa.repeat(row["block"][0], len(bucketed))
            )

    requests = blocks.select("block", "words").mapInArrow(
        build_requests, f"{BUCKETED_WORDS_SCHEMA}, block long"
    )
    entries = lookup_table.withColumn("bucket", pmod(xxhash64("word"), num_buckets))
    combined = requests.unionByName(entries, allowMissingColumns=True).repartition(
        "bucket"
    )
    entries_first = combined.sortWithinPartitions("bucket", "block").groupBy("bucket")
    results_by_block = entries_first.applyInArrow(
        _resolve_lookups, "block long, answers binary"
    ).groupBy("block")
    return (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(results_by_block)
        .applyInArrow(
            lambda row, results: process_block(
                row, unpack_numbers(results["answers"], LOOKUP_RESULT_DTYPE)
            ),
            schema_ddl,
        )
    )


def iter_single_row_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each row as its own batch, for tables that store a whole block per row."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = None
    for batch in batches:
        new_entries = batch[: batch["block"].null_count]
        if entries is None or len(new_entries):
            entries = (
                new_entries
                if entries is None
                else pa.concat_batches([entries, new_entries])
            )
        if not len(requests := batch[len(new_entries) :]):
            continue
        entry_indices = pc.index_in(unpack_words(requests["words"]), entries["word"])
        matched = np.flatnonzero(entry_indices.is_valid())
        results = np.empty(len(matched), LOOKUP_RESULT_DTYPE)
        results["word"] = unpack_numbers(requests["notes"], np.int32)[matched]
        for name in ("class", "count"):
            results[name] = entries[name].take(entry_indices.drop_null())
        request_sizes = (
            pc.binary_length(requests["notes"]).to_numpy() // results["word"].itemsize
        )
        bounds = matched.searchsorted(
            np.cumulative_sum(request_sizes, include_initial=True)
        )
        yield pa.record_batch(
            {"block": requests["block"], "answers": bundled(results, bounds)}
        )
