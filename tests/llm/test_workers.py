"""Test size limits on text batches sent to Python workers and on Parquet row groups."""

from contextlib import ExitStack
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyforge.llm.workers import (
    BLOCK_BYTES,
    LARGE_ROW_PARQUET_OPTIONS,
    limit_arrow_batch_size,
    iter_text_blocks,
)
from tallyforge.sources.workspace import materialize

ROWS, ROW_BYTES = 60, BLOCK_BYTES // 4


@pytest.fixture
def large_rows(spark):
    hashes_expr = (
        f"transform(sequence(1, {ROW_BYTES // 64}), n -> sha2(concat(id, ' ', n), 256))"
    )
    return spark.range(ROWS, numPartitions=1).selectExpr(
        f"array_join({hashes_expr}, '') AS text"
    )


def test_blocks_preserve_all_texts_and_exceed_limit_only_on_last_text():
    texts = [b"x" * length for length in (0, 4, 4, 35, 0, 9, 1, 10, 0)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    keys, blocks = zip(*iter_text_blocks([batch, batch.slice(0, 0)], block_bytes=10))
    assert pa.concat_arrays(keys).to_pylist() == list(range(len(texts)))
    assert [text for block in blocks for text in block] == texts
    assert all(sum(map(len, block[:-1])) < 10 for block in blocks)


def test_arrow_batches_are_limited_to_about_one_block(spark, large_rows):
    def count_batch_rows(batches):
        return (pa.record_batch({"size": [batch.num_rows]}) for batch in batches)

    with limit_arrow_batch_size(spark):
        batch_sizes = [
            row.size
            for row in large_rows.mapInArrow(count_batch_rows, "size long").collect()
        ]
    assert sum(batch_sizes) == ROWS
    assert max(batch_sizes) * ROW_BYTES <= BLOCK_BYTES + ROW_BYTES


def test_batch_limit_restores_session_config_after_failure(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with pytest.raises(LookupError), limit_arrow_batch_size(spark):
        raise LookupError
    assert spark.conf.get(config_key) == original_value


def test_overlapping_batch_limits_restore_session_config_in_any_exit_order(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    first_context = ExitStack()
    first_context.enter_context(limit_arrow_batch_size(spark, 1000))
    with limit_arrow_batch_size(spark, 2000):
        assert spark.conf.get(config_key) == "1000"
        first_context.close()
        assert spark.conf.get(config_key) == "2000"
    assert spark.conf.get(config_key) == original_value


def test_large_rows_are_stored_in_small_row_groups(large_rows):
    (file,) = materialize(large_rows, **LARGE_ROW_PARQUET_OPTIONS).inputFiles()
    metadata = pq.read_metadata(urlparse(file).path)
    row_counts = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_counts) == ROWS
    assert max(row_counts) * ROW_BYTES <= 5 * BLOCK_BYTES
