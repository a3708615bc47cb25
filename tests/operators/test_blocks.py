import numpy as np
import pytest

from tallyforge.operators.blocks import Blocks
from tests.support import settings

ROWS, WIDTH = 5000, 1000


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_block_and_arrow_batch_sizes_are_bounded_for_wide_rows(spark, partitions):
    def get_batch_sizes(batches):
        return ((np.array(batch.nbytes),) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    df = spark.range(0, ROWS, 1, 1).selectExpr(f"array_repeat(double(id), {WIDTH})")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        with Blocks.of(df).cached() as blocks:
            [max_block_bytes] = blocks.reduce(lambda x: (np.array(x.nbytes),), max)
            [max_batch_bytes] = Blocks(blocks._df, get_batch_sizes, 1).reduce(
                lambda size: (size,), max
            )
            [total] = blocks.reduce(lambda x: (x.sum(),))
    assert max_block_bytes < 5 << 20 and max_batch_bytes < 10 << 20
    assert total == WIDTH * sum(range(ROWS))
    assert spark.conf.get(config_key) == original_value


def test_reduce_function_referencing_blocks_class_is_serialisable(spark):
    [total] = Blocks.of(spark.range(10)).reduce(lambda ids, _=Blocks: (ids.sum(),))
    assert total == 45
