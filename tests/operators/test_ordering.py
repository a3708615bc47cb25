import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile, rank, row_number

from tallyforge.operators import ordering
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Generate rows with tied and null scores, half of which have a null group key."""
    return spark.range(503).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 5) AS team",
        "nullif(pmod(hash(id), 40), 3) AS score",
        "id % 4 AS weight",
    )


def test_row_numbers_are_consecutive_across_partitions(rows):
    order_by = [desc("score"), "id"]
    expected_df = rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(
        ordering.with_row_number(rows, order_by, "place"), expected_df.collect()
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(
        (col("id") >= 0).alias("x")
    )
    numbered_df = ordering.with_row_number(duplicates_df, ["x"], "place")
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 801))
    assert len(numbered_df.inputFiles()) > 4


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_are_equal_for_ties_and_restart_per_group(rows, by):
    expected_df = rows.withColumn(
        "rank", rank().over(Window.partitionBy(*by).orderBy("score"))
    )
    assert_same_rows(
        ordering.with_rank(rows, ["score"], "rank", by), expected_df.collect()
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_sums_match_window_function(rows, by):
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "*", *(F.sum("weight").over(w) for w in (window.orderBy("id"), window))
    )
    assert_same_rows(
        ordering.with_running_sums(rows, ["id"], ["weight"], by), expected_df.collect()
    )


@pytest.mark.parametrize("count", [0, 3, 47])
def test_ntile_puts_larger_buckets_first(spark, count):
    ids_df = spark.range(count)
    expected_df = ids_df.withColumn("tile", ntile(10).over(Window.orderBy("id")))
    assert_same_rows(
        ordering.with_ntile(ids_df, ["id"], 10, "tile"), expected_df.collect()
    )


def test_top_rows_per_group_applies_limit_before_shuffle(rows, capsys):
    ordering.top_rows_per_group(rows, ["team"], ["score", "id"], 2, "place").explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
