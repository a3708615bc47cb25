import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyforge.operators.joins import (
    lookup_join,
    bloom_prefilter,
    salted_join,
    with_group_aggregates,
)
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Generate skewed rows: a third are exact duplicates with key 7 and a third have a null key."""
    return spark.range(60_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1200).selectExpr("int(id % 900) AS key", "id AS detail")


def compute_checksum(df):
    return df.agg(count("*"), F.sum(F.hash("key", "payload", "detail"))).first()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how, as_on_a_cluster):
    joined_df = lookup_join(skewed, lookup, ["key"], how)
    assert joined_df.columns == ["key", "payload", "detail"]
    assert compute_checksum(joined_df) == compute_checksum(
        skewed.join(lookup, "key", how)
    )


def test_salting_distributes_hot_keys_and_duplicates_across_partitions(
    skewed, lookup, as_on_a_cluster
):
    joined_df = salted_join(skewed, lookup.filter("detail < 900"), ["key"], "left")
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 60_000 / 4


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(skewed, lookup, ["key"], "full")


def test_group_aggregates_treat_null_key_as_a_group(skewed, as_on_a_cluster):
    aggregated_df = with_group_aggregates(skewed, ["key"], count("*").alias("size"))
    group_sizes_df = (
        aggregated_df.filter("key = 7 OR key IS NULL").groupBy("key", "size").count()
    )
    assert_same_rows(group_sizes_df, [(None, 20_000, 20_000), (7, 20_020, 20_020)])


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "string(nullif(id % 50000, 7)) AS key")
    keys_df = df.filter("id < 50000 AND id % 100 = 7").select("key")
    filtered_df = bloom_prefilter(df, keys_df, ["key"])
    assert (
        filtered_df.filter("id % 100 = 7").count() == 2000
        and filtered_df.count() < 2010
    )
