"""Estimate DataFrame size and cluster parallelism without running a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_splits(df: DataFrame, split_bytes: int | None = None) -> int:
    """Estimate the number of input splits, using the session's split size by default.

    If any input has an unknown size, the result is at least the cluster's target parallelism.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    known_sizes = [size for size in sizes if size < conf.defaultSizeInBytes()]
    num_splits = math.ceil(
        sum(known_sizes) / (split_bytes or conf.filesMaxPartitionBytes())
    )
    return max(
        num_splits, 1 if known_sizes == sizes else target_parallelism(df.sparkSession)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's spark.sql.autoBroadcastJoinThreshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to keep the whole cluster busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few small files yield only a few tasks. A large input has enough splits and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if estimate_size_bytes(df) >= cores * split_bytes or len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores, *keys)
