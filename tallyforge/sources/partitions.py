"""Append-only Parquet tables, written one numbered partition at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.sources.workspace import exists, glob_paths


def get_latest_partition(spark: SparkSession, path: str, partition_col: str) -> int:
    """Return the highest partition value, or -1 if the table has no partitions."""
    partition_dirs = glob_paths(spark, path, f"{partition_col}=*")
    return max(
        (int(directory.rpartition("=")[2]) for directory in partition_dirs), default=-1
    )


def add_partition(
    df: DataFrame, path: str, partition_col: str, partition_value: int
) -> None:
    """Atomically write `df` as a new partition, creating the partition even if `df` is empty.

    Spark stages the files and then renames their directory. As with streaming checkpoints, this
    requires a file system with atomic renames and a single writer per table at a time.
    """
    spark = df.sparkSession
    partition_path = f"{path}/{partition_col}={partition_value}"
    if exists(spark, partition_path):
        raise FileExistsError(partition_path)
    writer = df.withColumn(partition_col, lit(partition_value)).write
    writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    if not exists(spark, partition_path):
        spark.createDataFrame([], df.schema).limit(0).write.parquet(partition_path)
