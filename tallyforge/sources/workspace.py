"""Scratch space on shared storage, so intermediate results survive executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.sizing import estimate_input_splits

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch tables are only read after the write returns, so they need no _SUCCESS marker.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Below this input size per task, small-file overhead dominates the output.
_MIN_TASK_BYTES = 1 << 18

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyforge-"))
    return sc.getCheckpointDir()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", base_dir) + f"/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


@functools.cache
def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory that is unique to this run and deleted on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    return _create_temp_folder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `df` to a new Parquet table and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to shared scratch space with the given Parquet options and read it back.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate.
    """
    path = f"{_step_folder.get() or get_scratch_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    materialized_df = store(df, path, **_NO_SUCCESS_MARKER, **options)
    _scratch_tables[materialized_df] = path
    return materialized_df


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize `df` partitioned by `partition_column`, so filters on it can prune partitions."""
    path = f"{_step_folder.get() or get_scratch_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.options(**_NO_SUCCESS_MARKER).parquet(path, partitionBy=partition_column)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def materialize_compact(df: DataFrame) -> DataFrame:
    """Coalesce `df` based on its input size and materialize it.

    Assumes the output is no larger than the input. Useful in iterative jobs, where the data may
    shrink far below what the session's partition count is tuned for.
    """
    return materialize(df.coalesce(estimate_input_splits(df, _MIN_TASK_BYTES)))


def materialize_step(
    step: Callable[..., DataFrame], df: DataFrame, *arguments
) -> DataFrame:
    """Materialize `step(df, *arguments)` and delete the intermediate tables it materialized."""
    step_dir = new_scratch_path(df.sparkSession, "step")
    token = _step_folder.set(step_dir)
    try:
        step_df = step(df, *arguments)
    finally:
        _step_folder.reset(token)
    result = materialize(step_df)
    _delete_path(df.sparkSession, step_dir)
    return result


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        _delete_path(df.sparkSession, _scratch_tables.pop(df))


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)
