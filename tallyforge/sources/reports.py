"""Job reports: sets of named output tables that are published atomically."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tallyforge.background import SubmitFn, background
from tallyforge.sources.versions import VersionedFolder
from tallyforge.sources.workspace import resolve_hadoop_path, get_scratch_folder, store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Output tables of a single run, stored under `path`. `start` submits a background task."""

    spark: SparkSession
    path: str
    start: SubmitFn

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table synchronously and return the stored data for downstream steps."""
        return store(df, f"{self.path}/{name}")

    def split(
        self, df: DataFrame, target: Column, names: Sequence[str]
    ) -> list[DataFrame]:
        """Route each row to the table named by `target` in a single pass and return the tables."""
        staging_dir = f"{self.path}/_split"
        df.withColumn("target", target).write.parquet(staging_dir, partitionBy="target")
        for name in names:
            fs, partition_path = resolve_hadoop_path(
                self.spark, f"{staging_dir}/target={name}"
            )
            if not fs.exists(partition_path):
                self.write(name, df.limit(0))
            elif not fs.rename(
                partition_path,
                resolve_hadoop_path(self.spark, f"{self.path}/{name}")[1],
            ):
                raise OSError(
                    f"Could not put the table {name} in its place in {self.path}"
                )
        return [
            self.spark.read.schema(df.schema).parquet(f"{self.path}/{n}") for n in names
        ]

    def add(self, name: str, build_fn: Callable[..., DataFrame], *inputs) -> Future:
        """Write `build_fn(*inputs)` asynchronously and return a future for the stored DataFrame."""
        return self.start(lambda: self.write(name, build_fn(*inputs)))


def get_report_folder(
    spark: SparkSession, job: str, output_dir: str | None = None, spare: int = 1
) -> VersionedFolder:
    """Return the versioned output folder for a job.

    Without `output_dir`, all runs are retained in scratch storage until the application ends.
    """
    if output_dir:
        return VersionedFolder(spark, f"{output_dir}/{job}", spare)
    return VersionedFolder(
        spark, f"{get_scratch_folder(spark)}/reports/{job}", spare=None
    )


@contextmanager
def publish_report(
    spark: SparkSession, job: str, output_dir: str | None, spare: int = 1
) -> Iterator[Report]:
    """Yield a `Report` that replaces the job's previous output once all its tables are written."""
    with get_report_folder(spark, job, output_dir, spare).publish() as path, background(
        spark
    ) as submit:
        yield Report(spark, path, submit)
    log.info("%s published to %s", job, path)
