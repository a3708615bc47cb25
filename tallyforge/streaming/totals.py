"""Persisted streaming totals, updated exactly once per distinct row.

The deduplication state holds every row seen. There is no watermark, so late data is never dropped;
the state grows with the distinct rows, is evenly partitioned, and is stored on disk in RocksDB.
Each micro-batch of new rows is aggregated, and only the affected keys are written, as one partition
of a Parquet table. This makes replays idempotent and a batch's cost independent of earlier batches.
Any tool can compute the totals by summing that table by key.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyforge.sources.partitions import add_partition, get_latest_partition
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import exists, read_text, new_scratch_path, write_text

BATCH_COLUMN = "batch"
# Marker file containing the ID of the streaming query that writes to the table.
_OWNER_MARKER = "_STREAM"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class RunningTotals:
    """Running totals of `stream_df` by `keys`, stored with their checkpoint in `stream_dir`.

    Rows are deduplicated on all columns, so the input should have an ID and no unneeded columns.
    `aggregate_fn` transforms a batch into the key columns and additive measures.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        stream_dir: str,
    ):
        self._spark = stream_df.sparkSession
        self._new_rows = _deduplicate_stream(stream_df)
        self._summarise = aggregate_fn
        self._keys = list(keys)
        self._checkpoint = f"{stream_dir}/checkpoint"
        self._table = f"{stream_dir}/table"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        `every` is a trigger interval such as '1 minute'. If None, process available data and stop.
        """
        with _temporary_defaults(self._spark, STATE_SETTINGS):
            writer = self._new_rows.writeStream.outputMode("update").foreachBatch(
                self._merge
            )
            return _start_query(writer, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the totals as of the latest completed batch."""
        if get_latest_partition(self._spark, self._table, BATCH_COLUMN) < 0:
            return self._summarise(
                small_table(self._spark, [], self._new_rows.schema.toDDL())
            )
        return self._added_up(self._spark.read.parquet(self._table).drop(BATCH_COLUMN))

    def write_compacted(self, path: str) -> None:
        """Write a compacted replacement for the table to `path`. The stream must be stopped."""
        add_partition(
            self.read(),
            path,
            BATCH_COLUMN,
            get_latest_partition(self._spark, self._table, BATCH_COLUMN),
        )
        write_text(self._spark, f"{path}/{_OWNER_MARKER}", self._stream_id())

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        def batch_exists(partition_id: int) -> bool:
            return exists(self._spark, f"{self._table}/{BATCH_COLUMN}={partition_id}")

        marker_path = f"{self._table}/{_OWNER_MARKER}"
        is_replay = batch_exists(batch_id)
        is_first = (
            batch_id == 0
            and get_latest_partition(self._spark, self._table, BATCH_COLUMN) < 0
        )
        if is_first:
            write_text(self._spark, marker_path, self._stream_id())
        in_sync = (
            not batch_exists(batch_id + 1) if is_replay else batch_exists(batch_id - 1)
        )
        if not (
            is_first
            or in_sync
            and read_text(self._spark, marker_path) == self._stream_id()
        ):
            raise RuntimeError(
                f"The totals do not match the progress in {self._checkpoint}; one of them was lost."
                " Restore it, or start afresh in a new folder."
            )
        if is_replay:
            # Already written before the restart, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            add_partition(
                self._added_up(self._summarise(batch_df)),
                self._table,
                BATCH_COLUMN,
                batch_id,
            )

    def _stream_id(self) -> str:
        return json.loads(read_text(self._spark, f"{self._checkpoint}/metadata"))["id"]

    def _added_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in df.columns if name not in self._keys
        )
        return df.groupBy(*self._keys).agg(*sum_exprs)


def get_stream_folder(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """Return a stream's table and checkpoint directory, or a new scratch path if no `output_dir`."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def append_stream(df: DataFrame, path: str, every: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics across restarts."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(writer, f"{path}_checkpoint", every)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with a processingTime trigger if `every` is set, otherwise availableNow."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming dropDuplicates would send all copies of a hot row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(*df.columns)
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return grouped.agg(is_new).filter("_is_new").drop("_is_new")


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
