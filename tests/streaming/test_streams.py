import os
from collections.abc import Iterator
from pathlib import Path
from shutil import copy, copytree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyforge.plans.taxi.plain_sql import TAXI_REQUESTS_CLEAN
from tallyforge.sources.tables import stream_table
from tallyforge.streaming import plain_sql
from tallyforge.streaming.digits import digit_labelling_stream
from tallyforge.streaming.funding import country_funding_stream
from tallyforge.streaming.orders import build_monthly_totals, segment_monthly_stream
from tallyforge.streaming.taxi import taxi_gap_stream
from tallyforge.streaming.totals import STATE_SETTINGS, RunningTotals
from tests.support import assert_same_rows, name_of


def write_overlapping_batches(tables, name: str, input_dir: Path) -> Iterator[None]:
    """Write a table as three overlapping files, yielding after each one.

    Each file's modification time is set months earlier than the previous file's.
    """
    table = pq.read_table(Path(tables.dir, f"{name}.parquet"))
    (input_dir / f"{name}.parquet").mkdir(parents=True)
    third = len(table) // 3
    for index, batch in enumerate(
        [table[2 * third :], table[: third + 50], table[third:]]
    ):
        path = input_dir / f"{name}.parquet" / f"{index}.parquet"
        staging_path = path.with_name("_unfinished")
        pq.write_table(batch, staging_path)
        os.utime(staging_path, (0, 1e9 - index * 1e7))
        staging_path.rename(path)
        yield


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (taxi_gap_stream, "taxi_requests", plain_sql.TAXI_GAP_STREAM),
        (segment_monthly_stream, "store_orders", plain_sql.SEGMENT_MONTHLY_STREAM),
        (country_funding_stream, "funding_rounds", plain_sql.COUNTRY_FUNDING_STREAM),
    ],
    ids=name_of,
)
def test_stream_matches_batch_result_after_restarts_and_late_duplicates(
    spark, rough, tmp_path, query, table, sql
):
    copy(Path(rough.dir, "companies.parquet"), tmp_path)
    for _ in write_overlapping_batches(rough, table, tmp_path):
        result = query(spark, str(tmp_path), str(tmp_path / "out"))
    assert rough.check(result, sql) > 0
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


@pytest.mark.parametrize("after_writing", [False, True])
def test_failed_batch_is_counted_exactly_once(
    spark, rough, tmp_path, monkeypatch, after_writing
):
    list(write_overlapping_batches(rough, "store_orders", tmp_path))
    orders = stream_table(spark, str(tmp_path), "store_orders", files_per_batch=1)
    totals = build_monthly_totals(orders, str(tmp_path / "out"))
    original_merge = RunningTotals._merge

    def crash_in_second_batch(self, batch_df, batch_id):
        if after_writing or batch_id != 1:
            original_merge(self, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("a made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(RunningTotals, "_merge", crash_in_second_batch)
        totals.start().awaitTermination()
    totals.start().awaitTermination()
    rough.check(totals.read(), plain_sql.SEGMENT_MONTHLY_STREAM)


def test_stream_with_processing_time_trigger_can_stop_and_resume(
    spark, rough, tmp_path
):
    batch_writer = write_overlapping_batches(rough, "store_orders", tmp_path)
    next(batch_writer)
    orders = stream_table(spark, str(tmp_path), "store_orders")
    totals = build_monthly_totals(orders, str(tmp_path / "out"))
    query = totals.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert not totals.read().isEmpty()
        list(batch_writer)
        query.processAllAvailable()
    finally:
        query.stop()
    totals.start().awaitTermination()
    rough.check(totals.read(), plain_sql.SEGMENT_MONTHLY_STREAM)


def test_stream_resumes_from_compacted_plain_parquet_table(spark, rough, tmp_path):
    def build_totals(folder: str) -> RunningTotals:
        orders = stream_table(spark, str(tmp_path), "store_orders", files_per_batch=1)
        return build_monthly_totals(orders, str(tmp_path / folder))

    batch_writer = write_overlapping_batches(rough, "store_orders", tmp_path)
    next(batch_writer), next(batch_writer)
    build_totals("old").start().awaitTermination()
    build_totals("old").write_compacted(str(tmp_path / "new" / "table"))
    copytree(tmp_path / "old" / "checkpoint", tmp_path / "new" / "checkpoint")
    next(batch_writer)
    build_totals("new").start().awaitTermination()
    rough.check(build_totals("new").read(), plain_sql.SEGMENT_MONTHLY_STREAM)
    batch_ids = (
        spark.read.parquet(str(tmp_path / "new" / "table")).select("batch").distinct()
    )
    assert_same_rows(batch_ids, [(1,), (2,)])


def test_unparseable_requests_are_quarantined(spark, rough, tmp_path):
    taxi_gap_stream(spark, rough.dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "taxi_gap_stream" / "unreadable")
    )
    expected_sql = (
        f"SELECT request_id FROM ({TAXI_REQUESTS_CLEAN}) WHERE requested_at IS NULL"
    )
    assert_same_rows(quarantined_df.select("request_id"), rough.rows(expected_sql))


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "store_orders.parquet").mkdir()
    result = segment_monthly_stream(spark, str(tmp_path))
    assert result.isEmpty() and "line_count" in result.columns


def test_late_row_updates_only_its_month_and_missing_table_or_checkpoint_raises(
    spark, rough, tmp_path
):
    input_dir = tmp_path / "store_orders.parquet"
    stream_dir = tmp_path / "out" / "segment_monthly_stream"
    late_row_sql = """SELECT * REPLACE (-1::BIGINT AS row_id) FROM store_orders
        WHERE order_date = '15-03-2017'"""
    rough.variant(input_dir, first="FROM store_orders")
    initial_count = segment_monthly_stream(
        spark, str(tmp_path), str(stream_dir.parent)
    ).count()
    rough.variant(input_dir, second=f"{late_row_sql} UNION ALL FROM store_orders")
    segment_monthly_stream(spark, str(tmp_path), str(stream_dir.parent))
    assert sorted(
        len(pq.read_table(path)) for path in stream_dir.glob("table/batch=*")
    ) == [1, initial_count]

    rough.variant(input_dir, third=late_row_sql)
    for subdir in ("table", "checkpoint"):
        copytree(stream_dir / subdir, tmp_path / subdir / stream_dir.name / subdir)
        with pytest.raises(StreamingQueryException, match="one of them was lost"):
            segment_monthly_stream(spark, str(tmp_path), str(tmp_path / subdir))


def test_each_image_is_labelled_or_flagged_invalid_exactly_once(spark, rough, tmp_path):
    early_predicate = "source_file = 'train' OR image_id % 2 = 0"
    for name, predicate in (
        ("early", early_predicate),
        ("late", f"NOT ({early_predicate})"),
    ):
        batch_queries = {name: f"FROM digit_images WHERE {predicate}"}
        rough.variant(tmp_path / "digit_images.parquet", **batch_queries)
        predictions_df = digit_labelling_stream(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert len(list(tmp_path.glob("out/*/models/v*"))) == 1

    expected = rough.rows("""
        SELECT image_id, label, usable, usable, usable FROM (
            SELECT *, coalesce(len(pixels) = 784 AND list_count(pixels) = 784
                               AND list_min(pixels) >= 0 AND list_max(pixels) <= 255, false) usable
            FROM digit_images WHERE source_file = 'test')""")
    has_prediction_exprs = (
        f"{kernel}_digit IS NOT NULL" for kernel in ("linear", "rbf")
    )
    assert_same_rows(
        predictions_df.selectExpr(
            "image_id", "label", "is_usable", *has_prediction_exprs
        ),
        expected,
    )
    labelled_pdf = predictions_df.dropna().toPandas()
    assert (
        labelled_pdf[["linear_digit", "rbf_digit"]]
        .eq(labelled_pdf.label, axis=0)
        .mean()
        >= 0.85
    ).all()
