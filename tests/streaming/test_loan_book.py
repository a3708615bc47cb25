import pytest
from pyspark.sql import DataFrameWriter

from tallyforge.sources.tables import small_table
from tallyforge.streaming.loan_book import LoanBook, merge_delivery
from tests.support import assert_same_rows

FIRST_BATCH = [(1, 10, "Current"), (2, 11, "Current"), (3, 10, "Late")]
SECOND_BATCH = [(3, 10, "Late"), (7, 10, "NA"), (8, 12, "Fully Paid")]
EXPECTED_LOAN_BOOK = [
    (10, 7, None, 1, 3),
    (11, 2, "Current", 2, 1),
    (12, 8, "Fully Paid", 8, 1),
]


def create_batch_df(spark, rows):
    return small_table(
        spark, rows, "line_no bigint, loan_id bigint, loan_status string"
    )


@pytest.mark.parametrize(
    "arrivals",
    [[FIRST_BATCH, SECOND_BATCH, FIRST_BATCH], [[], SECOND_BATCH, FIRST_BATCH]],
)
def test_merge_handles_out_of_order_overlapping_and_replayed_batches(
    spark, tmp_path, arrivals
):
    for batch in arrivals:
        LoanBook(spark, str(tmp_path)).merge(create_batch_df(spark, batch))
    assert_same_rows(LoanBook(spark, str(tmp_path)).read(), EXPECTED_LOAN_BOOK)


def test_full_table_merge_preserves_source_columns(spark, rough, tmp_path):
    merged_df = merge_delivery(spark, rough.dir, str(tmp_path))
    expected = rough.rows("""
        SELECT loan_id, max(line_no), last(annual_inc ORDER BY line_no), min(line_no), count(*)
        FROM loans GROUP BY loan_id""")
    columns = ("loan_id", "line_no", "annual_inc", "first_line", "versions")
    assert_same_rows(merged_df.select(*columns), expected)


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    book = LoanBook(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    book.merge(create_batch_df(spark, FIRST_BATCH))
    initial_rows = book.read().collect()

    def fail_on_last_row(writer, path, **options):
        if path == str(tmp_path):
            failing_df = writer._df.filter(
                "line_no < 8 OR raise_error('a made-up stop')"
            )
            writer = failing_df.write.option("partitionOverwriteMode", "dynamic")
        original_write(writer, path, **options)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up"):
        patch.setattr(DataFrameWriter, "parquet", fail_on_last_row)
        book.merge(create_batch_df(spark, SECOND_BATCH))
    assert_same_rows(book.read(), initial_rows)

    book.merge(create_batch_df(spark, SECOND_BATCH))
    assert_same_rows(book.read(), EXPECTED_LOAN_BOOK)


def test_merge_writes_only_changed_loans(spark, tmp_path):
    def snapshot_files() -> set[tuple]:
        return {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.parquet")}

    book = LoanBook(spark, str(tmp_path))
    book.merge(create_batch_df(spark, FIRST_BATCH))
    initial_files = snapshot_files()
    book.merge(create_batch_df(spark, FIRST_BATCH))
    assert snapshot_files() == initial_files

    book.merge(create_batch_df(spark, [(9, 11, "Late")]))
    new_paths = [str(path) for path, _ in snapshot_files() - initial_files]
    assert (
        snapshot_files() > initial_files and spark.read.parquet(*new_paths).count() == 1
    )
    assert_same_rows(book.read(), [(10, 3, "Late", 1, 2), (11, 9, "Late", 2, 2)])


def test_compacted_book_has_one_partition_and_deduplicates_replayed_rows(
    spark, tmp_path
):
    book = LoanBook(spark, str(tmp_path / "old"))
    for batch in (FIRST_BATCH, SECOND_BATCH):
        book.merge(create_batch_df(spark, batch))
    compacted = book.compacted(str(tmp_path / "new"))
    compacted.merge(create_batch_df(spark, FIRST_BATCH))
    assert [path.name for path in tmp_path.glob("new/*=*")] == ["delivery=0"]
    assert_same_rows(compacted.read(), EXPECTED_LOAN_BOOK)
