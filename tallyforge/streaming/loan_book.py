"""A persisted loan book that upserts batches of records and exposes the latest record per loan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tallyforge.sources.partitions import add_partition, get_latest_partition
from tallyforge.sources.tables import read_table, with_missing_as_null
from tallyforge.sources.workspace import materialize, release

DELIVERY_COLUMN = "delivery"


class LoanBook:
    """A loan table where the record with the highest line_no is current, regardless of load order.

    `path` is a Parquet table with one partition of new records per delivery (input batch). A merge
    writes only the loans it changes and skips records that are already stored, so redelivering a
    batch is a no-op and an interrupted merge can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of loan records. The batch itself must not contain duplicates."""
        records = with_missing_as_null(batch_df)
        if not (
            batch_id := get_latest_partition(self._spark, self._folder, DELIVERY_COLUMN)
            + 1
        ):
            add_partition(records, self._folder, DELIVERY_COLUMN, batch_id)
            return

        # The line_no range filter lets the scan skip files that cannot overlap this batch.
        min_line_no, max_line_no = batch_df.agg(
            F.min("line_no"), F.max("line_no")
        ).first()
        existing_df = self._lines().filter(
            col("line_no").between(min_line_no, max_line_no)
        )
        new_df = materialize(
            records.join(existing_df, "line_no", "anti").select(records.columns)
        )
        if not new_df.isEmpty():
            add_partition(new_df, self._folder, DELIVERY_COLUMN, batch_id)
        release(new_df)

    def read(self) -> DataFrame:
        """Return the latest record for each loan, with its first_line and version count."""
        records = self._lines()
        loans = records.groupBy("loan_id").agg(
            max_by(struct(*records.drop("loan_id").columns), "line_no").alias("latest"),
            F.min("line_no").alias("first_line"),
            count("*").alias("versions"),
        )
        return loans.select("loan_id", "latest.*", "first_line", "versions")

    def compacted(self, path: str) -> "LoanBook":
        """Compact all records into a single partition at a new path and return that loan book."""
        book = LoanBook(self._spark, path)
        book.merge(self._lines().orderBy("line_no"))
        return book

    def _lines(self) -> DataFrame:
        return self._spark.read.parquet(self._folder).drop(DELIVERY_COLUMN)


def merge_delivery(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the loans table from `delivery_dir` and return the updated loan book."""
    book = LoanBook(spark, f"{output_dir}/loan_book")
    book.merge(read_table(spark, delivery_dir, "loans"))
    return book.read()
