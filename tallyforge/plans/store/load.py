"""Load order exports from CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import StructType

from tallyforge.functions.dates import parse_day_first_date
from tallyforge.sources.delimited import read_permissive
from tallyforge.sources.reports import publish_report
from tallyforge.sources.schemas import SCHEMAS

DATE_COLUMNS = ("order_date", "ship_date")


def load_orders(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the CSV export as the typed `orders` table and return it.

    The same pass quarantines two kinds of records in the `rejected` table. Records without a valid
    order date keep their raw date strings in `written_dates`. Malformed records (a type mismatch,
    or a missing or extra field) keep their source file and raw text in `broken`.
    """
    schema = StructType.fromDDL(SCHEMAS["store_orders"])
    raw_orders = read_permissive(spark, csv_path, schema).select("fields.*", "broken")
    typed = raw_orders.withColumn("written_dates", struct(*DATE_COLUMNS)).withColumns(
        {name: parse_day_first_date(col(name)) for name in DATE_COLUMNS}
    )
    is_date_null = isnull("order_date")
    annotated = typed.withColumn(
        "written_dates", when(is_date_null, col("written_dates"))
    )
    target_table = when(is_date_null, "rejected").otherwise("orders")
    with publish_report(spark, "load_orders", output_dir) as report:
        orders, _ = report.split(annotated, target_table, ["orders", "rejected"])
    return orders.select(schema.names)
