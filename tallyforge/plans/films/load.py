"""Load films from CSV, preserving file and line order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_export

LAST_FILMS_COUNT = 10


def load_films(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Load CSV files that lack line numbers, assign `row_no`, then publish and return `films`.

    `is_last_ten` flags the last ten rows, and `is_top` flags the first film with the highest total
    revenue. Each file is split across tasks unless `line_breaks` enables multiline fields.
    """
    films = read_export(spark, csv_path, "films", line_breaks=line_breaks)
    films = films.withColumnRenamed("line_no", "row_no")
    row_no = col("row_no")
    sort_key = when(isnotnull("tcollection"), struct(-col("tcollection"), row_no))
    row_count, top_row_no = films.agg(count("*"), F.min(sort_key)["row_no"]).first()
    flags = {
        "is_last_ten": row_no > row_count - LAST_FILMS_COUNT,
        "is_top": row_no.eqNullSafe(top_row_no),
    }
    with publish_report(spark, "load_films", output_dir) as report:
        return report.write("films", films.withColumns(flags))
