"""End-to-end box-office reporting job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.operators.profiling import null_counts
from tallyforge.operators.reshape import union_all
from tallyforge.plans.films.takings import (
    get_last_listed,
    total_revenue_by_lead,
    get_record_holders,
    get_top_grossing,
)
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table

FEATURED_LEADS = ("Orvanel", "Teskil", "Brumadi")


def film_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    leads: Sequence[str] = FEATURED_LEADS,
) -> DataFrame:
    """Publish and return the box-office summary, with one row per section and item.

    Sections cover the last ten films listed, the two highest-grossing films, the record holders,
    total revenue per featured lead actor, film counts per verdict and null counts per column.
    """
    films = read_table(spark, data_dir, "films")
    verdict_counts = films.dropna(subset="verdict").groupBy("verdict").count()
    summary = union_all(
        [
            _build_section("last", get_last_listed(films, 10), "place", "tcollection"),
            _build_section("top", get_top_grossing(films, 2), "place", "tcollection"),
            _build_section("record", get_record_holders(films), "measure", "value"),
            _build_section(
                "lead", total_revenue_by_lead(films, leads), "lead_actor", "total"
            ),
            _build_section("verdict", verdict_counts, "verdict", "count"),
            _build_section(
                "missing",
                null_counts(films, total_name="all"),
                "column_name",
                "null_cells",
            ),
        ]
    )
    with publish_report(spark, "film_board", output_dir) as report:
        return report.write("board", summary)


def _build_section(
    name: str, df: DataFrame, item_col: str, amount_col: str
) -> DataFrame:
    movie = col("movie") if "movie" in df.columns else lit(None).cast("string")
    return df.select(
        lit(name).alias("section"),
        col(item_col).cast("string").alias("item"),
        movie.alias("movie"),
        col(amount_col).cast("double").alias("amount"),
    )
