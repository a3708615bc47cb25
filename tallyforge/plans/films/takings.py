"""Box-office revenue queries. Ties are broken by the lowest line number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, inline, lit, struct, when

from tallyforge.functions.statistics import sum_or_zero
from tallyforge.operators.ordering import top_rows, top_rows_per_group
from tallyforge.operators.reshape import crosstab_aggregates, unpivot_measures
from tallyforge.sources.tables import read_table

# Opening-day, weekend, first-week and total revenue.
REVENUE_COLUMNS = ("ocollection", "wcollection", "fwcollection", "tcollection")
VERDICTS = {
    "flops": "Flop",
    "averages": "Average",
    "hits": "Hit",
    "super_hits": "Super Hit",
}


def get_last_listed(films: DataFrame, count: int) -> DataFrame:
    """Return the last `count` films, with `place` numbering them from 1 in source order."""
    return top_rows(
        films.orderBy(desc("line_no")).limit(count), ["line_no"], count, "place"
    )


def get_top_grossing(films: DataFrame, count: int) -> DataFrame:
    """Return the top `count` films by total revenue, with their rank in `place`."""
    return top_rows(
        films.dropna(subset="tcollection"),
        _order_by_revenue_desc("tcollection"),
        count,
        "place",
    )


def get_record_holders(films: DataFrame) -> DataFrame:
    """Return the film with the highest `value` for each revenue `measure`."""
    revenues = unpivot_measures(films, REVENUE_COLUMNS, ["line_no", "movie"]).dropna(
        subset="value"
    )
    return top_rows_per_group(
        revenues, ["measure"], _order_by_revenue_desc("value"), 1, "place"
    ).drop("place")


def total_revenue_by_lead(films: DataFrame, leads: Sequence[str]) -> DataFrame:
    """Return total revenue for each actor in `leads`, defaulting to 0."""
    totals = (
        struct(
            lit(lead).alias("lead_actor"),
            sum_or_zero(when(col("lead_actor") == lead, col("tcollection"))).alias(
                "total"
            ),
        )
        for lead in leads
    )
    matching_films = films.filter(col("lead_actor").isin(*leads))
    return matching_films.agg(array(*totals).alias("totals")).select(inline("totals"))


def film_lead_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict counts, total revenue and the two highest-grossing films per lead actor."""
    films = read_table(spark, data_dir, "films").dropna(subset="lead_actor")
    totals = films.groupBy("lead_actor").agg(
        F.count("*").alias("film_count"),
        *crosstab_aggregates("verdict", VERDICTS),
        sum_or_zero("tcollection").alias("total_collection"),
    )
    films_with_revenue = films.dropna(subset="tcollection")
    title_aggregates = (
        F.max(when(col("place") == rank, col("movie"))).alias(name)
        for rank, name in ((1, "best_movie"), (2, "second_movie"))
    )
    top_films = top_rows_per_group(
        films_with_revenue,
        ["lead_actor"],
        _order_by_revenue_desc("tcollection"),
        2,
        "place",
    )
    return totals.join(
        top_films.groupBy("lead_actor").agg(*title_aggregates), "lead_actor", "left"
    )


def _order_by_revenue_desc(revenue_col: str) -> list[Column]:
    return [desc(revenue_col), asc("line_no")]
