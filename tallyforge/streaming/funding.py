"""Streaming aggregation of funding by country and round type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, try_divide

from tallyforge.plans.investments.markets import aggregate_funding
from tallyforge.plans.investments.master import JOIN_KEY, clean_funding, read_companies
from tallyforge.sources.tables import stream_table
from tallyforge.sources.workspace import materialize
from tallyforge.streaming.totals import RunningTotals, get_stream_folder

GROUP_KEYS = ("country_code", "funding_round_type")


def build_country_totals(
    funding: DataFrame, companies: DataFrame, stream_dir: str
) -> RunningTotals:
    """Build running funding counts and sums by round type and company country (null if unknown).

    If permalinks differ only in case, use the company whose permalink sorts first by code point.
    """
    country_lookup = materialize(
        companies.groupBy(JOIN_KEY).agg(
            min_by("country_code", "permalink").alias("country_code")
        )
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        company_totals = aggregate_funding(
            clean_funding(batch_df), JOIN_KEY, "funding_round_type"
        )
        enriched_df = company_totals.join(country_lookup, JOIN_KEY, "left")
        return enriched_df.select(
            *GROUP_KEYS, "rounds", "rounds_with_amount", "total_usd"
        )

    projected_df = funding.drop("funding_round_code", "funded_at")
    return RunningTotals(projected_df, aggregate_batch, GROUP_KEYS, stream_dir)


def country_funding_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available funding rounds and return count, total and mean by country and type.

    Later calls with the same `output_dir` process only new files.
    """
    totals = build_country_totals(
        stream_table(spark, data_dir, "funding_rounds"),
        read_companies(spark, data_dir),
        get_stream_folder(spark, "country_funding_stream", output_dir),
    )
    totals.start().awaitTermination()
    mean = try_divide("total_usd", "rounds_with_amount")
    return totals.read().withColumn("mean_usd", mean).drop("rounds_with_amount")
