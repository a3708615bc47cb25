"""Select the funding type and countries to invest in."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from tallyforge.functions.statistics import sum_or_zero
from tallyforge.operators.ordering import top_rows
from tallyforge.plans.investments.master import JOIN_KEY, read_companies, read_funding
from tallyforge.sources.lookups import ENGLISH_SPEAKING_COUNTRIES

# Number of top-funded countries to rank, and of English-speaking countries to select from them.
TOP_COUNTRY_COUNT = 9
TOP_ENGLISH_COUNTRY_COUNT = 3


@dataclass(frozen=True)
class InvestmentCriteria:
    """An investor's eligible funding types, per-round budget range in USD and eligible countries."""

    funding_types: Sequence[str] = ("venture", "angel", "seed", "private_equity")
    budget: tuple[int, int] = (5_000_000, 15_000_000)
    english_speaking: Sequence[str] = ENGLISH_SPEAKING_COUNTRIES

    def within_budget(self, amount: Column) -> Column:
        """Return whether `amount` is within the budget range, excluding both bounds."""
        return (amount > self.budget[0]) & (amount < self.budget[1])


DEFAULT_CRITERIA = InvestmentCriteria()


def aggregate_funding(
    funding: DataFrame, *group_cols: str, brief: InvestmentCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Aggregate funding rounds per group into additive counts and sums that can be rolled up.

    Pre-aggregating before a join avoids skew from companies with many funding rounds.
    """
    amount = col("raised_amount_usd")
    return funding.groupBy(*group_cols).agg(
        count("*").alias("rounds"),
        count(amount).alias("rounds_with_amount"),
        sum_or_zero(amount).alias("total_usd"),
        count_if(brief.within_budget(amount)).alias("budget_rounds"),
        F.sum(when(brief.within_budget(amount), amount)).alias("budget_usd"),
    )


def select_funding_type(
    totals: DataFrame, brief: InvestmentCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the mean amount per eligible type, flagging the highest within budget as `chosen`."""
    mean = col("mean_usd")
    in_range = coalesce(brief.within_budget(mean), lit(False))
    # The unpartitioned window is safe because there is only one row per eligible funding type.
    rank = row_number().over(
        Window.orderBy(in_range.desc(), mean.desc(), "funding_round_type")
    )
    return (
        totals.filter(col("funding_round_type").isin(*brief.funding_types))
        .groupBy("funding_round_type")
        .agg(
            F.sum("rounds").alias("rounds"),
            F.sum("rounds_with_amount").alias("rounds_with_amount"),
            try_divide(F.sum("total_usd"), F.sum("rounds_with_amount")).alias(
                "mean_usd"
            ),
        )
        .withColumns({"in_range": in_range, "chosen": in_range & (rank == 1)})
    )


def aggregate_by_country(totals: DataFrame) -> DataFrame:
    """Sum `total_usd` by country, excluding rows with a null country code."""
    totals_with_country = totals.dropna(subset="country_code")
    return totals_with_country.groupBy("country_code").agg(
        F.sum("total_usd").alias("total_usd")
    )


def read_venture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venture-funded company with its venture funding totals."""
    venture_rounds = read_funding(spark, data_dir, "venture")
    return aggregate_funding(venture_rounds, JOIN_KEY).join(
        read_companies(spark, data_dir), JOIN_KEY
    )


def rank_top_countries(
    totals: DataFrame, brief: InvestmentCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Rank the top-funded countries, setting `english_rank` for the top English-speaking ones."""
    order_by = [desc("total_usd"), "country_code"]
    top_countries = top_rows(
        aggregate_by_country(totals), order_by, TOP_COUNTRY_COUNT, "country_rank"
    )
    is_english = col("country_code").isin(*brief.english_speaking)
    rank = (
        F.sum(is_english.cast("int")).over(Window.orderBy("country_rank")).cast("int")
    )
    return top_countries.withColumn(
        "english_rank", when(is_english & (rank <= TOP_ENGLISH_COUNTRY_COUNT), rank)
    )


def funding_type_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four default funding types by mean amount and flag the highest within budget."""
    funding = read_funding(spark, data_dir, *DEFAULT_CRITERIA.funding_types)
    return select_funding_type(aggregate_funding(funding, "funding_round_type"))


def top_funded_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top nine countries by venture funding and the top three English-speaking among them."""
    return rank_top_countries(read_venture_totals(spark, data_dir))
