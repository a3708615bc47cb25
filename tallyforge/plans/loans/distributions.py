"""Distributions of amount, rate, income and debt-to-income ratio. Loans are not deduplicated."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    floor,
    grouping,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    try_element_at,
    when,
)

from tallyforge.functions.bins import floor_to_multiple
from tallyforge.functions.sql import array_literal
from tallyforge.functions.text import percent_points
from tallyforge.operators.charts import (
    fixed_width_histograms,
    density_curves,
    equal_width_histogram,
)
from tallyforge.operators.quantiles import (
    bucketize,
    exact_quantiles,
    quantile,
    rank_distinct_values,
    summarise_distribution,
)
from tallyforge.operators.reshape import crosstab_aggregates, unpivot_measures
from tallyforge.plans.loans.cleaning import DEFAULTED, REPAID, read_loans
from tallyforge.sources.lookups import US_STATES, us_states
from tallyforge.sources.tables import read_table, small_table

NUMERIC_COLUMNS = (
    "loan_amnt",
    "installment",
    "annual_inc",
    "dti",
    "pub_rec",
    "policy_code",
    "dti_joint",
    "tax_liens",
)
OUTCOMES = {"charged_off": DEFAULTED, "fully_paid": REPAID}
INCOME_BAND_COUNT = 10
# Exclude the top 1% of incomes from charts, as outliers would push the rest into the first bin.
CHART_INCOME_QUANTILE = 0.99

PERCENTILES = (*range(0, 91, 10), *range(95, 101))
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class IncomeScale(NamedTuple):
    """Income decile edges (empty if there are no incomes) and the upper income limit for charts."""

    edges: list[float]
    chart_limit: float | None

    @classmethod
    def of(cls, loans: DataFrame, weight: Column | int = 1) -> "IncomeScale":
        """Compute the scale by ranking incomes once. Pass pre-aggregated counts as `weight`."""
        probabilities = [
            Fraction(k, INCOME_BAND_COUNT) for k in range(INCOME_BAND_COUNT + 1)
        ]
        probabilities.append(CHART_INCOME_QUANTILE)
        *edges, limit = exact_quantiles(loans, "annual_inc", probabilities, weight)
        return cls([] if limit is None else edges, limit)


def count_loans_by_income(loans: DataFrame) -> DataFrame:
    """Count total, charged-off and fully paid loans by state and income."""
    outcomes = crosstab_aggregates("loan_status", OUTCOMES)
    return loans.groupBy("addr_state", "annual_inc").agg(
        count("*").alias("loans"), *outcomes
    )


def amount_histograms(loans: DataFrame, incomes: IncomeScale) -> DataFrame:
    """Count loans per status in $5,000 bins, separately for loan amount and income."""
    max_amount = loans.agg(F.max("loan_amnt").cast("double")).first()[0]
    limits = {"loan_amnt": max_amount, "annual_inc": incomes.chart_limit}
    counts = fixed_width_histograms(loans, limits, width=5000, fill="loan_status")
    return counts.withColumnRenamed("count", "loan_count")


def dti_histogram(loans: DataFrame) -> DataFrame:
    """Count loans in 30 equal-width bins across the range of the debt-to-income ratio."""
    return equal_width_histogram(loans, "dti", bins=30).withColumnRenamed(
        "count", "loan_count"
    )


def rate_amount_grid(loans: DataFrame) -> DataFrame:
    """Bin loans per status by rate (1 percentage point) and amount ($1,000) for a scatter plot."""
    rate, amount = col("rate"), col("loan_amnt")
    return (
        loans.filter(amount.isNotNull())
        .withColumn("rate", percent_points(col("int_rate")))
        .groupBy(
            floor(rate).alias("rate_percent"),
            floor_to_multiple(amount, 1000).alias("amount_low"),
            "loan_status",
        )
        .agg(
            count(rate).alias("loan_count"),
            (avg(rate) / 100).alias("mean_rate"),
            avg(amount).alias("mean_amount"),
        )
        .filter("loan_count > 0")
    )


def dti_density(loans: DataFrame, incomes: IncomeScale) -> DataFrame:
    """Compute a kernel density estimate of the debt-to-income ratio for each income decile."""
    band = bucketize("annual_inc", incomes.edges).alias("band")
    binned = loans.filter("annual_inc IS NOT NULL").select(band, "dti")
    return density_curves(binned, ["band"], "dti", points=512)


def state_bubbles(counts: DataFrame) -> DataFrame:
    """Return each state's centre, median income and bubble sizes from `count_loans_by_income`."""
    states = us_states(counts.sparkSession).withColumnRenamed(
        "state_code", "addr_state"
    )
    counts = counts.filter(col("addr_state").isin([code for code, *_ in US_STATES]))
    medians = (
        rank_distinct_values(counts, ["addr_state"], "annual_inc", weight=col("loans"))
        .groupBy("addr_state")
        .agg(quantile(0.5).alias("median_income"))
    )
    outcomes = counts.groupBy("addr_state").agg(
        *(F.sum(name).alias(name) for name in OUTCOMES)
    )
    return (
        broadcast(states)
        .join(medians, "addr_state")
        .join(outcomes, "addr_state")
        .withColumns({f"{name}_size": sqrt(name) for name in OUTCOMES})
    )


def loan_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max, exact quartiles and mean for each numeric measure."""
    values = unpivot_measures(
        read_loans(spark, data_dir), NUMERIC_COLUMNS, name="column_name"
    )
    measures = small_table(spark, zip(NUMERIC_COLUMNS), "column_name string")
    return summarise_distribution(
        rank_distinct_values(values, ["column_name"], groups=measures), ["column_name"]
    )


def loan_break_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan amount histogram and the income histogram without high-income outliers."""
    loans = read_loans(spark, data_dir)
    return amount_histograms(loans, IncomeScale.of(loans))


def loan_dti_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt-to-income histogram for the loans table."""
    return dti_histogram(read_loans(spark, data_dir))


def loan_rate_amount_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by interest rate bin, amount bin and status."""
    return rate_amount_grid(read_loans(spark, data_dir))


def loan_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan record with its exact income decile and that decile's dollar range."""
    loans = read_loans(spark, data_dir).select("line_no", "annual_inc")
    edges = IncomeScale.of(loans).edges
    labels = array_literal(_format_dollar_ranges(edges), "string")
    binned = loans.withColumn("band", bucketize("annual_inc", edges))
    return binned.withColumn("band_label", try_element_at(labels, "band"))


def loan_dti_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt-to-income density per income decile for the loans table."""
    loans = read_loans(spark, data_dir)
    return dti_density(loans, IncomeScale.of(loans))


def loan_income_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate income deciles and top percentiles, overall and per state, in a single scan."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = (
        read_loans(spark, data_dir)
        .filter("annual_inc IS NOT NULL")
        .rollup("addr_state")
        .agg(
            when(grouping("addr_state") == 1, "all").otherwise("state").alias("grain"),
            count("*").alias("loan_count"),
            percentile_approx("annual_inc", probabilities, SKETCH_ACCURACY).alias(
                "incomes"
            ),
        )
    )
    incomes = map_from_arrays(lit(list(PERCENTILES)), "incomes")
    return quantiles.select(
        "*", explode(incomes).alias("percent_point", "income")
    ).select("grain", "addr_state", "percent_point", "loan_count", "income")


def loan_state_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US state's centre, median income and outcome bubbles (area scales with count)."""
    return state_bubbles(count_loans_by_income(read_table(spark, data_dir, "loans")))


def _format_dollar_ranges(edges: Sequence[float]) -> list[str]:
    return [f"$ {round(low)} - $ {round(high)}" for low, high in pairwise(edges)]
