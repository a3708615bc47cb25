"""Map company categories to investment sectors and aggregate their funding."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lower,
    min_by,
    regexp_replace,
    row_number,
    struct,
    when,
)

from tallyforge.functions.statistics import sum_or_zero
from tallyforge.functions.text import distinct_items, first_item
from tallyforge.operators.joins import lookup_join, with_group_aggregates
from tallyforge.operators.reshape import unpivot_flags
from tallyforge.plans.investments.markets import DEFAULT_CRITERIA, aggregate_funding
from tallyforge.plans.investments.master import JOIN_KEY, read_companies, read_funding
from tallyforge.sources.tables import read_table, with_missing_as_null
from tallyforge.sources.workspace import materialize

# Number of sectors reported per country, and how many of them include their highest-funded company.
TOP_SECTOR_COUNT = 3
SECTORS_WITH_TOP_COMPANY = 2


def repair_category(category: Column) -> Column:
    """Restore 'na' where the export replaced it with '0', keeping real zeros as in 'Workshop 2.0'."""
    prefix_repaired = regexp_replace(category, r"\A0(?=[A-Za-z])", "Na")
    return regexp_replace(prefix_repaired, r"(?<=[A-Za-z])0", "na")


def primary_category() -> Column:
    """Return a company's first category, lowercased to match the mapping's `category_key`."""
    return lower(first_item(col("category_list"), "|"))


def sector_mapping_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sector flag matrix into category-sector pairs with repaired category names."""
    flags = with_missing_as_null(read_table(spark, data_dir, "sector_mapping"))
    pairs = unpivot_flags(
        flags.dropna(subset="category_list"), ["category_list"], "sector"
    )
    category = repair_category(col("category_list"))
    return pairs.select(
        category.alias("category"), lower(category).alias("category_key"), "sector"
    )


def join_sectors(df: DataFrame, sector_mapping: DataFrame) -> DataFrame:
    """Join on the primary category in `category_list`, returning one row per matching sector."""
    keyed = df.withColumn("category_key", primary_category())
    return lookup_join(
        keyed, sector_mapping.select("category_key", "sector"), ["category_key"]
    )


def rank_top_sectors(company_totals: DataFrame, sector_mapping: DataFrame) -> DataFrame:
    """Return each country's top sectors by number of funding rounds within budget.

    Expects per-company funding totals joined to company details.
    """
    company_sector_totals = (
        join_sectors(company_totals.filter("budget_rounds > 0"), sector_mapping)
        .groupBy("country_code", "sector", "permalink", "company_name")
        .agg(
            F.sum("budget_rounds").alias("rounds"),
            F.sum("budget_usd").alias("amount_usd"),
        )
    )
    sector_totals = company_sector_totals.groupBy("country_code", "sector").agg(
        F.sum("rounds").alias("rounds"),
        F.sum("amount_usd").alias("amount_usd"),
        min_by("company_name", struct(-col("amount_usd"), "permalink")).alias(
            "top_company"
        ),
    )
    country_window = Window.partitionBy("country_code")
    rank = row_number().over(country_window.orderBy(desc("rounds"), "sector"))
    return sector_totals.select(
        "country_code",
        rank.alias("sector_rank"),
        "sector",
        "rounds",
        "amount_usd",
        F.sum("rounds").over(country_window).alias("country_rounds"),
        F.sum("amount_usd").over(country_window).alias("country_usd"),
        when(rank <= SECTORS_WITH_TOP_COMPANY, col("top_company")).alias("top_company"),
    ).filter(col("sector_rank") <= TOP_SECTOR_COUNT)


def rounds_with_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venture round within budget with the totals for its country and sector."""
    amount = col("raised_amount_usd")
    investments = (
        read_funding(spark, data_dir, "venture")
        .filter(DEFAULT_CRITERIA.within_budget(amount))
        .select(JOIN_KEY, "funding_round_permalink", amount)
    )
    companies = read_companies(spark, data_dir).select(
        JOIN_KEY, "country_code", "category_list"
    )
    rounds_with_company = lookup_join(investments, companies.dropna(), [JOIN_KEY])
    rounds_with_sector = join_sectors(
        rounds_with_company, sector_mapping_long(spark, data_dir)
    )
    return with_group_aggregates(
        materialize(
            rounds_with_sector.select(
                "funding_round_permalink", "country_code", "sector", amount
            )
        ),
        ["country_code", "sector"],
        count("*").alias("sector_rounds"),
        F.sum(amount).alias("sector_usd"),
    )


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of companies in each primary category with no sector mapping.

    These companies are excluded from the sector analysis.
    """
    companies = read_companies(spark, data_dir)
    sector_mapping = sector_mapping_long(spark, data_dir)
    total_companies = companies.agg(count("*")).scalar()
    return (
        companies.groupBy(primary_category().alias("primary_category"))
        .agg(count("*").alias("company_count"))
        .join(sector_mapping, col("primary_category") == col("category_key"), "anti")
        .withColumn("company_share", col("company_count") / total_companies)
    )


def category_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companies and funding by category; a company counts in full in each one it lists."""
    totals = aggregate_funding(read_funding(spark, data_dir), JOIN_KEY)
    categories = distinct_items(lower("category_list"), "|")
    return (
        read_companies(spark, data_dir)
        .join(totals, JOIN_KEY, "left")
        .select(explode(categories).alias("category"), "rounds", "total_usd")
        .groupBy("category")
        .agg(
            count("*").alias("company_count"),
            sum_or_zero("rounds").alias("rounds"),
            sum_or_zero("total_usd").alias("amount_usd"),
        )
    )
