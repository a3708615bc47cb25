"""Parse eligible countries from a free-text list instead of setting them in `InvestmentCriteria`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lower, size, split, trim

from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.word_sets import resolve_names, to_token_set
from tallyforge.plans.investments import markets
from tallyforge.sources.lookups import parse_country_list
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table
from tallyforge.sources.workspace import materialize


def eligible_countries_from_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map a free-text list of English-speaking countries to codes and select three to invest in.

    Publishes `eligible_codes`. Returns every list entry with its country code, if matched, and that
    country's venture funding and overall rank. `is_chosen` flags the top three eligible countries
    within the overall top nine.
    """
    country_lists = read_table(spark, data_dir, "country_lists")
    with publish_report(spark, "eligible_countries_from_list", output_dir) as report:
        entries_future = report.start(
            materialize, parse_country_list(country_lists, country_lists)
        )
        country_totals = markets.aggregate_by_country(
            markets.read_venture_totals(spark, data_dir)
        )
        ranked = with_row_number(
            country_totals, [desc("total_usd"), "country_code"], "country_rank"
        )

        entries = entries_future.result()
        rank = col("country_rank")
        codes = entries.select("country_code").dropna().distinct()
        eligible = report.write("eligible_codes", codes)
        candidates = ranked.filter(rank <= markets.TOP_COUNTRY_COUNT).join(
            eligible, "country_code", "semi"
        )
        chosen_ranks = [
            row.country_rank
            for row in candidates.orderBy(rank).head(markets.TOP_ENGLISH_COUNTRY_COUNT)
        ]
        result = entries.join(ranked, "country_code", "left").select(
            *entries.columns,
            "total_usd",
            rank.cast("int"),
            rank.isin(chosen_ranks).eqNullSafe(True).alias("is_chosen"),
        )
        return report.write("entries", result)


def country_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes of printed names that differ from the lookup, as "Korea, Republic of" does.

    Entries are separated by line breaks or several spaces. Each is given with its `mentions` and
    the codes of the names that share most of their words with it, at least half. An entry with
    several such codes is marked as ambiguous, for a person to decide.
    """
    country_lists = read_table(spark, data_dir, "country_lists")
    raw_entries = country_lists.select(
        explode(split("page_text", r"[\r\n]| {2,}")).alias("piece")
    )
    entries_with_tokens = raw_entries.filter(size(to_token_set("piece")) > 0)
    entries = (
        entries_with_tokens.groupBy(trim(lower("piece")))
        .count()
        .toDF("entry", "mentions")
    )
    resolved = resolve_names(
        entries, country_lists.select("country_name", "country_code")
    )
    return resolved.withColumnRenamed("code", "country_code")
