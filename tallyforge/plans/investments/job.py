"""End-to-end investment analysis job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyforge.operators.profiling import candidate_keys
from tallyforge.plans.investments.markets import (
    DEFAULT_CRITERIA,
    InvestmentCriteria,
    rank_top_countries,
    select_funding_type,
    aggregate_funding,
)
from tallyforge.plans.investments.master import (
    JOIN_KEY,
    export_master,
    one_sided_companies,
    read_companies,
    read_funding,
)
from tallyforge.plans.investments.sectors import rank_top_sectors, sector_mapping_long
from tallyforge.sources.reports import publish_report
from tallyforge.sources.workspace import materialize

COMPANY_DETAIL_COLUMNS = ("permalink", "company_name", "country_code", "category_list")


def investment_sector_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brief: InvestmentCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Select one funding type and three countries, then rank each country's top sectors.

    Publishes the key checks, the master CSV and the supporting table for each selection. Returns
    the top sectors with their highest-funded companies.
    """
    companies = read_companies(spark, data_dir)
    funding = read_funding(spark, data_dir)
    sector_mapping = sector_mapping_long(spark, data_dir)
    with publish_report(spark, "investment_sector_report", output_dir) as report:
        report.start(export_master, report, companies, funding)
        report.add("permalink_check", candidate_keys, companies.select("permalink"))
        report.add("one_sided_companies", one_sided_companies, companies, funding)

        company_totals = aggregate_funding(
            funding, JOIN_KEY, "funding_round_type", brief=brief
        )
        totals = materialize(
            company_totals.join(
                companies.select(JOIN_KEY, *COMPANY_DETAIL_COLUMNS), JOIN_KEY, "left"
            )
        )
        # At most one type and three countries are chosen, so both are small enough to broadcast.
        chosen_type = report.write(
            "funding_types", select_funding_type(totals, brief)
        ).filter("chosen")
        chosen_type_totals = totals.join(
            broadcast(chosen_type), "funding_round_type", "semi"
        )
        top_countries = report.write(
            "countries", rank_top_countries(chosen_type_totals, brief)
        )
        chosen_countries = top_countries.dropna(subset="english_rank")
        eligible_totals = chosen_type_totals.join(
            broadcast(chosen_countries), "country_code", "semi"
        )
        return report.write(
            "leading_sectors", rank_top_sectors(eligible_totals, sector_mapping)
        )
