import csv
import re
from collections import Counter

import pytest

from tallyforge.plans.investments import countries, markets, master, plain_sql, sectors
from tallyforge.plans.investments.job import investment_sector_report
from tallyforge.plans.investments.names import (
    company_name_spelling_groups,
    unknown_company_key_matches,
)
from tallyforge.sources.reports import get_report_folder
from tests import brute_force
from tests.support import assert_same_rows, name_of, read_report_tables

QUERY_CASES = [
    (countries.country_name_resolution, plain_sql.COUNTRY_NAME_RESOLUTION),
    (unknown_company_key_matches, plain_sql.UNKNOWN_COMPANY_KEY_MATCHES),
    (master.company_candidate_keys, plain_sql.COMPANY_CANDIDATE_KEYS),
    (master.company_key_reconciliation, plain_sql.COMPANY_KEY_RECONCILIATION),
    (markets.funding_type_choice, plain_sql.FUNDING_TYPE_CHOICE),
    (markets.top_funded_countries, plain_sql.TOP_FUNDED_COUNTRIES),
    (sectors.sector_mapping_long, plain_sql.SECTOR_MAPPING_LONG),
    (sectors.rounds_with_sector_totals, plain_sql.ROUNDS_WITH_SECTOR_TOTALS),
    (sectors.unmapped_categories, plain_sql.UNMAPPED_CATEGORIES),
    (sectors.category_funding_totals, plain_sql.CATEGORY_FUNDING_TOTALS),
]


@pytest.mark.parametrize("query, sql", QUERY_CASES, ids=name_of)
def test_query_matches_plain_sql(spark, rough, query, sql):
    assert rough.check(query(spark, rough.dir), sql) > 0


def test_sector_totals_match_without_broadcast_joins(spark, rough, as_on_a_cluster):
    rounds_df = sectors.rounds_with_sector_totals(spark, rough.dir)
    rough.check(rounds_df, plain_sql.ROUNDS_WITH_SECTOR_TOTALS)


def test_every_column_of_empty_table_is_candidate_key(spark, empty):
    keys_df = master.company_candidate_keys(spark, empty.dir)
    assert empty.check(keys_df, plain_sql.COMPANY_CANDIDATE_KEYS) == 10


def test_job_publishes_validation_and_selection_tables(spark, rough, tmp_path):
    result_df = investment_sector_report(spark, rough.dir, str(tmp_path))
    assert rough.check(result_df, plain_sql.INVESTMENT_SECTOR_REPORT) == 9

    tables = read_report_tables(spark, investment_sector_report, tmp_path)
    assert list(tables["funding_types"].query("chosen").funding_round_type) == [
        "venture"
    ]
    assert (
        len(tables["countries"]) == 9 and tables["countries"].english_rank.count() == 3
    )
    assert not tables["permalink_check"].is_folded_key.item()
    expected_unmatched = rough.rows(plain_sql.COMPANY_KEY_RECONCILIATION)
    assert_same_rows(tables["one_sided_companies"].values, expected_unmatched)


def test_custom_criteria_select_different_markets(spark, rough, tmp_path):
    criteria = markets.InvestmentCriteria(
        budget=(500_000, 3_000_000), english_speaking=["GBR", "IND"]
    )
    sql = plain_sql.INVESTMENT_SECTOR_REPORT.replace("15e6", "3e6").replace(
        "5e6", "5e5"
    )
    sql = re.sub(r"\('USA'.*'NGA'\)", "('GBR', 'IND')", sql)
    result_df = investment_sector_report(spark, rough.dir, str(tmp_path), criteria)
    rough.check(result_df, sql)
    assert {row.country_code for row in result_df.collect()} == {"GBR", "IND"}


def test_export_writes_plain_csv_and_replaces_previous_version(
    spark, rough, empty, tmp_path
):
    master.investment_master_export(spark, empty.dir, str(tmp_path))
    exported_df = master.investment_master_export(spark, rough.dir, str(tmp_path))
    row_count = rough.check(exported_df, plain_sql.INVESTMENT_MASTER_EXPORT)

    report_folder = get_report_folder(spark, "investment_master_export", str(tmp_path))
    [version_dir] = tmp_path.glob("investment_master_export/v*")
    assert version_dir.with_name("CURRENT").read_text() == version_dir.name
    names = []
    for path in version_dir.glob("master/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            names += [row["company_name"] or None for row in csv.DictReader(file)]
    assert Counter(names) == Counter(row.company_name for row in exported_df.collect())
    assert_same_rows(report_folder.read("master_size"), [(row_count, 15)])


def test_load_companies_reads_externally_written_tsv(spark, rough, tmp_path):
    companies = rough.duckdb.table("companies")
    with (tmp_path / "companies.txt").open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter="\t", lineterminator="\n")
        writer.writerows([companies.columns, *companies.fetchall()])
    rough.check(
        master.load_companies(spark, str(tmp_path / "companies.txt")),
        plain_sql.COMPANIES,
    )


def test_name_clusters_match_pairwise_comparison(spark, rough):
    name_rows = rough.rows(
        "SELECT company_name FROM companies WHERE company_name != 'NA'"
    )
    name_counts = Counter(
        filter(None, (name.lower().strip(" ") for (name,) in name_rows))
    )
    char_sets = {name: set(name) for name in name_counts}

    def is_one_edit_apart(a: str, b: str) -> bool:
        return (
            len(char_sets[a] ^ char_sets[b]) <= 2
            and brute_force.edit_distance(a, b) == 1
        )

    expected = [
        row[:4] for row in brute_force.spelling_groups(name_counts, is_one_edit_apart)
    ]
    assert max(size for *_, size in expected) >= 7
    assert_same_rows(company_name_spelling_groups(spark, rough.dir), expected)


def test_country_list_yields_eligible_codes_and_selects_three(spark, tables, tmp_path):
    entries_df = countries.eligible_countries_from_list(
        spark, tables.dir, str(tmp_path)
    )
    tables.check(entries_df, plain_sql.ELIGIBLE_COUNTRIES_FROM_LIST)
    entries = entries_df.toPandas()
    assert entries[entries.is_chosen].country_code.nunique() == 3
    codes = read_report_tables(spark, countries.eligible_countries_from_list, tmp_path)[
        "eligible_codes"
    ]
    assert sorted(codes.country_code) == sorted(set(entries.country_code.dropna()))
