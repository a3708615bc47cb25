import pytest

from tallyforge.plans.taxi import plain_sql, requests
from tallyforge.plans.taxi.job import taxi_supply_gap
from tests.support import name_of, read_report_tables

QUERY_CASES = [
    (requests.taxi_requests_clean, plain_sql.TAXI_REQUESTS_CLEAN),
    (requests.taxi_hourly_status, plain_sql.TAXI_HOURLY_STATUS),
    (requests.taxi_status_by_slot, plain_sql.TAXI_STATUS_BY_SLOT),
]


@pytest.mark.parametrize("query, sql", QUERY_CASES, ids=name_of)
def test_query_matches_plain_sql(spark, rough, query, sql):
    assert rough.check(query(spark, rough.dir), sql) > 0


def test_hourly_status_has_24_rows_for_empty_input(spark, empty):
    hourly_df = requests.taxi_hourly_status(spark, empty.dir)
    assert empty.check(hourly_df, plain_sql.TAXI_HOURLY_STATUS) == 24


def test_job_totals_reconcile_with_request_count(spark, rough, tmp_path):
    rough.check(
        taxi_supply_gap(spark, rough.dir, str(tmp_path)), plain_sql.TAXI_SUPPLY_GAP
    )

    tables = read_report_tables(spark, taxi_supply_gap, tmp_path)
    [(request_count,)] = rough.rows("SELECT count(*) FROM taxi_requests")
    assert len(tables["requests"]) == request_count
    for name in ("met_and_unmet", "status_by_pickup", "supply_gap"):
        assert tables[name].requests.sum() == request_count
    assert tables["met_and_unmet"].gap.item() == tables["supply_gap"].gap.sum()
    assert len(tables["hourly_status"]) == 24
