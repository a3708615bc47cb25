"""Tests for predicate pushdown and column pruning in Parquet scans."""

import pytest

from tallyforge.plans.forecast.monthly import segment_monthly_series
from tallyforge.plans.investments.markets import top_funded_countries
from tallyforge.plans.loans.distributions import loan_rate_amount_grid
from tallyforge.plans.taxi.requests import taxi_hourly_status


@pytest.fixture
def plan_of(spark, rough, capsys):
    def explain(query) -> str:
        query(spark, rough.dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_funding_type_filter_is_pushed_down(plan_of):
    plan = plan_of(top_funded_countries)
    assert "EqualTo(funding_round_type,venture)" in plan
    assert "ReadSchema: struct<permalink:string,country_code:string>" in plan


def test_string_cleaning_preserves_column_pruning(plan_of):
    expected_schema = (
        "ReadSchema: struct<loan_amnt:int,int_rate:string,loan_status:string>"
    )
    assert expected_schema in plan_of(loan_rate_amount_grid)


def test_each_date_is_parsed_once(plan_of):
    assert plan_of(segment_monthly_series).count("RLIKE(order_date") == 1
    assert plan_of(taxi_hourly_status).count("regexp_replace(") == 1
