from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyforge.functions import bins, dates, statistics, text
from tests import brute_force


@pytest.fixture
def check(spark):
    """Assert that an expression on column x maps each key of `cases` to its value, null to null."""

    def check_cases(expression, cases, data_type="string"):
        df = spark.createDataFrame([(x,) for x in (*cases, None)], f"x {data_type}")
        assert dict(df.select("x", expression(col("x"))).collect()) == cases | {
            None: None
        }

    return check_cases


def test_null_if_missing_matches_exact_markers_only(check):
    check(
        text.null_if_missing, {"": None, "NA": None, "na": "na", " NA": " NA", " ": " "}
    )


def test_percentages_must_be_plain_decimals(check):
    valid = {"10.65%": 10.65, " 7% ": 7.0, "-.5": -0.5, "+3.%": 3.0}
    check(
        text.percent_points,
        valid | dict.fromkeys(["10,6%", "1e2", "NaN", "2f", "%", "1\n"]),
    )


def test_extracts_words_digits_and_list_items(check):
    check(text.first_word, {" -alfa-romeo x": "alfa", " - ": None})
    check(text.first_digits, {" 36 months": "36", "123": "12", "n/a": None})
    check(lambda x: text.first_item(x, "|"), {"a |b": "a ", "|b": "", "a": "a"})
    check(lambda x: text.distinct_items(x, "|"), {"a| a ||b.": ["a", "b."], "": []})


def test_replacements_apply_to_exact_matches_only(check):
    check(
        lambda x: text.replace_exact_values(x, {"wr": "long"}),
        {"wr": "long", "wrx": "wrx"},
    )


def test_parse_day_first_date_rejects_malformed_and_invalid_dates(check):
    invalid = [
        "29-02-2015",
        "1-2-2015",
        "2015-02-01",
        "01-02-2015 ",
        "01-01-0000",
        "01/02/2015",
    ]
    check(
        dates.parse_day_first_date,
        {"29-02-2016": date(2016, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_day_first_time_supports_three_formats(check):
    valid = {
        "11/7/2016 11:51": datetime(2016, 7, 11, 11, 51),
        "13-07-2016 12:33:16": datetime(2016, 7, 13, 12, 33, 16),
        "13/07/2016 8:33:16 PM": datetime(2016, 7, 13, 20, 33, 16),
        "13/07/2016 12:00:01 am": datetime(2016, 7, 13, 0, 0, 1),
        "13/07/2016 12:12:12 PM": datetime(2016, 7, 13, 12, 12, 12),
        "16/10/2016 0:30": datetime(2016, 10, 16, 0, 30),
    }
    invalid = [
        "NA",
        "13/7/2016",
        "2016/7/13 8:00",
        "1/1/2016 0:30:00 AM",
        "1/1/2016 8:00 PM",
    ]
    check(dates.parse_day_first_time, valid | dict.fromkeys(invalid))


def test_truncate_to_hour_ignores_daylight_saving(check):
    cases = {"2016-10-16 00:59:59": datetime(2016, 10, 16), "2016-10-16T01:00:00": None}
    check(lambda x: dates.truncate_to_hour(dates.parse_iso_time(x)), cases)


def test_elapsed_hours_round_half_to_even(check):
    start = dates.parse_iso_time(lit("2016-10-15 23:00:00"))
    cases = {
        "2016-10-15 23:00:18": 0,
        "2016-10-15 23:00:54": 2,
        "2016-10-15 22:58:30": -2,
        "2016-10-16 02:00:00": 300,
    }
    check(lambda x: dates.hundredths_of_hours(start, dates.parse_iso_time(x)), cases)


def test_two_digit_years_after_cutoff_use_previous_century(check):
    cases = {"dec-17": date(2017, 12, 1), "JAN-18": date(1918, 1, 1), "June-11": None}
    check(lambda x: dates.correct_century(dates.parse_month_year(x), 2017), cases)


def test_bins_are_right_closed(check):
    labels = {-1: None, 0: "low", 4: "low", 5: "high", 8: "high", 9: None}
    check(lambda x: bins.bin_label(x, [0, 4, 8], ["low", "high"]), labels, "int")
    check(lambda x: bins.bin_upper_edge(x, 5), {-1: None, 0: 5, 5: 5, 6: 10}, "int")
    check(lambda x: bins.bin_centre(x, lit(10)), {-5: -10, 5: 0, 6: 10, 15: 10}, "int")
    check(lambda x: bins.floor_to_multiple(x, 10), {-1: -10, 0: 0, 19: 10}, "int")


def test_bin_index_counts_duplicate_edges(check):
    edges = [-1.0, 2.0, 2.0, 3.0, 1e22]
    check(lambda _: bins.bin_index("x", edges), {-1: 0, 0: 1, 2: 1, 3: 3, 4: 4}, "int")
    check(
        lambda _: bins.bin_index("x", edges, inclusive=True),
        {-2: 0, -1: 1, 2: 3},
        "int",
    )


def test_interpolation_clamps_out_of_range_inputs(check):
    cases = {-1.0: 10.0, 1.0: 15.0, 3.0: 10.0, 9.0: 0.0}
    check(
        lambda x: statistics.interpolate(x, [(0, 10.0), (2, 20.0), (4, 0.0)]),
        cases,
        "double",
    )


def test_chi_squared_tail_is_accurate_for_extreme_values(spark):
    cases = [
        (x, k)
        for x in (0.0, 0.01, 2.9, 3.1, 11.0, 60.0, 200.0)
        for k in (1, 2, 3, 10, 25)
    ]
    df = spark.createDataFrame(cases, "x double, k int")
    for x, k, p_value in df.select(
        "*", statistics.chi_squared_tail(df.x, df.k)
    ).collect():
        assert p_value == pytest.approx(
            brute_force.chi_squared_tail(x, k), rel=1e-9, abs=0
        )


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1, 2.0), (2.0, 0.1, 0.0), (None, 5.0, 1.0)], list("abc")
    )
    correlations = (
        statistics.pearson_correlation(df.a, df.b),
        statistics.pearson_correlation(df.a, df.c),
    )
    assert tuple(df.agg(*correlations).first()) == (None, pytest.approx(-1))
