from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from tallyforge.plans.attrition.attendance import Timesheet, profile_sheets
from tallyforge.plans.overview import INPUT_TABLE_OVERVIEW, input_table_overview
from tallyforge.sources.delimited import read_delimited, write_delimited
from tallyforge.sources.lookups import US_STATES, parse_country_list
from tallyforge.sources.tables import read_attendance, read_table, small_table
from tests.rough_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_round_trip_preserves_edge_case_strings(spark, tmp_path, separator):
    texts = [*EDGE_CASE_STRINGS, "007", "x" * 100_000, None, "", "NA"]
    schema = "first string, number double, last string"
    numbers = [len(text) / 3 if text else None for text in texts]
    df = small_table(spark, zip(texts, numbers, texts), schema)
    write_delimited(df, str(tmp_path / "out"), separator)

    expected = [
        [None if cell in ("", "NA") else cell for cell in row] for row in df.collect()
    ]
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "out"), schema, separator), expected
    )


@pytest.mark.parametrize("content", ["b,a\nx,1\n", "a,b\nnot a number,x\n"])
def test_read_delimited_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), "a int, b string").collect()


def test_attendance_dates_are_inferred_from_headers(spark, tmp_path):
    # Synthetic files: one header is quoted, row order differs, and one date column is missing.
    arrivals = '"","2016-01-01","2016-01-04"\n1,NA,2016-01-04 09:00:00\n2,,#ERR\n'
    departures = ",2016-01-04\n2,2016-01-04 18:00:00\n1,2016-01-04 17:30:00\n"
    (tmp_path / "attendance_in.csv").write_text(arrivals)
    (tmp_path / "attendance_out.csv").write_text(departures)
    attendance_df = read_attendance(spark, str(tmp_path))
    assert attendance_df.columns == ["employee_id", "2016-01-01", "2016-01-04", "sheet"]

    holiday = date(2016, 1, 1)
    monday = date(2016, 1, 4)
    assert_same_rows(
        Timesheet.of(attendance_df).daily_hours(), [(1, monday, 8.5), (2, monday, None)]
    )
    assert_same_rows(
        profile_sheets(attendance_df).drop("last_time"),
        [
            ("in", holiday, 2, 0, 0, None),
            ("in", monday, 0, 1, 1, datetime(2016, 1, 4, 9)),
            ("out", holiday, 2, 0, 0, None),
            ("out", monday, 0, 2, 0, datetime(2016, 1, 4, 17, 30)),
        ],
    )


def test_read_table_supports_csv_and_tsv(spark, rough, tmp_path):
    rough.duckdb.sql(f"COPY films TO '{tmp_path}/films.csv' (NULL 'NA')")
    rough.duckdb.sql(f"COPY employees TO '{tmp_path}/employees.tsv' (DELIMITER '\t')")
    for name in ("films", "employees"):
        rough.check(read_table(spark, str(tmp_path), name), f"FROM {name}")


def test_input_table_overview_matches_plain_sql(spark, rough):
    assert rough.check(input_table_overview(spark, rough.dir), INPUT_TABLE_OVERVIEW) > 0


def test_countries_are_parsed_from_page_text(spark):
    page_text = "Asia     Oceania\r\n INDIA   New Zealand, India\r\n"
    codes = {"India": "IND", "New Zealand": "NZL", "Zealand": "XXX", "France": "FRA"}
    pages_df = small_table(spark, [(page_text,), (None,)], "page_text string")
    lookup_df = small_table(
        spark, codes.items(), "country_name string, country_code string"
    )
    assert_same_rows(
        parse_country_list(pages_df, lookup_df),
        [
            ("asia", None, 1),
            ("oceania", None, 1),
            ("india", "IND", 2),
            ("new zealand", "NZL", 1),
        ],
    )


def test_csv_without_multiline_fields_is_split_into_partitions(spark, rough, tmp_path):
    rough.duckdb.sql(f"COPY employees TO '{tmp_path}/employees.csv'")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        employees_df = read_table(spark, str(tmp_path), "employees")
        assert employees_df.rdd.getNumPartitions() > 3
        rough.check(employees_df, "FROM employees")


def test_write_delimited_limits_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyforge.sources.delimited.FILE_BYTES", 50_000)
    df = spark.range(500, numPartitions=1).selectExpr("id", "repeat('x', 1000) AS text")
    write_delimited(df, str(tmp_path / "out"))
    file_sizes = [path.stat().st_size for path in tmp_path.glob("out/*.csv")]
    assert 45_000 < max(file_sizes) < 51_000


def test_state_lookup_has_fifty_distinct_states():
    assert [len(set(column)) for column in zip(*US_STATES)][:2] == [50, 50]
