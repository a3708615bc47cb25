"""Tests for loading files without a schema or line numbers. All test data is synthetic."""

import re
from datetime import date

import pytest

from tallyforge.plans.films import plain_sql
from tallyforge.plans.films.job import film_board
from tallyforge.plans.intake import load_folder, load_unknown_files
from tallyforge.sources.delimited import read_as_text, read_delimited
from tallyforge.sources.file_order import with_record_number
from tallyforge.sources.inference import (
    ALL_TYPES,
    compute_type_stats,
    inferred_type,
    merge_type_stats,
)
from tallyforge.sources.reports import Report, get_report_folder
from tallyforge.sources.tables import small_table
from tests.support import assert_same_rows, settings

TYPE_INFERENCE_CASES = {
    ("0", "-9223372036854775808"): "bigint",
    ("+5", None): "bigint",
    ("1", "9223372036854775808"): "double",
    ("0.5", "-1E+3"): "double",
    (".5", "7."): "double",
    ("TRUE", "false"): "boolean",
    ("2016-02-29", None): "date",
    ("2016-02-29", "2016-10-16 00:30"): "timestamp_ntz",
    ("2016-02-29", "2015-02-29"): "string",
    ("2016", "2016-01-01"): "string",
    (None, None): "string",
    **{
        ("1", invalid): "string"
        for invalid in ("007", "00.5", " 1", "1\n", "1d", "NaN", ".", "true")
    },
}


def get_split_size_conf(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def test_infers_first_type_matching_all_values_and_merges_partial_stats(spark):
    schema = ", ".join(
        f"`c.{index}` string" for index in range(len(TYPE_INFERENCE_CASES))
    )
    first_df, second_df = (
        small_table(spark, [row], schema) for row in zip(*TYPE_INFERENCE_CASES)
    )
    full_stats = compute_type_stats(first_df.union(second_df), ALL_TYPES)
    assert_same_rows(
        full_stats.select("column_no", inferred_type()),
        enumerate(TYPE_INFERENCE_CASES.values(), 1),
    )
    partial_stats = compute_type_stats(second_df, ALL_TYPES).union(
        compute_type_stats(first_df, ALL_TYPES)
    )
    assert_same_rows(merge_type_stats(partial_stats), full_stats.collect())


def test_load_folder_infers_schema_and_keeps_raw_text_of_malformed_records(
    spark, tmp_path
):
    records = ['1,00501,"two\nlines",NA,2016-01-02', "x,y", '"2",12345,"""NA""","",NA']
    records += ['3,"a\nb",c,0.5,e,"f"', "4,99999,é,1e2,2016-12-31"]
    (tmp_path / "towns.csv").write_text("\n".join(["﻿id,zip,broken,a.b,day", *records]))
    (tmp_path / "odd.tsv").write_bytes(b"\tn\tN\r\n1,5\ttrue\t\r\n")
    (tmp_path / "bare.csv").write_text("only\n")
    column_stats = load_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        column_stats,
        [
            ("bare", "only", 1, "string", 0, 0, 0, None, None, 0),
            ("odd", "column_1", 1, "string", 1, 0, 0, None, None, 3),
            ("odd", "n", 2, "boolean", 1, 0, 0, None, None, None),
            ("odd", "N_3", 3, "string", 1, 0, 1, None, None, 0),
            ("towns", "id", 1, "bigint", 3, 2, 0, 1, 4, None),
            ("towns", "zip", 2, "string", 3, 2, 0, None, None, 15),
            ("towns", "broken", 3, "string", 3, 2, 0, None, None, 14),
            ("towns", "a.b", 4, "double", 3, 2, 2, 100, 100, None),
            ("towns", "day", 5, "date", 3, 2, 1, None, None, None),
        ],
    )
    report = get_report_folder(spark, "load_unknown_files", str(tmp_path / "out"))
    assert sorted(report.read("tables/towns.parquet").collect()) == [
        (1, "00501", "two\nlines", None, date(2016, 1, 2)),
        (2, "12345", '"NA"', None, None),
        (4, "99999", "é", 100.0, date(2016, 12, 31)),
    ]
    rejected_df = report.read("rejected/towns").selectExpr(
        "endswith(file, 'towns.csv')", "text"
    )
    assert_same_rows(rejected_df, [(True, records[1]), (True, records[3])])


def test_rejected_and_accepted_reads_use_partition_pruning(
    spark, tmp_path, monkeypatch
):
    plans, original_write = {}, Report.write

    def capture_plan_and_write(report, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(report, name, df)

    monkeypatch.setattr(Report, "write", capture_plan_and_write)
    (tmp_path / "mixed.csv").write_text("a,b\n1,2\n3\n")
    load_folder(spark, str(tmp_path))
    for name in ("rejected/mixed", "tables/mixed.parquet"):
        assert re.search(r"PartitionFilters: \[[^]]*is_broken", plans[name])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("accepted, rejected", [(0, 2), (2, 0), (3, 2)])
def test_accepted_and_rejected_counts_include_duplicate_and_null_records(
    spark, tmp_path, accepted, rejected
):
    (tmp_path / "gaps.csv").write_text("a,b\n" + "NA,\n" * accepted + ",,\n" * rejected)
    column_stats = load_folder(spark, str(tmp_path), str(tmp_path / "out"))
    counts = column_stats.select("accepted_rows", "rejected_rows", "null_values")
    assert_same_rows(counts, [(accepted, rejected, accepted)] * 2)
    report = get_report_folder(spark, "load_unknown_files", str(tmp_path / "out"))
    assert_same_rows(report.read("tables/gaps.parquet"), [(None, None)] * accepted)
    assert_same_rows(report.read("rejected/gaps").drop("file"), [(",,",)] * rejected)


@pytest.mark.parametrize("last, is_split", [("0.5,z", True), ('0.5,"y\nz"', False)])
def test_inference_includes_last_record_and_file_is_split_unless_multiline(
    spark, tmp_path, last, is_split
):
    path = tmp_path / "long.csv"
    path.write_text(
        "\n".join(["n,note", *(f'{n},"a,""b"' for n in range(3000)), "1,2,3", last])
    )
    with settings(spark, get_split_size_conf(4000)):
        assert (read_as_text(spark, str(path)).rdd.getNumPartitions() > 1) == is_split
        column_stats = load_unknown_files(spark, {"long": str(path)}).filter(
            "column_no = 1"
        )
    actual = column_stats.select(
        "inferred_type", "accepted_rows", "rejected_rows"
    ).first()
    assert actual == ("double", 3001, 1)


def test_missing_or_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    with pytest.raises(ValueError, match="no header"):
        load_folder(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text("x,y\n1,2\n")
    (tmp_path / "c.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_unknown_files(spark, {"mixed": str(tmp_path)})


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 27])
def test_record_numbers_are_independent_of_split_size(
    spark, as_on_a_cluster, tmp_path, split_bytes
):
    # File names are in code point order, which differs from both size order and URL-encoded order.
    row_counts, expected = {
        "B": 3,
        "a b": 200,
        "a!": 0,
        "a%": 40,
        "a+": 1,
        "z": 300,
        "{": 5,
    }, []
    for name, row_count in row_counts.items():
        values = [(len(expected) + n) * 7919 % 500 for n in range(row_count)]
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["rows,a.b", *(f"{n},é" for n in values)])
        )
        expected += values
    with settings(spark, get_split_size_conf(split_bytes)):
        records_df = read_delimited(
            spark, str(tmp_path), "rows int, `a.b` string", line_breaks=False
        )
        numbered_df = with_record_number(records_df)
    assert sorted(numbered_df.collect()) == [
        (n, value, "é") for n, value in enumerate(expected, 1)
    ]
    assert (
        "SinglePartition"
        not in numbered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_film_job_runs_on_file_without_line_numbers(spark, rough, tmp_path):
    unnumbered_sql = "SELECT * EXCLUDE line_no FROM films ORDER BY line_no"
    rough.duckdb.sql(f"COPY ({unnumbered_sql}) TO '{tmp_path}/films.csv'")
    renumbered_sql = (
        "SELECT * REPLACE (row_number() OVER (ORDER BY line_no) AS line_no) FROM films"
    )
    renumbered_tables = rough.variant(tmp_path / "renumbered", films=renumbered_sql)
    assert (
        renumbered_tables.check(film_board(spark, str(tmp_path)), plain_sql.FILM_BOARD)
        > 0
    )
