from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyforge.operators import encoding, profiling, sampling
from tallyforge.operators.indicators import Indicators
from tallyforge.sources.tables import read_table, small_table
from tests.support import assert_same_rows


def test_detects_non_constant_column_when_only_last_row_differs(spark):
    df = spark.range(5000).selectExpr(
        "if(id = 4999, 1, 0) AS `late.value`",
        "if(id = 4999, NULL, 0) AS late_null",
        "'same' AS constant",
        "double('NaN') AS not_a_number",
        "string(NULL) AS blank",
        "id",
    )
    assert profiling.find_non_constant_columns(df) == ["late.value", "late_null", "id"]
    assert profiling.find_non_constant_columns(df.filter("id < 0")) == []


def test_rows_are_duplicates_only_if_all_columns_match(spark):
    rows = [(1, "a", None)] * 3 + [(1, None, "a"), (2, "a", None), (2, "a ", None)]
    df = small_table(spark, rows, "id int, x string, y string")
    assert_same_rows(profiling.repeated_rows(df, "id"), [(6, 4, 2, 1, 3)])


def test_dummy_encoding_depends_on_cardinality(spark):
    rows = [("Y", "m", 10), ("Y", "F", 2), ("Y", None, 1)]
    df = small_table(spark, rows, "adult string, sex string, level int")
    indicators = Indicators.dummies(df, df.columns)
    [wide_df] = indicators.wide_form(
        indicators.ones(df.withColumn("id", df.level), "id")
    )
    assert wide_df.columns == ["id", "sex", "level=2", "level=10"]
    assert_same_rows(wide_df, [(10, 0, 0, 1), (2, 1, 1, 0), (1, 0, 0, 0)])


def test_encoding_raises_on_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks: colour"):
        Indicators.one_hot(spark.range(3), ["id", "colour"])


def test_high_cardinality_levels_are_indexed_in_parallel_and_encoded(
    spark, as_on_a_cluster
):
    df = spark.range(12_000).selectExpr("id", "id AS code", "id % 2 AS odd")
    indicators = Indicators.dummies(df, ["code", "odd"])
    assert indicators.width == 12_000 and len(indicators.positions.inputFiles()) > 1

    sparse_df = indicators.ones(df.filter("id = 10500"), "id")
    [flags] = sparse_df.select(indicators.flags()).first()
    assert flags == [int(position in (10_500, 12_000)) for position in range(1, 12_001)]
    active_features_df = (
        indicators.long_form(sparse_df).filter("flag = 1").select("feature")
    )
    assert_same_rows(active_features_df, [("code=10500",), ("odd",)])


def test_wide_form_splits_columns_across_tables_at_max_width(spark, monkeypatch):
    monkeypatch.setattr("tallyforge.operators.indicators.TABLE_WIDTH", 2)
    df = small_table(spark, enumerate("aAb"), "id int, x string")
    indicators = Indicators.one_hot(df, ["x"])
    wide_dfs = indicators.wide_form(indicators.ones(df, "id"))
    assert [wide_df.columns for wide_df in wide_dfs] == [
        ["id", "x=A", "x=a#2"],
        ["id", "x=b"],
    ]


def test_single_pass_profile_matches_separate_null_and_duplicate_counts(spark, rough):
    cars_df = read_table(spark, rough.dir, "cars")
    null_counts_df, duplicate_counts_df = profiling.profile_nulls_and_duplicates(
        cars_df, "car_id"
    )
    assert_same_rows(null_counts_df, profiling.null_counts(cars_df).collect())
    assert_same_rows(
        duplicate_counts_df, profiling.repeated_rows(cars_df, "car_id").collect()
    )


@pytest.mark.parametrize("few", [2, 3])
def test_label_encoding_assigns_codes_in_order_of_first_occurrence(
    spark, as_on_a_cluster, monkeypatch, few
):
    monkeypatch.setattr(encoding, "_FEW_VALUES", few)
    rows = [(9, "a"), (1, None), (5, "c"), (2, "b"), (7, "b")]
    df = small_table(spark, rows, "n int, x string")
    encoded_df = encoding.with_label_encoding(df, ["x"], "n").select("n", "x_code")
    assert_same_rows(encoded_df, [(9, 3), (1, None), (5, 2), (2, 1), (7, 1)])


def test_z_score_is_null_for_constant_column(spark):
    df = spark.range(3).withColumn("constant", lit(0.1))
    scaled_df = df.withColumns(encoding.z_scores(df, df.columns))
    assert_same_rows(scaled_df, [(-1.0, None), (0.0, None), (1.0, None)])


def test_stratified_sample_is_exact_and_independent_of_partitioning(
    spark, as_on_a_cluster
):
    df = spark.range(30_028).selectExpr(
        "id", "CASE WHEN id < 9 THEN 'tiny' WHEN id < 28 THEN 'small' END AS kind"
    )
    sample, repartitioned_sample = (
        sampling.exact_stratified_sample(
            input_df, ["kind"], "id", 0.1, seed=1
        ).collect()
        for input_df in (df, df.repartition(3))
    )
    assert set(sample) == set(repartitioned_sample)
    assert Counter(row.kind for row in sample) == {"small": 1, None: 3000}
