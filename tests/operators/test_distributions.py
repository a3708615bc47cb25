from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyforge.operators import blocks, charts, quantiles
from tallyforge.operators.moments import correlations
from tallyforge.sources.tables import small_table
from tests.support import assert_same_rows


def create_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return small_table(spark, rows, "name string, value double")


def test_summary_statistics_are_exact_across_partitions(spark, as_on_a_cluster):
    values_with_ties = [*np.random.default_rng(1).normal(size=700), *[0.25] * 350, None]
    groups = {None: values_with_ties, "pair": [1.0, 2.0], "one": [5.0]}
    expected = [("nothing", 0, 2, *[None] * 6)]
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        five_number_summary = np.quantile(non_null, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (
                name,
                len(non_null),
                len(values) - len(non_null),
                *five_number_summary,
                np.mean(non_null),
            )
        )
    ranked_df = quantiles.rank_distinct_values(
        create_grouped_df(spark, groups | {"nothing": [None, None]}), ["name"]
    )
    assert_same_rows(quantiles.summarise_distribution(ranked_df, ["name"]), expected)


def test_quantile_at_integer_rank_has_no_rounding_error(spark):
    probabilities = [Fraction(k, 10) for k in range(11)]
    deciles = quantiles.exact_quantiles(
        spark.range(91).selectExpr("id / 7 AS x"), "x", probabilities
    )
    assert deciles == [9 * k / 7 for k in range(11)]


def test_box_plots_use_tukeys_hinges(spark, as_on_a_cluster):
    groups = {
        "even": [1, 2, 3, 4, 5, 6, 7, 30],
        "odd": [-20, 2, 3, 4, 7],
        "single": [1, None],
    }
    assert_same_rows(
        quantiles.box_stats(create_grouped_df(spark, groups), ["name"]).drop(
            "lower_fence", "upper_fence"
        ),
        [
            ("even", 2.5, 4.5, 6.5, 8, 1.0, 7.0, 1),
            ("odd", 2.0, 3.0, 4.0, 5, 2.0, 7.0, 1),
            ("single", 1.0, 1.0, 1.0, 1, 1.0, 1.0, 0),
        ],
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([None], []),
        ([4.0, 4.0], [(0, 4.0, 2)]),
        ([0.0, 0.15, 0.6], [(0, 0.0, 2), (1, 0.3, 0), (2, 0.6, 1)]),
    ],
)
def test_equal_width_histogram_handles_bin_edges_and_degenerate_ranges(
    spark, values, expected
):
    assert_same_rows(
        charts.equal_width_histogram(
            create_grouped_df(spark, {"": values}), "value", 3
        ),
        expected,
    )


def test_density_matches_gaussian_kde_and_skips_zero_spread_groups(
    spark, as_on_a_cluster
):
    values = np.array([*np.random.default_rng(2).normal(size=60).round(1), 40.0])
    groups = {None: list(values), "flat": [1.0] * 9 + [2.0], "lonely": [3.0]}
    spread = min(values.std(ddof=1), np.ptp(np.quantile(values, [0.25, 0.75])) / 1.34)
    bandwidth = 0.9 * spread * len(values) ** -0.2
    points = np.linspace(values.min(), 40, 64)
    kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    expected = [
        (None, i, points[i], bandwidth, d * (d >= 1e-12)) for i, d in enumerate(density)
    ]
    curves_df = charts.density_curves(
        create_grouped_df(spark, groups), ["name"], "value", 64
    )
    assert_same_rows(curves_df, expected, tolerance=1e-11)


def test_correlations_use_pairwise_deletion_and_are_stable_for_large_means(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)).cumsum(axis=1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    # d varies only on the rows where a is missing.
    pdf["d"] = pdf.b.where(pdf.a.isna(), 0.1)
    df = small_table(
        spark, pdf.values, "a double, b double, c double, d double"
    ).repartition(9)
    variables = {name: col(name) for name in pdf} | {"c": col("c") + 1e7}

    for a, b, count, correlation in correlations(df, variables).collect():
        assert count == len(pdf[[a, b]].dropna())
        expected = None if (a, b) == ("a", "d") else pytest.approx(pdf[a].corr(pdf[b]))
        assert correlation == expected
