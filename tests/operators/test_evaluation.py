import pytest
from pyspark.sql.functions import col

from tallyforge.operators import evaluation
from tallyforge.sources.tables import small_table
from tests.support import assert_same_rows


@pytest.fixture
def scored(spark):
    scores = [0.9, 0.8, 0.7, 0.6, 0.55, 0.5, 0.4, 0.3, 0.2, 0.1, None, 0.5]
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0, 1, None]
    rows = zip(range(12), scores, labels)
    return small_table(spark, rows, "id int, probability double, actual int")


def test_score_equal_to_cutoff_is_classified_as_positive(scored):
    assert_same_rows(
        evaluation.confusion_at(scored, [0.5]), [(0, 0.5, 3, 3, 3, 1, 0.6, 0.75, 0.5)]
    )


def test_cutoff_sweep_breaks_ties_by_lowest_cutoff(scored):
    sweep_df = evaluation.cutoff_sweep(scored, [0.1, 0.52, 0.53, 0.95])
    assert_same_rows(
        sweep_df.filter("is_closest").select("cutoff", "is_balanced"), [(0.52, False)]
    )


def test_rates_are_null_when_a_class_is_missing(scored):
    negatives_df = scored.filter("actual = 0")
    sweep_row = evaluation.cutoff_sweep(negatives_df, [0.5]).first()
    assert (sweep_row.sensitivity, sweep_row.is_balanced, sweep_row.is_closest) == (
        None,
        False,
        False,
    )
    summary_df = evaluation.separation(evaluation.roc_curve(negatives_df))
    assert_same_rows(summary_df, [(0, 6, None, None, None)])


def test_computes_class_separation_metrics(scored, as_on_a_cluster):
    summary_df = evaluation.separation(
        evaluation.roc_curve(scored), col("threshold") >= 0.5
    )
    assert_same_rows(summary_df, [(4, 6, 7 / 12, 0.6, 20 / 24, 0.25)])


def test_computes_gain_and_lift_per_bucket(scored):
    lift_df = evaluation.gain_and_lift(scored, "id", buckets=5).select(
        "bucket", "gain", "lift"
    )
    assert_same_rows(
        lift_df, zip(range(1, 6), [50, 75, 75, 100, 100], [2.5, 1.875, 1.25, 1.25, 1])
    )


def test_computes_class_rates_from_confusion_matrix(spark):
    predictions_df = small_table(
        spark, [(0, 0), (0, 1), (1, 1), (1, 1)], "label int, guess int"
    )
    confusion_df = evaluation.confusion_matrix(
        predictions_df, "label", "guess", classes=3
    )
    assert_same_rows(
        evaluation.class_rates(confusion_df, "label", "guess"),
        [
            (0, 2, 1, 1, 0.5, 1.0, 0.75),
            (1, 2, 3, 2, 1.0, 0.5, 0.75),
            (2, 0, 0, 0, None, 1.0, 0.75),
        ],
    )


def test_computes_class_report_from_confusion_matrix(spark):
    predictions_df = small_table(
        spark, [(0, 0), (0, 1), (1, 1), (1, 1)], "label int, guess int"
    )
    confusion_df = evaluation.confusion_matrix(
        predictions_df, "label", "guess", classes=3
    )
    assert_same_rows(
        evaluation.class_report(confusion_df, "label", "guess"),
        [
            (0, 2, [1, 1, 0], 0.5, 1.0, 0.75, 1.0, 2 / 3, 0.75, 0.5),
            (1, 2, [0, 2, 0], 1.0, 0.5, 0.75, 2 / 3, 1.0, 0.75, 0.5),
            (2, 0, [0, 0, 0], None, 1.0, None, None, 1.0, 0.75, 0.5),
        ],
    )


def test_computes_confusion_report_per_cutoff(scored):
    # Accuracy is 6/10 at both cutoffs. The remaining values are the tabulated confidence
    # limits and the binomial tail probability at a rate of 0.6.
    accuracy_stats = 0.6, 0.2623781, 0.8784477, 0.6331033
    expected = [
        (0.5, 3 / 13, 0.5, 0.75, 0.625, *accuracy_stats, 0.6170751),
        (0.95, 0.0, None, 0.6, 0.5, *accuracy_stats, 0.1336144),
    ]
    assert_same_rows(
        evaluation.confusion_report(scored, [0.5, 0.95]), expected, tolerance=1e-6
    )
