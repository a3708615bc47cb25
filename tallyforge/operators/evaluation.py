"""Classifier evaluation metrics: confusion matrices, cutoffs, ROC and KS, gain and lift.

Binary functions take rows with `actual` (1 or 0) and a score; rows missing either are skipped.
Multiclass functions take rows with a label and a prediction.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyforge.functions.bins import bin_index
from tallyforge.functions.sql import array_literal
from tallyforge.functions.statistics import MIN_P_VALUE, sum_or_zero
from tallyforge.models.distributions import (
    binomial_upper_tail,
    clopper_pearson_interval,
)
from tallyforge.operators.ordering import with_running_sums, with_ntile
from tallyforge.sources.tables import small_table

# Default cutoffs: 100 evenly spaced values from 0.01 to 0.80.
CUTOFF_GRID = tuple(0.01 + 0.79 * step / 99 for step in range(100))

# Sensitivity and specificity are balanced when they differ by less than 1 / BALANCE_PARTS.
BALANCE_PARTS = 100

_AGREEMENT_METRICS_SCHEMA = """kappa double, positive_predictive_value double,
    negative_predictive_value double, balanced_accuracy double, no_information_rate double,
    accuracy_lower double, accuracy_upper double, accuracy_p_value double, mcnemar_p_value double"""


def confusion_at(
    scored: DataFrame, cutoffs: Sequence[float], score: str = "probability"
) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity and specificity at each cutoff.

    `cutoffs` must be ascending. Scores at or above a cutoff are predicted positive. Rows are
    aggregated into score bins first, so only the bin counts are exploded across the cutoffs.
    """
    spark = scored.sparkSession
    score_bin = bin_index(score, cutoffs, inclusive=True).alias("reached")
    placeholder_df = spark.range(1, numPartitions=1).select(lit(0).alias("reached"))
    counts = _class_counts(scored, score, score_bin).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    flagged = col("reached") > col("cutoff_no")
    exploded_cutoffs = posexplode(array_literal(cutoffs, "double")).alias(
        "cutoff_no", "cutoff"
    )
    confusion_counts = (
        counts.select("*", exploded_cutoffs)
        .groupBy("cutoff_no", "cutoff")
        .agg(
            sum_or_zero(when(flagged, col("positives"))).alias("true_positives"),
            sum_or_zero(when(flagged, col("negatives"))).alias("false_positives"),
            sum_or_zero(when(~flagged, col("negatives"))).alias("true_negatives"),
            sum_or_zero(when(~flagged, col("positives"))).alias("false_negatives"),
        )
    )
    tp = col("true_positives")
    tn = col("true_negatives")
    positives, negatives = _actual_class_totals()
    return confusion_counts.withColumns(
        {
            "accuracy": try_divide(tp + tn, positives + negatives),
            "sensitivity": try_divide(tp, positives),
            "specificity": try_divide(tn, negatives),
        }
    )


def confusion_report(scored: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Compute agreement metrics at each cutoff. Undefined metrics are null.

    Includes Cohen's kappa, positive and negative predictive values, balanced accuracy, the
    no-information rate, an exact 95% confidence interval for accuracy, a test that accuracy exceeds
    that rate, and McNemar's test that false positives and false negatives are equally common.
    """
    count_columns = (
        "true_positives",
        "false_positives",
        "true_negatives",
        "false_negatives",
    )
    counts = confusion_at(scored, cutoffs).select("cutoff", *count_columns).collect()
    rows = ((cutoff, *_compute_agreement_metrics(*cells)) for cutoff, *cells in counts)
    return small_table(
        scored.sparkSession, rows, f"cutoff double, {_AGREEMENT_METRICS_SCHEMA}"
    )


def cutoff_sweep(
    scored: DataFrame, cutoffs: Sequence[float] = CUTOFF_GRID
) -> DataFrame:
    """Run `confusion_at` and flag where sensitivity and specificity are balanced or closest.

    Ties for closest go to the lowest cutoff. No cutoff is flagged if a class is missing.
    """
    positives, negatives = _actual_class_totals()
    pair_count = _exact_product(positives, negatives)
    scaled_difference = F.abs(
        _exact_product(col("true_positives"), negatives)
        - _exact_product(col("true_negatives"), positives)
    )
    # An unpartitioned window is safe here: there is only one row per cutoff.
    difference_rank = row_number().over(Window.orderBy(scaled_difference, "cutoff_no"))
    return confusion_at(scored, cutoffs).withColumns(
        {
            "is_balanced": scaled_difference * BALANCE_PARTS < pair_count,
            "is_closest": (difference_rank == 1) & (pair_count > 0),
        }
    )


def roc_curve(scored: DataFrame, score: str = "probability") -> DataFrame:
    """Compute true and false positive rates with each distinct score as inclusive `threshold`."""
    counts = _class_counts(scored, score, col(score).alias("threshold"))
    curve = with_running_sums(counts, [desc("threshold")], ["positives", "negatives"])
    return curve.withColumns(
        {
            "true_positive_rate": try_divide("running_positives", "total_positives"),
            "false_positive_rate": try_divide("running_negatives", "total_negatives"),
        }
    )


def separation(curve: DataFrame, flagged: Column | None = None) -> DataFrame:
    """Summarise an ROC curve as a single row with the KS statistic and AUC.

    `ks` is the maximum of TPR - FPR, `ks_threshold` is the highest threshold that attains it, and
    `auc` is the area under the curve. If `flagged`, the predicate on `threshold` for a positive
    prediction, is given, `ks_at_cutoff` is TPR - FPR there. All are null if a class is missing.
    """
    positives = sum_or_zero("positives")
    negatives = sum_or_zero("negatives")
    has_both_classes = (positives > 0) & (negatives > 0)
    scaled_gap = _exact_product(
        col("running_positives"), col("total_negatives")
    ) - _exact_product(col("running_negatives"), col("total_positives"))
    concordant_pairs = col("negatives") * (
        col("running_positives") - col("positives") / 2
    )
    metrics = [
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.max(col("true_positive_rate") - col("false_positive_rate")).alias("ks"),
        when(
            has_both_classes, max_by("threshold", struct(scaled_gap, "threshold"))
        ).alias("ks_threshold"),
        try_divide(F.sum(concordant_pairs), positives.cast("double") * negatives).alias(
            "auc"
        ),
    ]
    if flagged is not None:
        tpr = try_divide(sum_or_zero(when(flagged, col("positives"))), positives)
        fpr = try_divide(sum_or_zero(when(flagged, col("negatives"))), negatives)
        metrics.append((tpr - fpr).alias("ks_at_cutoff"))
    return curve.agg(*metrics)


def gain_and_lift(
    scored: DataFrame, identifier: str, score: str = "probability", buckets: int = 10
) -> DataFrame:
    """Compute cumulative gain (as a percentage) and lift per bucket, highest scores first."""
    valid_df = scored.select(identifier, score, "actual").dropna(
        subset=[score, "actual"]
    )
    bucket_counts = (
        with_ntile(valid_df, [desc(score), identifier], buckets, "bucket")
        .groupBy("bucket")
        .agg(count("*").alias("row_count"), F.sum("actual").alias("positives"))
    )
    # Unpartitioned windows are safe here: there is only one row per bucket.
    cumulative_positives = F.sum("positives").over(Window.orderBy("bucket"))
    gain = try_divide(
        100 * cumulative_positives, F.sum("positives").over(Window.partitionBy())
    )
    lift = gain / (col("bucket") * (100 / buckets))
    return bucket_counts.withColumns(
        {"cumulative_positives": cumulative_positives, "gain": gain, "lift": lift}
    )


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, classes: int
) -> DataFrame:
    """Count rows for every (label, prediction) pair from 0 to `classes` - 1, including zeros."""
    class_pairs = df.sparkSession.range(classes**2, numPartitions=1).select(
        (col("id") / classes).cast("int").alias(label),
        (col("id") % classes).cast("int").alias(predicted),
    )
    counts = df.groupBy(label, predicted).count()
    return (
        counts.unionByName(class_pairs, allowMissingColumns=True)
        .groupBy(label, predicted)
        .agg(sum_or_zero("count").alias("count"))
    )


def class_rates(matrix_df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Compute per-class counts, sensitivity and specificity, plus the overall accuracy."""
    stacked_df = matrix_df.selectExpr(
        f"stack(2, {label}, count, 0L, if({label} = {predicted}, count, 0L),"
        f" {predicted}, 0L, count, 0L) AS ({label}, labelled, predicted, correct)"
    )
    class_totals = stacked_df.groupBy(label).agg(
        *(F.sum(name).alias(name) for name in ("labelled", "predicted", "correct"))
    )
    # Unpartitioned windows are safe here: there is only one row per class.
    total = F.sum("labelled").over(Window.partitionBy())
    negatives = total - col("labelled")
    return class_totals.withColumns(
        {
            "sensitivity": try_divide("correct", "labelled"),
            "specificity": try_divide(
                negatives - (col("predicted") - col("correct")), negatives
            ),
            "accuracy": try_divide(F.sum("correct").over(Window.partitionBy()), total),
        }
    )


def class_report(matrix_df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Report each class's matrix row and one-vs-rest metrics, plus overall accuracy and kappa."""
    matrix_row = sort_array(collect_list(struct(predicted, "count")))["count"].alias(
        "predicted_as"
    )
    class_metrics = class_rates(matrix_df, label, predicted).join(
        matrix_df.groupBy(label).agg(matrix_row), label
    )

    def sum_over_classes(value: Column) -> Column:
        # An unpartitioned window is safe here: there is only one row per class.
        return F.sum(value.cast("double")).over(Window.partitionBy())

    actual_count = col("labelled")
    predicted_count = col("predicted")
    tp = col("correct")
    total = sum_over_classes(actual_count)
    chance_agreement = sum_over_classes(_exact_product(actual_count, predicted_count))
    tn = total - actual_count - predicted_count + tp
    return class_metrics.select(
        label,
        actual_count,
        "predicted_as",
        "sensitivity",
        "specificity",
        ((col("sensitivity") + col("specificity")) / 2).alias("balanced_accuracy"),
        try_divide(tp, predicted_count).alias("positive_predictive_value"),
        try_divide(tn, total - predicted_count).alias("negative_predictive_value"),
        "accuracy",
        try_divide(
            total * sum_over_classes(tp) - chance_agreement, total**2 - chance_agreement
        ).alias("kappa"),
    )


def _compute_agreement_metrics(tp: int, fp: int, tn: int, fn: int) -> tuple[float, ...]:
    def safe_divide(numerator: float, denominator: float) -> float:
        return numerator / denominator if denominator else math.nan

    positives = tp + fn
    negatives = tn + fp
    correct = tp + tn
    predicted_positives = tp + fp
    predicted_negatives = tn + fn
    total = positives + negatives
    if not total:
        return (math.nan,) * 9
    chance_agreement = positives * predicted_positives + negatives * predicted_negatives
    no_information_rate = max(positives, negatives) / total
    mcnemar_statistic = safe_divide(max(abs(fp - fn) - 1, 0) ** 2, fp + fn)
    return (
        safe_divide(total * correct - chance_agreement, total**2 - chance_agreement),
        safe_divide(tp, predicted_positives),
        safe_divide(tn, predicted_negatives),
        (safe_divide(tp, positives) + safe_divide(tn, negatives)) / 2,
        no_information_rate,
        *clopper_pearson_interval(correct, total),
        max(binomial_upper_tail(correct, total, no_information_rate), MIN_P_VALUE),
        max(math.erfc(math.sqrt(mcnemar_statistic / 2)), MIN_P_VALUE),
    )


def _class_counts(scored: DataFrame, score: str, group_key: Column) -> DataFrame:
    return (
        scored.dropna(subset=[score, "actual"])
        .groupBy(group_key)
        .agg(
            F.sum("actual").alias("positives"),
            F.sum(1 - col("actual")).alias("negatives"),
        )
    )


def _actual_class_totals() -> tuple[Column, Column]:
    return (
        col("true_positives") + col("false_negatives"),
        col("true_negatives") + col("false_positives"),
    )


def _exact_product(a: Column, b: Column) -> Column:
    """Multiply counts as decimals to avoid rounding and overflow, so equal ratios tie exactly."""
    return a.cast("decimal(16, 0)") * b.cast("decimal(16, 0)")
