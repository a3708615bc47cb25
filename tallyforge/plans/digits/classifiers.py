"""Linear and RBF-kernel SVM classifiers trained on the valid digit images."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyforge.background import background
from tallyforge.models.fit import argmax_with_tolerance
from tallyforge.models.svm import (
    Classifier,
    StoppingCriteria,
    TrainingSet,
    training_set,
)
from tallyforge.operators.evaluation import class_rates, class_report, confusion_matrix
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sizing import spread
from tallyforge.plans.digits.images import NUM_CLASSES, MAX_PIXEL_VALUE, is_valid
from tallyforge.sources.reports import Report
from tallyforge.sources.tables import read_table, small_table
from tallyforge.sources.workspace import materialize

KERNEL_TYPES = ("linear", "rbf")

# Hyperparameter grid (kernel width and cost) and the number of cross-validation folds.
SIGMAS = (0.025, 0.05)
COSTS = (0.1, 0.5, 1.0, 2.0)
NUM_FOLDS = 5

# An image's squared norm is about 70, versus 1 for kernel features, so the linear cost is lower.
LINEAR_COST = 0.03

# More landmarks improve the kernel approximation, but compute per image grows linearly.
NUM_LANDMARKS = 512


class GridSearchResult(NamedTuple):
    """A trained, cross-validated classifier for one hyperparameter combination."""

    sigma: float
    classifier: Classifier


def filter_valid_images(images: DataFrame, source_file: str) -> DataFrame:
    """Return the valid images from the 'train' or 'test' file."""
    return spread(
        images.filter((col("source_file") == source_file) & is_valid()), "image_id"
    )


def prepare_training_set(
    images: DataFrame, stopping: StoppingCriteria = StoppingCriteria()
) -> AbstractContextManager[TrainingSet]:
    """Return a context manager that prepares the valid training images for reuse across fits."""
    valid_images = filter_valid_images(images, "train")
    return training_set(
        valid_images, "pixels", "label", NUM_CLASSES, "image_id", stopping=stopping
    )


def train_linear(training: TrainingSet) -> Classifier:
    """Train the linear classifier."""
    return training.train_linear([LINEAR_COST], MAX_PIXEL_VALUE)[0]


def train_gaussian(
    training: TrainingSet, sigma: float = 0.025, cost: float = 2.0
) -> Classifier:
    """Train a Gaussian (RBF) kernel classifier with the given sigma and cost."""
    return training.train_gaussian(
        training.landmarks(NUM_LANDMARKS), sigma, [cost], MAX_PIXEL_VALUE
    )[0]


def train_classifiers(images: DataFrame) -> dict[str, Classifier]:
    """Train both classifiers with default hyperparameters and return them keyed by kernel type."""
    with prepare_training_set(images) as training, background(
        images.sparkSession
    ) as submit:
        futures = [
            submit(train_fn, training) for train_fn in (train_linear, train_gaussian)
        ]
    return {kernel: future.result() for kernel, future in zip(KERNEL_TYPES, futures)}


def save_classifiers(report: Report, classifiers: Mapping[str, Classifier]) -> None:
    """Add each classifier to the report as a separate table."""
    for kernel, classifier in classifiers.items():
        report.add(f"{kernel}_classifier", classifier.as_table, report.spark)


def load_classifiers(spark: SparkSession, report_path: str) -> dict[str, Classifier]:
    """Load the classifiers saved in a report, keyed by kernel type."""
    tables = (
        spark.read.parquet(f"{report_path}/{kernel}_classifier")
        for kernel in KERNEL_TYPES
    )
    return dict(zip(KERNEL_TYPES, map(Classifier.from_table, tables)))


def prediction_columns(classifiers: Mapping[str, Classifier]) -> list[Column]:
    """Build the `linear_digit` and `rbf_digit` prediction columns. Requires valid pixels."""
    return [
        model.predict("pixels").alias(f"{kernel}_digit")
        for kernel, model in classifiers.items()
    ]


def run_grid_search(
    spark: SparkSession, training: TrainingSet
) -> list[GridSearchResult]:
    """Cross-validate every combination of sigma and cost on the same folds."""
    landmarks = training.landmarks(NUM_LANDMARKS)

    def evaluate_sigma(sigma: float) -> list[GridSearchResult]:
        classifiers = training.train_gaussian(
            landmarks, sigma, COSTS, MAX_PIXEL_VALUE, NUM_FOLDS
        )
        return [GridSearchResult(sigma, classifier) for classifier in classifiers]

    with background(spark) as submit:
        futures = [submit(evaluate_sigma, sigma) for sigma in SIGMAS]
    return [result for future in futures for result in future.result()]


def select_best_result(grid: list[GridSearchResult]) -> GridSearchResult:
    """Return the result with the highest accuracy, choosing the first on ties."""
    return grid[argmax_with_tolerance([result.classifier.accuracy for result in grid])]


def grid_table(spark: SparkSession, grid: list[GridSearchResult]) -> DataFrame:
    """Return one row per grid point with its cross-validation accuracy and convergence status."""
    best_model = select_best_result(grid).classifier
    return small_table(
        spark,
        (
            (
                setting_no,
                sigma,
                model.cost,
                model.rows,
                model.accuracy,
                model is best_model,
                model.converged,
            )
            for setting_no, (sigma, model) in enumerate(grid, start=1)
        ),
        "setting_no int, sigma double, cost double, images bigint, accuracy double,"
        " is_best boolean, converged boolean",
    )


def digits_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear classifier's confusion matrix on the test set."""
    matrix = _evaluate_on_test_set(
        read_table(spark, data_dir, "digit_images"), train_linear
    )
    images_per_label = F.sum("images").over(Window.partitionBy("label"))
    return matrix.withColumnRenamed("count", "images").withColumn(
        "label_images", images_per_label
    )


def digits_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RBF classifier's sensitivity and specificity per digit on the test set."""
    matrix = _evaluate_on_test_set(
        read_table(spark, data_dir, "digit_images"), train_gaussian
    )
    return class_rates(matrix, "label", "predicted_digit").withColumnsRenamed(
        {
            "labelled": "label_images",
            "predicted": "predicted_images",
            "correct": "correct_images",
        }
    )


def digits_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy for each kernel width and cost."""
    with prepare_training_set(read_table(spark, data_dir, "digit_images")) as training:
        return grid_table(spark, run_grid_search(spark, training)).drop("converged")


def digits_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-digit classification report for both classifiers on the test set."""
    images = read_table(spark, data_dir, "digit_images")
    predictions = filter_valid_images(images, "test").select(
        "label", *prediction_columns(train_classifiers(images))
    )
    predictions = materialize(predictions)

    def build_class_report(kernel: str) -> DataFrame:
        matrix = confusion_matrix(predictions, "label", f"{kernel}_digit", NUM_CLASSES)
        class_metrics = class_report(matrix, "label", f"{kernel}_digit")
        return class_metrics.select(lit(kernel).alias("model_name"), "*")

    return union_all(map(build_class_report, KERNEL_TYPES)).withColumnRenamed(
        "labelled", "label_images"
    )


def _evaluate_on_test_set(
    images: DataFrame, train_fn: Callable[[TrainingSet], Classifier]
) -> DataFrame:
    with prepare_training_set(images) as training:
        predicted_digit = train_fn(training).predict("pixels")
    predictions = filter_valid_images(images, "test").withColumn(
        "predicted_digit", predicted_digit
    )
    return confusion_matrix(predictions, "label", "predicted_digit", NUM_CLASSES)
