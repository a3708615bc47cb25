"""End-to-end digit recognition job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyforge.models.svm import StoppingCriteria
from tallyforge.operators.evaluation import confusion_matrix
from tallyforge.operators.sizing import spread
from tallyforge.plans.digits import classifiers
from tallyforge.plans.digits.images import (
    NUM_CLASSES,
    summarise_source_files,
    with_validation_columns,
)
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.tables import read_table
from tallyforge.sources.workspace import materialize


def digit_recognition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Train a linear and a tuned RBF classifier, then score the test images with both.

    Publishes a file summary, the invalid images, the grid search results, both classifiers and
    their confusion matrices. Returns both predictions for every valid test image.
    """
    images = read_table(spark, data_dir, "digit_images")
    with publish_report(spark, "digit_recognition", output_dir) as report:
        with classifiers.prepare_training_set(images, stopping) as training:
            linear_future = report.start(classifiers.train_linear, training)
            test_images_future = report.start(_validate_and_quarantine, report, images)
            grid = classifiers.run_grid_search(spark, training)
            sigma, rbf_model = classifiers.select_best_result(grid)
            models = dict(
                zip(classifiers.KERNEL_TYPES, (linear_future.result(), rbf_model))
            )
        report.add("grid_search", classifiers.grid_table, spark, grid)
        classifiers.save_classifiers(report, models)

        hyperparameters = lit(sigma).alias("sigma"), lit(rbf_model.cost).alias("cost")
        columns = (
            "image_id",
            "label",
            *classifiers.prediction_columns(models),
            *hyperparameters,
        )
        predictions = report.write(
            "predictions", test_images_future.result().select(*columns)
        )
        for kernel in models:
            prediction_col = f"{kernel}_digit"
            report.add(
                f"{kernel}_confusion",
                confusion_matrix,
                predictions,
                "label",
                prediction_col,
                NUM_CLASSES,
            )
    return predictions


def _validate_and_quarantine(report: Report, images: DataFrame) -> DataFrame:
    """Summarise the files, quarantine invalid images and return valid test images in one scan."""
    is_invalid = ~col("is_valid")
    is_test = col("source_file") == "test"
    retained_pixels = when(is_invalid | is_test, col("pixels"))
    validated_images = materialize(
        with_validation_columns(images).withColumn("pixels", retained_pixels)
    )
    report.write("files", summarise_source_files(validated_images))
    report.write(
        "invalid_images", validated_images.filter(is_invalid).select(images.columns)
    )
    return spread(validated_images.filter(is_test & ~is_invalid), "image_id")
