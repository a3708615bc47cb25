"""RBF classifier with a kernel width estimated from the training images, without a grid search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.models.kernel_width import estimate_width
from tallyforge.operators.evaluation import confusion_matrix
from tallyforge.plans.digits.classifiers import (
    NUM_LANDMARKS,
    save_classifiers,
    prepare_training_set,
    filter_valid_images,
)
from tallyforge.plans.digits.images import NUM_CLASSES, MAX_PIXEL_VALUE
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table, small_table

COST = 1.0
_PREDICTIONS_SCHEMA = """image_id bigint, label int, predicted_digit int, low_distance double,
    high_distance double, sigma double"""


def digits_kernel_width(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unit: float = MAX_PIXEL_VALUE,
) -> DataFrame:
    """Estimate the kernel width from distances between training images, then score the test set.

    Pixels are divided by `unit`, which affects the distances and width but not the predictions.
    Publishes the classifier and its confusion matrix. Returns a prediction for each valid test
    image, with the width and the low and high distances used to estimate it. The result is empty
    unless there are at least two distinct training images.
    """
    images = read_table(spark, data_dir, "digit_images")
    train_images = filter_valid_images(images, "train")
    test_images = filter_valid_images(images, "test")
    with publish_report(spark, "digits_kernel_width", output_dir) as report:
        width_future = report.start(
            estimate_width, train_images, "pixels", "image_id", unit
        )
        scored_images = small_table(spark, [], _PREDICTIONS_SCHEMA)
        with prepare_training_set(images) as training:
            landmarks = training.landmarks(NUM_LANDMARKS)
            if width := width_future.result():
                (classifier,) = training.train_gaussian(
                    landmarks, width.sigma, [COST], unit
                )
                save_classifiers(report, {"rbf": classifier})
                output_columns = classifier.predict("pixels"), *map(
                    lit, (*width, width.sigma)
                )
                scored_images = test_images.select(
                    "image_id", "label", *output_columns
                ).toDF(*scored_images.columns)
        predictions = report.write("predictions", scored_images)
        report.add(
            "confusion",
            confusion_matrix,
            predictions,
            "label",
            "predicted_digit",
            NUM_CLASSES,
        )
    return predictions
