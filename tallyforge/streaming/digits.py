"""Streaming image classification with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyforge.plans.digits import classifiers
from tallyforge.plans.digits.images import is_usable
from tallyforge.sources.reports import publish_report, get_report_folder
from tallyforge.sources.tables import read_table, stream_table
from tallyforge.streaming.totals import append_stream, get_stream_folder


def label_images(
    images: DataFrame, model_path: str, stream_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append both classifiers' predictions to the `labels` table and invalid images to `unusable`.

    `model_path` points to a report containing saved classifiers, such as the digit job's report.
    """
    models = classifiers.load_classifiers(images.sparkSession, model_path)
    predictions = images.filter(is_usable()).select(
        "image_id", "label", *classifiers.prediction_columns(models)
    )
    return [
        append_stream(predictions, f"{stream_dir}/labels", every),
        append_stream(images.filter(~is_usable()), f"{stream_dir}/unusable", every),
    ]


def digit_labelling_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available test images, labelled or not, and return both classifiers' predictions.

    The first call trains and saves the classifiers. Later calls with the same `output_dir` reuse
    them and process only new files.
    """
    stream_dir = get_stream_folder(spark, "digit_labelling_stream", output_dir)
    model_store = get_report_folder(spark, "models", stream_dir)
    if model_store.current() is None:
        models = classifiers.train_classifiers(
            read_table(spark, data_dir, "digit_images")
        )
        with publish_report(spark, "models", stream_dir) as report:
            classifiers.save_classifiers(report, models)

    images = stream_table(spark, data_dir, "digit_images").filter(
        col("source_file") == "test"
    )
    for query in label_images(images, model_store.current_path(), stream_dir):
        query.awaitTermination()

    def read_output(table_name: str, is_usable: bool) -> DataFrame:
        reader = spark.read.schema(
            "image_id bigint, label int, linear_digit int, rbf_digit int"
        )
        return reader.parquet(f"{stream_dir}/{table_name}").select(
            "image_id",
            "label",
            lit(is_usable).alias("is_usable"),
            "linear_digit",
            "rbf_digit",
        )

    return read_output("labels", True).union(read_output("unusable", False))
