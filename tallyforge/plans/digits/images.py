"""Validation, loading, profiling and sampling of digit images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallyforge.operators.quantiles import rank_distinct_values, summarise_distribution
from tallyforge.operators.sampling import exact_stratified_sample
from tallyforge.operators.sizing import spread
from tallyforge.sources.delimited import NamedFiles, read_named_files
from tallyforge.sources.pixel_files import read_pixel_files
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table

NUM_CLASSES = 10
NUM_PIXELS = 28 * 28
MAX_PIXEL_VALUE = 255


def is_usable() -> Column:
    """Check that an image has exactly `NUM_PIXELS` pixels, all non-null and within range."""
    pixels = col("pixels")
    # array_contains returns null, not false, if the value is absent and the array has a null.
    has_no_nulls = ~array_contains(pixels, -1)
    in_range = (array_min(pixels) >= 0) & (array_max(pixels) <= MAX_PIXEL_VALUE)
    return coalesce((size(pixels) == NUM_PIXELS) & has_no_nulls & in_range, lit(False))


def is_valid() -> Column:
    """Check that an image has valid pixels and a label from 0 to 9."""
    return coalesce(col("label").between(0, NUM_CLASSES - 1), lit(False)) & is_usable()


def with_validation_columns(images: DataFrame) -> DataFrame:
    """Add the `is_valid`, `missing_pixels`, `min_pixel` and `max_pixel` columns."""
    non_null_count = coalesce(
        array_size(array_compact(F.slice("pixels", 1, NUM_PIXELS))), lit(0)
    )
    return images.withColumn("is_valid", is_valid()).select(
        "*",
        when(col("is_valid"), 0)
        .otherwise(NUM_PIXELS - non_null_count)
        .alias("missing_pixels"),
        array_min("pixels").alias("min_pixel"),
        array_max("pixels").alias("max_pixel"),
    )


def summarise_source_files(images: DataFrame) -> DataFrame:
    """Aggregate image counts, data quality metrics and pixel ranges per source file.

    Expects the output of `with_validation_columns`.
    """
    return images.groupBy("source_file").agg(
        count("*").alias("images"),
        count_if(~col("is_valid")).alias("invalid_images"),
        count_if(isnull("label")).alias("missing_labels"),
        F.sum("missing_pixels").alias("missing_pixels"),
        F.min("min_pixel").alias("min_pixel"),
        F.max("max_pixel").alias("max_pixel"),
    )


def load_images(
    spark: SparkSession, files: NamedFiles, output_dir: str | None = None
) -> DataFrame:
    """Load headerless files, tag rows with `source_file` and scale pixels to features in [0, 1].

    Publishes `images` with a validity flag, plus each file's rejected line count and pixel range.
    Returns only the valid images.
    """
    parsed_images = read_pixel_files(spark, files, NUM_PIXELS)
    range_columns = {"min_pixel": array_min("pixels"), "max_pixel": array_max("pixels")}
    with publish_report(spark, "load_images", output_dir) as report:
        saved_images = report.write(
            "images",
            parsed_images.withColumns({"is_valid": is_valid(), **range_columns}),
        )
        valid_images = saved_images.filter("is_valid")
        # Count lines with the text reader because the CSV reader skips blank lines.
        lines = read_named_files(
            spark.read.format("text"), "value string", files, "source_file"
        )
        report.write("files", _build_load_summary(lines, valid_images))
    features = transform("pixels", lambda pixel: pixel / MAX_PIXEL_VALUE).alias(
        "features"
    )
    return valid_images.select("source_file", "label", *range_columns, features)


def _build_load_summary(lines: DataFrame, valid_images: DataFrame) -> DataFrame:
    line_markers = lines.select("source_file", lit(1).alias("line"))
    return (
        line_markers.unionByName(valid_images, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            count("label").alias("valid_lines"),
            (count("line") - count("label")).alias("rejected_lines"),
            F.min("min_pixel").alias("min_pixel"),
            F.max("max_pixel").alias("max_pixel"),
        )
    )


def digit_pixel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, min, max, exact quartiles and mean per source file and pixel."""
    null_padding = array_repeat(lit(None).cast("int"), NUM_PIXELS)
    padded = F.slice(
        concat(coalesce("pixels", null_padding), null_padding), 1, NUM_PIXELS
    )
    pixels = when(size("pixels") == NUM_PIXELS, col("pixels")).otherwise(padded)
    pixel_values = spread(
        read_table(spark, data_dir, "digit_images"), "image_id"
    ).select("source_file", posexplode(pixels).alias("position", "value"))
    group_keys = ["source_file", "position"]
    return summarise_distribution(
        rank_distinct_values(pixel_values, group_keys), group_keys
    ).select(
        "source_file",
        (col("position") + 1).alias("pixel_no"),
        "null_values",
        col("minimum").cast("int"),
        col("maximum").cast("int"),
        "q1",
        "q2",
        "q3",
        "mean_value",
    )


def digit_file_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise image counts, data quality and pixel ranges for the training and test files."""
    return summarise_source_files(
        with_validation_columns(read_table(spark, data_dir, "digit_images"))
    )


def digits_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an exact, reproducible 10% random sample, stratified by source file."""
    images = read_table(spark, data_dir, "digit_images").drop("pixels")
    return exact_stratified_sample(
        images, ["source_file"], "image_id", share=0.1, seed=1
    )
