"""Read headerless image CSV files: each line is a label followed by greyscale pixel values."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.delimited import NamedFiles, read_named_files


def read_pixel_files(
    spark: SparkSession, files: NamedFiles, pixel_count: int
) -> DataFrame:
    """Return `source_file`, `label` and `pixels` for every non-blank line.

    Lines with the wrong number of fields or a non-integer value get null `pixels`; they are never
    padded or truncated. An empty field becomes a null array element.
    """
    pixel_cols = [f"pixel_{i}" for i in range(1, pixel_count + 1)]
    schema = ", ".join(f"{name} int" for name in ["label", *pixel_cols])
    reader = spark.read.format("csv").option("columnNameOfCorruptRecord", "misfit")
    return read_named_files(
        reader, f"{schema}, misfit string", files, "source_file"
    ).selectExpr(
        "source_file",
        "label",
        f"if(misfit IS NULL, array({', '.join(pixel_cols)}), NULL) AS pixels",
    )
