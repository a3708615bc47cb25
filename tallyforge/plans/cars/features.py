"""Feature encoding for the cars dataset. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.operators.encoding import encode_binary
from tallyforge.operators.indicators import Indicators
from tallyforge.plans.cars.makes import apply_make_corrections, extract_raw_make
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table

NUMERIC_COLUMNS = (
    "wheelbase",
    "carlength",
    "carwidth",
    "carheight",
    "curbweight",
    "enginesize",
    "boreratio",
    "stroke",
    "compressionratio",
    "horsepower",
    "peakrpm",
    "citympg",
    "highwaympg",
)
CATEGORICAL_COLUMNS = (
    "carbody",
    "drivewheel",
    "enginetype",
    "cylindernumber",
    "fuelsystem",
)


def read_distinct_cars(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read and deduplicate cars, selecting the columns first to reduce shuffle size."""
    return read_table(spark, data_dir, "cars").select("car_id", *columns).distinct()


def binary_flags() -> dict[str, Column]:
    """Return the binary features as 0/1 columns. An insurance rating <= 0 counts as safe."""
    return {
        "is_safe": (col("symboling") <= 0).cast("int"),
        "is_diesel": encode_binary(col("fueltype"), one="diesel", zero="gas"),
        "is_standard": encode_binary(col("aspiration"), one="std", zero="turbo"),
        "is_four_door": encode_binary(col("doornumber"), one="four", zero="two"),
        "is_front_engine": encode_binary(
            col("enginelocation"), one="front", zero="rear"
        ),
    }


def cars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's corrected make, binary flags and price."""
    flags = (flag.alias(name) for name, flag in binary_flags().items())
    make = apply_make_corrections(extract_raw_make()).alias("make")
    return read_distinct_cars(spark, data_dir, make, *flags, "price")


def car_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each car's categorical columns into a single array.

    Publishes the mapping from each 1-based array position to its column and level.
    """
    cars = read_table(spark, data_dir, "cars")
    indicators = Indicators.one_hot(cars, CATEGORICAL_COLUMNS)
    with publish_report(spark, "car_one_hot", output_dir) as report:
        report.write("positions", indicators.positions.drop("feature"))
    return indicators.ones(cars, "car_id").select(
        "car_id", indicators.flags().alias("indicators")
    )
