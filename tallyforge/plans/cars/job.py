"""End-to-end training of the car price model, and batch prediction with the saved model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyforge.functions.sql import all_not_null
from tallyforge.functions.statistics import pearson_correlation
from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.linear import LinearRegression
from tallyforge.models.selection import (
    prune_terms,
    steps_table,
    stepwise_aic,
    select_levels_by_aic,
)
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.profiling import repeated_rows
from tallyforge.operators.sampling import assign_train_test
from tallyforge.operators.spelling import suggest_corrections
from tallyforge.plans.cars import makes
from tallyforge.plans.cars.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    binary_flags,
)
from tallyforge.plans.cars.regression import PRUNING_RULE
from tallyforge.sources.reports import Report, publish_report, get_report_folder
from tallyforge.sources.tables import read_table, small_table
from tallyforge.sources.workspace import new_scratch_path

TRAIN_FRACTION = 0.7
SEED = 100
# Sentinel for car names that contain only separators. It cannot collide with a real make.
MISSING_MAKE = "-"


def car_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the makes, select a linear price model on 70% of the cars and test it on the rest.

    Every make and other categorical level in the training set is a candidate feature. Publishes
    the data quality checks, spelling corrections, selection steps, coefficients and model.
    Returns actual and predicted prices for complete records, with their squared test correlation.
    """
    raw = read_table(spark, data_dir, "cars")
    with publish_report(spark, "car_price_model", output_dir) as report:
        report.add("repeated_rows", repeated_rows, raw, "car_id")
        complete_cars = raw.dropna().filter(col("car_name") != "")
        features = _with_features(
            complete_cars, _build_make_corrections(report, raw)
        ).drop("car_name")
        split = assign_train_test("car_id", TRAIN_FRACTION, SEED)
        cars = report.write("cars", features.distinct().withColumn("split", split))

        model = _select_model(report, cars.filter(col("split") == "train"))
        model.store(report)
        predictions = model.score(cars).selectExpr(
            "car_id", "price", "split", "score predicted_price"
        )

        test = predictions.filter(col("split") == "test")
        test_r2 = test.agg(
            pearson_correlation(col("price"), col("predicted_price")) ** 2
        ).scalar()
        return report.write("prices", predictions.withColumn("test_r2", test_r2))


def predict_car_prices(cars: DataFrame, output_dir: str) -> DataFrame:
    """Predict prices with the latest model that `car_price_model` published under `output_dir`.

    `is_new` marks cars that job excludes for missing values. Missing numeric values are imputed
    with the training mean, and missing or unseen levels use their column's mean effect.
    """
    spark = cars.sparkSession
    model_path = get_report_folder(spark, "car_price_model", output_dir).current_path()
    flagged = cars.withColumn(
        "is_new", ~all_not_null(cars.columns) | (col("car_name") == "")
    )
    features = _with_features(
        flagged, spark.read.parquet(f"{model_path}/make_corrections")
    )
    predictions = AdditiveModel.load(spark, model_path).score(features)
    return predictions.selectExpr(
        "car_id",
        "price",
        "is_new",
        "score AS quoted_price",
        "price - score AS price_gap",
    ).distinct()


def car_price_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the model and publish a quote for every car, even if features or price are missing."""
    output_dir = output_dir or new_scratch_path(spark, "quotes")
    car_price_model(spark, data_dir, output_dir)
    with publish_report(spark, "car_price_quotes", output_dir) as report:
        return report.write(
            "quotes",
            predict_car_prices(read_table(spark, data_dir, "cars"), output_dir),
        )


def _build_make_corrections(report: Report, raw: DataFrame) -> DataFrame:
    """Build a `spelling` to `make` lookup, preferring approved corrections over fuzzy matches."""
    suggestions = suggest_corrections(
        makes.build_make_vocabulary(raw), makes.MAKE_MATCH_THRESHOLD
    )
    has_override = col("spelling").isin(*makes.CORRECTIONS)
    make = makes.apply_make_corrections(
        when(has_override, col("spelling")).otherwise(col("correction"))
    )
    similar_makes = report.write("similar_makes", suggestions.withColumn("make", make))

    overrides = small_table(
        report.spark, makes.CORRECTIONS.items(), "spelling string, make string"
    )
    corrections = overrides.union(
        similar_makes.select(overrides.columns).filter(~has_override)
    )
    report.add("make_corrections", corrections.where, "spelling != make")
    return corrections


def _with_features(cars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the corrected `make` and the binary flag columns."""
    with_spelling = cars.withColumn("spelling", makes.extract_raw_make())
    make = coalesce("make", "spelling", when(col("car_name") != "", MISSING_MAKE))
    joined = lookup_join(with_spelling, corrections, ["spelling"], "left")
    return joined.withColumns({"make": make} | binary_flags()).drop("spelling")


def _select_model(report: Report, train: DataFrame) -> AdditiveModel:
    """Drop redundant terms, select features by AIC, then prune by p-value and VIF."""
    spark = train.sparkSession
    numeric_columns = [*NUMERIC_COLUMNS, *binary_flags()]
    categorical_columns = ["make", *CATEGORICAL_COLUMNS]
    inputs = Inputs.of(train, numeric_columns, categorical_columns, standardise=False)
    regression_args = train, inputs.terms, col("price")
    levels = select_levels_by_aic(
        inputs.levels,
        lambda candidates: LinearRegression(*regression_args, candidates).fit().aic,
    )
    regression = LinearRegression(*regression_args, levels)
    report.add(
        "redundant_terms", small_table, spark, zip(regression.redundant), "term string"
    )
    stepwise_fit, steps = stepwise_aic(regression)
    fit = prune_terms(regression, PRUNING_RULE, stepwise_fit.terms)
    report.add("aic_steps", steps_table, spark, steps)
    report.add(
        "coefficients", lambda: fit.coefficients(spark).withColumns(fit.quality())
    )
    return replace(inputs, levels=levels).model(spark, fit)
