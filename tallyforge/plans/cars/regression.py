"""Ordinary least squares (OLS) models of car price on numeric features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, pmod, struct

from tallyforge.functions.statistics import pearson_correlation
from tallyforge.models.additive import Inputs
from tallyforge.models.linear import LinearFit, LinearRegression
from tallyforge.models.selection import (
    run_backward_elimination,
    p_value_first_rule,
    prune_terms,
    steps_table,
    stepwise_aic,
)
from tallyforge.plans.cars.features import NUMERIC_COLUMNS, read_distinct_cars
from tallyforge.plans.cars.makes import apply_make_corrections, extract_raw_make
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize

# Keep only highly significant terms with a variance inflation factor (VIF) of at most 5.
MAX_P_VALUE = 0.001
MAX_VIF = 5
PRUNING_RULE = p_value_first_rule(MAX_P_VALUE, MAX_VIF)

SHORTLISTED_MODELS = {
    "width_front": ("carwidth", "front"),
    "width_power": ("carwidth", "horsepower"),
    "width_power_front": ("carwidth", "horsepower", "front"),
}
# For model comparison, hold out cars whose ID ends in this digit or higher.
MIN_HOLDOUT_DIGIT = 7


def car_price_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on all numeric features and return the model summary."""
    fit = _build_regression(spark, data_dir).fit()
    fit_metrics = (value.alias(name) for name, value in fit.quality().items())
    return fit.coefficients(spark, NUMERIC_COLUMNS).select(
        "term", "estimate", "std_error", "t_value", "p_value", *fit_metrics, "row_count"
    )


def car_price_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by VIF, which measures how well the other features predict each one."""
    regression = _build_regression(spark, data_dir)
    vif_by_term = {term: regression.inflation(term) for term in NUMERIC_COLUMNS}
    # Round so that theoretically equal VIFs tie and keep their original term order.
    ranked = sorted(NUMERIC_COLUMNS, key=lambda term: -round(vif_by_term[term] or 0, 9))
    return small_table(
        spark,
        ((term, vif_by_term[term], rank) for rank, term in enumerate(ranked, start=1)),
        "term string, vif double, vif_rank int",
    )


def car_price_step_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of bidirectional AIC selection, starting from all numeric features."""
    _, steps = stepwise_aic(_build_regression(spark, data_dir))
    return steps_table(spark, steps)


def car_price_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's elimination round and reason, if any, and statistics from its last fit."""
    _, results = run_backward_elimination(
        _build_regression(spark, data_dir), PRUNING_RULE
    )
    rows = {
        result.term: (
            result.dropped_at,
            result.reason,
            *result.figures(),
            result.fit.adjusted_r_squared,
        )
        for result in results
    }
    return small_table(
        spark,
        ((term, *rows.get(term, [None] * 6)) for term in NUMERIC_COLUMNS),
        "term string, dropped_round int, reason string, estimate double, t_value double,"
        " vif double, adjusted_r_squared double",
    )


def car_price_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three shortlisted price models on the holdout set."""
    front = (col("enginelocation") == "front").cast("int").alias("front")
    cars = read_distinct_cars(
        spark, data_dir, "carwidth", "horsepower", front, "price"
    ).dropna()
    columns = {name: col(name) for name in ("carwidth", "horsepower", "front")}
    regression = LinearRegression(cars.filter(~_is_holdout()), columns, col("price"))

    fits = {name: regression.fit(terms) for name, terms in SHORTLISTED_MODELS.items()}
    results = (
        struct(
            lit(name).alias("model_name"),
            lit(fit.rows).cast("long").alias("train_rows"),
            count("*").alias("test_rows"),
            fit.quality()["adjusted_r_squared"].alias("adjusted_r_squared"),
            pearson_correlation(col("price"), fit.linear_predictor(columns)).alias(
                "test_r"
            ),
        )
        for name, fit in fits.items()
    )
    metrics = cars.filter(_is_holdout()).agg(array(*results).alias("results"))
    return metrics.select(inline("results")).withColumn("test_r2", col("test_r") ** 2)


def car_price_add_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether adding back any pruned numeric feature improves holdout performance.

    All models include a per-make intercept. Publishes the pruned model and its coefficients.
    Returns one row for that model (`added_term` 'none') and one per individually restored feature.
    """
    make = apply_make_corrections(extract_raw_make()).alias("make")
    cars = materialize(
        read_distinct_cars(spark, data_dir, *NUMERIC_COLUMNS, make, "price").dropna()
    )
    train = cars.filter(~_is_holdout())
    test = cars.filter(_is_holdout())
    inputs = Inputs.of(train, NUMERIC_COLUMNS, ["make"], standardise=False)
    regression = LinearRegression(train, inputs.terms, col("price"), inputs.levels)
    pruned_fit = prune_terms(
        regression, p_value_first_rule(MAX_P_VALUE, MAX_VIF, among=NUMERIC_COLUMNS)
    )
    dropped_terms = (term for term in NUMERIC_COLUMNS if term not in pruned_fit.terms)
    fits = {"none": pruned_fit} | {
        term: regression.fit((*pruned_fit.terms, term)) for term in dropped_terms
    }

    with publish_report(spark, "car_price_add_back", output_dir) as report:
        report.add("coefficients", pruned_fit.coefficients, spark)
        model_futures = {
            term: report.start(inputs.model, spark, fit) for term, fit in fits.items()
        }
        model_futures["none"].result().store(report)
        for term, future in model_futures.items():
            scored = future.result().score(test).drop("familiar")
            test = scored.withColumnRenamed("score", f"with_{term}")
        r2_scores = test.agg(
            *(
                pearson_correlation(col("price"), col(f"with_{term}")) ** 2
                for term in fits
            )
        )
        rows = [
            (term, *_t_value_and_vif(fit, term), fit.adjusted_r_squared, test_r2)
            for (term, fit), test_r2 in zip(fits.items(), r2_scores.first())
        ]
    base_schema = (
        "added_term string, t_value double, vif double, adjusted_r_squared double"
    )
    return small_table(spark, rows, f"{base_schema}, test_r2 double")


def _t_value_and_vif(fit: LinearFit, term: str) -> tuple[float | None, float | None]:
    return dict(zip(fit.terms, zip(fit.statistics[1:], fit.inflation))).get(
        term, (None, None)
    )


def _is_holdout() -> Column:
    return pmod("car_id", lit(10)) >= MIN_HOLDOUT_DIGIT


def _build_regression(spark: SparkSession, data_dir: str) -> LinearRegression:
    cars = read_distinct_cars(spark, data_dir, *NUMERIC_COLUMNS, "price")
    return LinearRegression(
        cars, {name: col(name) for name in NUMERIC_COLUMNS}, col("price")
    )
