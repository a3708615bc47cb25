"""Estimate the effects of customer, product, sales amount and discount on order line profit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.linear import LinearRegression
from tallyforge.models.projections import SolverConfig
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table
from tallyforge.sources.workspace import materialize, release

NUMERIC_FEATURES = ("sales_amount", "discount")
# Categorical features, mapped to the output tables for their effects.
EFFECT_TABLES = {"cust_id": "customer_effects", "prod_id": "product_effects"}


def store_profit_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    precision: SolverConfig = SolverConfig(),
) -> DataFrame:
    """Regress profit on sales and discount with customer and product fixed effects.

    A customer's raw mean profit mostly reflects their product mix, which the model controls for.
    Publishes the `slopes`, both effect tables and the model. Returns the deduplicated order lines
    that have no missing inputs, each with its `expected_profit` and the fit's `r_squared`.
    """
    orders = read_table(spark, data_dir, "store_orders")
    complete_rows = orders.select(
        "row_id", *EFFECT_TABLES, *NUMERIC_FEATURES, "profit"
    ).dropna()
    order_lines = materialize(complete_rows.distinct())
    inputs = Inputs.of(
        order_lines, NUMERIC_FEATURES, list(EFFECT_TABLES), standardise=False
    )
    fit = LinearRegression(
        order_lines, inputs.terms, col("profit"), inputs.levels, precision
    ).fit()
    model = inputs.model(spark, fit)
    metrics = fit.quality()

    with publish_report(spark, "store_profit_effects", output_dir) as report:
        diagnostics = metrics | {"converged": lit(fit.converged)}
        report.add(
            "slopes", fit.coefficients(spark, NUMERIC_FEATURES).withColumns, diagnostics
        )
        for name, table in EFFECT_TABLES.items():
            report.add(
                table, _get_level_effects, model, name, dict(order_lines.dtypes)[name]
            )
        model.store(report)
        scored = model.score(order_lines).withColumns(
            metrics | {"expected_profit": col("score")}
        )
        columns = "row_id", *EFFECT_TABLES, "profit", "expected_profit", "r_squared"
        predictions = report.write("expected_profits", scored.select(*columns))
    release(order_lines)
    return predictions


def _get_level_effects(model: AdditiveModel, name: str, kind: str) -> DataFrame:
    """Return the mean-centred effect on order line profit for each level of the feature `name`."""
    (mean_effect,) = (
        category.fill for category in model.categories if category.name == name
    )
    return model.effects.filter(col("column_name") == name).select(
        col("level").cast(kind).alias(name),
        col("training_rows").alias("order_lines"),
        (col("effect") - mean_effect).alias("effect"),
    )
