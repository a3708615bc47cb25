"""Estimate employer effects on the odds of default, controlling for other loan attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, exp, lit

from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.logistic import FitConfig, logistic_regression, probability
from tallyforge.operators.joins import lookup_join
from tallyforge.plans.loans.cleaning import DEFAULT_TITLE, read_loans
from tallyforge.plans.loans.risk import default_label, get_latest_records
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize, release

EMPLOYER_COLUMN = "emp_title"
CATEGORICAL_FEATURES = (
    EMPLOYER_COLUMN,
    "addr_state",
    "sub_grade",
    "purpose",
    "term",
    "home_ownership",
)
# Most employers have only one or two loans. The L2 penalty acts as a prior that effects lie within
# about 0.3 of 0 in log odds, so a large effect needs dozens of loans to support it.
FIT_CONFIG = FitConfig(penalty=10.0)
# Z-scores for the odds ratio point estimate and its 95% confidence bounds.
_ODDS_RATIO_Z_SCORES = {
    "odds_ratio": 0.0,
    "odds_ratio_lower": -1.959964,
    "odds_ratio_upper": 1.959964,
}


def loan_employer_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fitting: FitConfig = FIT_CONFIG,
) -> DataFrame:
    """Estimate each employer's effect on default from closed loans, and score all loans.

    No category level is dropped or pooled. Publishes the intercept and all `effects` with 95%
    confidence intervals, the `fit` summary with convergence status, and the model. Returns each
    loan's probability of default with its employer's closed loan count and odds ratio. Unless both
    outcome classes are present, no model is fitted and the probability and odds ratio are null.
    """
    loans = materialize(_prepare_features(read_loans(spark, data_dir)))
    closed_loans = loans.filter("actual IS NOT NULL")
    with publish_report(spark, "loan_employer_risk", output_dir) as report:
        if closed_loans.select("actual").distinct().count() == 2:
            scored = _apply_model(loans, _fit_model(report, closed_loans, fitting))
        else:
            report.add(
                "fit", _build_fit_summary, spark, closed_loans.count(), fitting, None
            )
            scored = _with_null_scores(loans, closed_loans)
        columns = "employer_loans", "employer_odds_ratio", "probability"
        scores = scored.selectExpr(
            "loan_id", "actual", f"{EMPLOYER_COLUMN} AS employer", *columns
        )
        scores = report.write("scores", scores)
    release(loans)
    return scores


def score_by_employer(loans: DataFrame, model_path: str) -> DataFrame:
    """Predict each loan's default `probability` using a model saved by `loan_employer_risk`."""
    scored = _apply_model(
        _prepare_features(loans), AdditiveModel.load(loans.sparkSession, model_path)
    )
    return scored.select(
        "loan_id", "employer_loans", "employer_odds_ratio", "probability"
    )


def _prepare_features(loans: DataFrame) -> DataFrame:
    features = (
        coalesce(name, lit(DEFAULT_TITLE)).alias(name) for name in CATEGORICAL_FEATURES
    )
    return get_latest_records(loans).select(
        "loan_id", default_label().alias("actual"), *features
    )


def _fit_model(
    report: Report, closed_loans: DataFrame, fitting: FitConfig
) -> AdditiveModel:
    inputs = Inputs.of(closed_loans, [], CATEGORICAL_FEATURES, baselines=False)
    with logistic_regression(
        closed_loans, {}, col("actual"), inputs.levels, fitting
    ) as regression:
        fit = regression.fit()
    model = inputs.model(report.spark, fit)
    model.store(report)
    intercept_rows = [("intercept", None, fit.rows, model.intercept, fit.std_errors[0])]
    effects = small_table(
        report.spark, intercept_rows, model.effects.schema.toDDL()
    ).union(model.effects)
    odds_ratios = {
        name: exp(col("effect") + z * col("std_error"))
        for name, z in _ODDS_RATIO_Z_SCORES.items()
    }
    report.add("effects", effects.withColumns, odds_ratios)
    report.add(
        "fit", _build_fit_summary, report.spark, fit.rows, fitting, fit.converged
    )
    return model


def _build_fit_summary(
    spark: SparkSession, loans: int, fitting: FitConfig, converged: bool | None
) -> DataFrame:
    schema = "closed_loans bigint, penalty double, converged boolean"
    return small_table(spark, [(loans, fitting.penalty, converged)], schema)


def _apply_model(loans: DataFrame, model: AdditiveModel) -> DataFrame:
    employer_effects = model.effects.filter(
        col("column_name") == EMPLOYER_COLUMN
    ).selectExpr(
        f"level AS {EMPLOYER_COLUMN}",
        "training_rows AS employer_loans",
        "exp(effect) employer_odds_ratio",
    )
    scored = lookup_join(
        model.score(loans), employer_effects, [EMPLOYER_COLUMN], "left"
    )
    unseen_defaults = {"employer_loans": 0, "employer_odds_ratio": 1.0}
    return scored.fillna(unseen_defaults).withColumn(
        "probability", probability(col("score"))
    )


def _with_null_scores(loans: DataFrame, closed_loans: DataFrame) -> DataFrame:
    employer_counts = closed_loans.groupBy(EMPLOYER_COLUMN).agg(
        count("*").alias("employer_loans")
    )
    null_scores = dict.fromkeys(
        ["employer_odds_ratio", "probability"], lit(None).cast("double")
    )
    joined = lookup_join(loans, materialize(employer_counts), [EMPLOYER_COLUMN], "left")
    return joined.fillna({"employer_loans": 0}).withColumns(null_scores)
