"""Train a default risk model on closed loans and score open loans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, log1p, when

from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.logistic import FitConfig, logistic_regression, probability
from tallyforge.operators.encoding import encode_binary
from tallyforge.operators.evaluation import gain_and_lift, roc_curve, separation
from tallyforge.operators.ordering import top_rows_per_group
from tallyforge.operators.sampling import assign_train_test
from tallyforge.plans.loans.cleaning import (
    DEFAULTED,
    REPAID,
    read_loans,
    build_typed_columns,
)
from tallyforge.sources.reports import publish_report
from tallyforge.sources.workspace import materialize

NUMERIC_FEATURES = (
    "loan_amnt",
    "term_months",
    "int_rate",
    "log_income",
    "dti",
    "pub_rec",
)
CATEGORICAL_FEATURES = ("grade", "home_ownership", "verification_status")

TRAIN_FRACTION = 0.7
SEED = 100
# The penalty keeps coefficients finite when every loan in a small group was repaid (separation).
FIT_CONFIG = FitConfig(penalty=1.0)
# Missing categories get their own level. "NA" is read as null, so no real level collides with it.
MISSING_LEVEL = "NA"


def loan_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fitting: FitConfig = FIT_CONFIG,
) -> DataFrame:
    """Publish a logistic regression model and test metrics; return each loan's default probability.

    Closed loans are split into 'train' and 'test'; the others are only scored. Every category level
    seen in training has a term, and missing numeric values are imputed with the training mean.
    """
    loans = materialize(_prepare_features(read_loans(spark, data_dir)))
    train = loans.filter(col("split") == "train")
    inputs = Inputs.of(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    with logistic_regression(
        train, inputs.terms, col("actual"), inputs.levels, fitting
    ) as regression:
        fit = regression.fit()
    model = inputs.model(spark, fit)

    with publish_report(spark, "loan_default_model", output_dir) as report:
        report.add("coefficients", fitting.coefficients, spark, fit)
        model.store(report)
        scores = report.write("scores", _apply_model(loans, model))
        test = scores.filter(col("split") == "test")
        report.add("test_ks", lambda: separation(roc_curve(test)))
        report.add("test_gain_and_lift", gain_and_lift, test, "loan_id")
    return scores


def score_loans(loans: DataFrame, model_path: str) -> DataFrame:
    """Predict each loan's default `probability` using a model saved by `loan_default_model`."""
    model = AdditiveModel.load(loans.sparkSession, model_path)
    return _apply_model(_prepare_features(loans), model).select(
        "loan_id", "probability"
    )


def get_latest_records(loans: DataFrame) -> DataFrame:
    """Deduplicate by `loan_id`, keeping the record with the highest `line_no`."""
    return top_rows_per_group(loans, ["loan_id"], [desc("line_no")], 1, "recency").drop(
        "recency"
    )


def default_label() -> Column:
    """Return the binary label: 1 for charged off, 0 for fully paid, and null for open loans."""
    return encode_binary(col("loan_status"), one=DEFAULTED, zero=REPAID)


def _apply_model(loans: DataFrame, model: AdditiveModel) -> DataFrame:
    default_probability = probability(col("score")).alias("probability")
    return model.score(loans).select("loan_id", "actual", "split", default_probability)


def _prepare_features(loans: DataFrame) -> DataFrame:
    """Build the features, label and split assignment from each loan's latest record."""
    typed_columns = build_typed_columns()
    label = default_label()
    split = when(label.isNull(), "score").otherwise(
        assign_train_test("loan_id", TRAIN_FRACTION, SEED)
    )
    derived_columns = {
        "actual": label,
        "split": split,
        "term_months": typed_columns["term_months"],
        "int_rate": typed_columns["int_rate"],
        # Log-transform income so that a few outliers do not dominate the coefficient.
        "log_income": log1p("annual_inc"),
        **{name: coalesce(name, lit(MISSING_LEVEL)) for name in CATEGORICAL_FEATURES},
    }
    features = get_latest_records(loans).withColumns(derived_columns)
    return features.select(
        "loan_id", "actual", "split", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
