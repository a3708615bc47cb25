import numpy as np
import pytest
from pyspark.sql.functions import col, pmod

from tallyforge.models import svm
from tallyforge.models.fit import ConvergenceWarning
from tallyforge.models.kernels import GaussianFeatures
from tallyforge.operators.sampling import random_key
from tallyforge.sources.tables import small_table

SCHEMA = "id int, point array<double>, ring int"
STRICT_STOPPING = svm.StoppingCriteria(tolerance=1e-9)


@pytest.fixture(scope="module")
def rings() -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled points on three concentric rings, which are not linearly separable."""
    rng = np.random.default_rng(4)
    ring = rng.integers(3, size=450)
    angle = rng.uniform(0, 2 * np.pi, 450)
    radius = ring + 1 + 0.15 * rng.normal(size=450)
    return radius[:, None] * np.column_stack([np.cos(angle), np.sin(angle)]), ring


def as_table(spark, points, labels):
    rows = zip(range(len(labels)), points.tolist(), labels.tolist())
    return small_table(spark, rows, SCHEMA)


def test_landmark_features_reproduce_the_kernel(rings):
    points = rings[0][:40]
    features = GaussianFeatures.of(
        np.vstack([points, points[:5]]), sigma=2.0, unit=2.0
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2) / 4
    assert features @ features.T == pytest.approx(
        np.exp(-2.0 * squared_distances), abs=1e-6
    )


def test_training_minimises_the_squared_hinge_objective(spark, rings):
    points = rings[0].astype(np.float16).astype(float)
    labels = (points @ [1, 2] + rings[1] > 1).astype(int)
    df = as_table(spark, points, labels)
    with svm.training_set(
        df, "point", "ring", 2, "id", stopping=STRICT_STOPPING
    ) as training:
        [classifier] = training.train_linear([0.5])

    x = np.column_stack([points, np.ones(450)])
    signs = 2.0 * labels - 1
    weights = np.zeros(3)
    for _ in range(50):
        active = signs * (x @ weights) < 1
        weights = np.linalg.solve(
            np.eye(3) + x[active].T @ x[active], x[active].T @ signs[active]
        )
    assert classifier.weights[:, 1] == pytest.approx(weights, rel=1e-3)


def test_gaussian_kernel_separates_rings_regardless_of_partitioning(spark, rings):
    df = as_table(spark, *rings)
    train_df = df.filter("id < 300")
    test_df = df.filter("id >= 300")

    def train_classifier(partitioned_df):
        with svm.training_set(partitioned_df, "point", "ring", 3, "id") as training:
            return training.train_gaussian(training.landmarks(60), 0.5, [1.0])[0]

    model = train_classifier(train_df.coalesce(1))
    repartitioned_model = train_classifier(train_df.repartition(5))
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-5)
    assert test_df.filter(model.predict("point") == col("ring")).count() >= 145


def test_cross_validation_does_not_leak_held_out_labels(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(120, 150))
    random_labels = rng.integers(2, size=120)
    df = as_table(spark, points, random_labels)
    with svm.training_set(df, "point", "ring", 2, "id") as training:
        [classifier] = training.train_linear([1.0], folds=4)
    assert df.filter(classifier.predict("point") == col("ring")).count() == 120
    assert 0.3 < classifier.accuracy < 0.7


def test_cross_validation_excludes_held_out_rows_from_landmarks(spark, rings):
    df = (
        as_table(spark, *rings)
        .withColumn("fold", pmod(random_key("id", 1), 2))
        .coalesce(1)
    )
    stopping = svm.StoppingCriteria(tolerance=1e-6)
    accuracies = []
    with svm.training_set(df, "point", "ring", 3, "id", stopping=stopping) as training:
        landmarks = training.landmarks(10)
        [cv_model] = training.train_gaussian(landmarks, 0.5, [1.0], folds=2)
    for fold in range(2):
        train_df = df.filter(f"fold != {fold}")
        validation_df = df.filter(f"fold = {fold}")
        train_landmarks = svm.Landmarks(
            *(field[landmarks.lots % 2 != fold] for field in landmarks)
        )
        with svm.training_set(
            train_df, "point", "ring", 3, "id", stopping=stopping
        ) as training:
            [fold_model] = training.train_gaussian(train_landmarks, 0.5, [1.0])
        correct_df = validation_df.filter(fold_model.predict("point") == col("ring"))
        accuracies.append(correct_df.count() / validation_df.count())
    assert cv_model.converged
    assert cv_model.accuracy == pytest.approx(np.mean(accuracies), abs=0.005)


def test_non_convergence_is_reported_and_preserved_after_serialisation(spark, rings):
    df = as_table(spark, *rings)
    stopping = svm.StoppingCriteria(tolerance=1e-9, max_steps=1)
    with svm.training_set(df, "point", "ring", 3, "id", stopping=stopping) as training:
        with pytest.warns(ConvergenceWarning, match="after 1 steps"):
            [classifier] = training.train_gaussian(training.landmarks(20), 0.5, [1.0])
    restored = svm.Classifier.from_table(classifier.as_table(spark))
    assert (restored.converged, restored.rows, restored.cost) == (False, 450, 1.0)
    assert df.filter(restored.predict("point") != classifier.predict("point")).isEmpty()


def test_predict_computes_features_in_bounded_batches(spark):
    def compute_features(batch: np.ndarray) -> np.ndarray:
        assert len(batch) <= 1024
        return batch

    classifier = svm.Classifier(compute_features, np.eye(3, 2), 1.0, 1, np.nan, True)
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "id", "array(double(id % 3), 0.5d) AS point"
    )
    predictions = df.select("id", classifier.predict("point")).collect()
    assert predictions == [(row_id, int(row_id % 3 == 0)) for row_id in range(5000)]
