"""Multiclass support vector classifiers, trained and cross-validated in the same passes.

Each one-vs-rest problem minimises |w|^2 / 2 + cost * sum(hinge^2). Every combination of class,
cost and fold is one column of a single weight matrix, so a full grid search scans the data about
fifteen times, compared with tens of thousands of scans to fit each classifier separately.
"""

import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from tallyforge.models.fit import ConvergenceWarning
from tallyforge.models.kernels import FeatureMap, GaussianFeatures, LinearFeatures
from tallyforge.models.lbfgs import minimise_columns
from tallyforge.operators.blocks import Arrays, Blocks, as_numpy
from tallyforge.operators.sampling import random_key

# Approximate fraction of rows that end up inside the margin; only affects the preconditioner.
_SUPPORT_FRACTION = 0.1
# Features use several times the memory of their inputs, so score only this many rows at a time.
_SCORING_BATCH_ROWS = 1024


@dataclass(frozen=True)
class StoppingCriteria:
    """Training converges when the expected decrease in the objective is at most `tolerance`.

    Accuracy stabilises well before the default tolerance is reached. Classifiers that have not
    converged after `max_steps` are flagged and trigger a warning.
    """

    tolerance: float = 0.005
    max_steps: int = 100


class Landmarks(NamedTuple):
    """Inputs of sampled training rows, and the random keys (`lots`) that assign them to folds."""

    inputs: np.ndarray
    lots: np.ndarray


@dataclass(frozen=True)
class Classifier:
    """A classifier trained on all rows, with its cross-validated accuracy if folds were given."""

    features: FeatureMap
    weights: np.ndarray  # one column per class; the last row is the bias
    cost: float
    rows: int
    accuracy: float
    converged: bool

    @classmethod
    def from_table(cls, table: DataFrame) -> "Classifier":
        """Load a classifier from a DataFrame produced by `as_table`."""
        params = {
            name.as_py(): np.asarray(values.values).reshape(shape.as_py())[()]
            for name, shape, values in zip(
                *table.select("part", "shape", "values").toArrow()
            )
        }
        casts = {"weights": np.array, "cost": float, "rows": int, "accuracy": float}
        fields = {
            name: cast(params.pop(name))
            for name, cast in (casts | {"converged": bool}).items()
        }
        return cls(
            (GaussianFeatures if "sigma" in params else LinearFeatures)(**params),
            **fields,
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the classifier as one row per scalar or matrix, with its shape and values."""
        params = vars(self.features) | vars(self)
        del params["features"]
        shapes = pa.array(map(np.shape, params.values()), pa.list_(pa.int32()))
        values = [np.ravel(param).astype(float) for param in params.values()]
        table = pa.table({"part": list(params), "shape": shapes, "values": values})
        return spark.createDataFrame(table).coalesce(1)

    def predict(self, inputs: Column | str) -> Column:
        """Return a column with the predicted class of each row."""
        features, weights = self.features, self.weights
        if not self.rows:
            return lit(0)

        @arrow_udf("int")
        def best_class(rows: pa.Array) -> pa.Array:
            batches = np.split(
                as_numpy(rows),
                range(_SCORING_BATCH_ROWS, len(rows), _SCORING_BATCH_ROWS),
            )
            scores = np.vstack(
                [features(batch) @ weights[:-1] + weights[-1] for batch in batches]
            )
            return pa.array(scores.argmax(axis=1), pa.int32())

        return best_class(inputs)


@contextmanager
def training_set(
    df: DataFrame,
    inputs: str,
    label: str,
    classes: int,
    identifier: str,
    seed: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> Iterator["TrainingSet"]:
    """Yield a cached training set from an `inputs` array and a `label` from 0 to `classes` - 1.

    A random key derived from each row's identifier determines its fold and landmark selection.
    """
    keyed_df = df.select(inputs, label, random_key(identifier, seed))
    with Blocks.of(keyed_df).map(
        lambda x, *rest: (_downcast_integers(x), *rest)
    ).cached() as blocks:
        yield TrainingSet(blocks, classes, stopping)


class TrainingSet:
    """Cached training data shared across fits. See `training_set`."""

    def __init__(self, blocks: Blocks, classes: int, stopping: StoppingCriteria):
        self._blocks = blocks
        self._classes = classes
        self._stopping = stopping

    def landmarks(self, count: int) -> Landmarks:
        """Sample the `count` rows with the smallest random keys."""

        def take_smallest(x: np.ndarray, keys: np.ndarray) -> Arrays:
            indices = keys.argsort()[:count]
            return x[indices], keys[indices]

        sample = self._blocks.reduce(
            lambda x, _, keys: take_smallest(x, keys),
            lambda a, b: take_smallest(*map(np.concatenate, zip(a, b))),
        )
        return Landmarks(*sample or (np.empty((0, 0)), np.empty(0, int)))

    def train_linear(
        self, costs: Sequence[float], unit: float = 1.0, folds: int = 0
    ) -> list[Classifier]:
        """Train one linear classifier per cost. Scaled inputs are recomputed each pass, not cached.

        If `folds` is set, each classifier also reports its mean cross-validation accuracy.
        """
        features = LinearFeatures(unit)
        grid = _Grid(self._classes, tuple(costs), folds)
        return self._train(
            self._encoded(features, folds, np.float32), features, grid, {}
        )

    def train_gaussian(
        self,
        landmarks: Landmarks,
        sigma: float,
        costs: Sequence[float],
        unit: float = 1.0,
        folds: int = 0,
    ) -> list[Classifier]:
        """Train one Gaussian-kernel classifier per cost. Validation excludes held-out landmarks."""
        features = GaussianFeatures.of(landmarks.inputs, sigma, unit)
        spans = {
            fold: features.span(landmarks.lots % folds != fold) for fold in range(folds)
        }
        # Half precision is sufficient for features and halves the data read in each pass.
        with self._encoded(features, folds, np.float16).cached() as blocks:
            return self._train(
                blocks, features, _Grid(self._classes, tuple(costs), folds), spans
            )

    def _encoded(self, features: FeatureMap, folds: int, dtype: type) -> Blocks:
        def encode(x: np.ndarray, labels: np.ndarray, keys: np.ndarray) -> Arrays:
            with_bias = np.hstack([features(x), np.ones((len(x), 1))], dtype=dtype)
            return with_bias, labels, keys % max(folds, 1)

        return self._blocks.map(encode)

    def _train(
        self,
        blocks: Blocks,
        features: FeatureMap,
        grid: "_Grid",
        spans: dict[int, np.ndarray],
    ) -> list[Classifier]:
        sums = blocks.reduce(grid.least_squares_sums)
        if sums is None:
            return [
                Classifier(features, np.empty(0), cost, 0, np.nan, True)
                for cost in grid.costs
            ]
        gram, xty, fold_sizes = sums
        weights, converged = _fit_weights(
            blocks, grid, gram, xty, spans, self._stopping
        )
        if not converged.all():
            steps = self._stopping.max_steps
            warnings.warn(
                f"A classifier is unfinished after {steps} steps", ConvergenceWarning
            )
        accuracies = np.full(len(grid.costs), np.nan)
        if grid.folds:
            (num_correct,) = blocks.reduce(
                lambda *block: grid.held_out_hits(weights, *block)
            )
            accuracies = (
                num_correct[:, fold_sizes > 0] / fold_sizes[fold_sizes > 0]
            ).mean(axis=1)

        final_weights = weights.reshape(-1, *grid.shape)[..., -1]
        num_rows = int(fold_sizes.sum())
        results = zip(
            accuracies.tolist(), converged.reshape(grid.shape[1:]).all(axis=1).tolist()
        )
        return [
            Classifier(features, final_weights[..., i], cost, num_rows, *result)
            for i, (cost, result) in enumerate(zip(grid.costs, results))
        ]


def _downcast_integers(x: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits, e.g. one byte for a greyscale pixel."""
    if x.dtype.kind != "i":
        return x
    return x.astype(
        np.result_type(np.min_scalar_type(x.min()), np.min_scalar_type(x.max()))
    )


@dataclass(frozen=True)
class _Grid:
    """Binary problems indexed by class, cost and held-out fold; the last fold holds out no rows."""

    classes: int
    costs: tuple[float, ...]
    folds: int

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.classes, len(self.costs), self.folds + 1

    def least_squares_sums(
        self, x: np.ndarray, labels: np.ndarray, fold: np.ndarray
    ) -> Arrays:
        """Return the Gram matrix, X^T y for each problem's +1/-1 targets, and the fold sizes."""
        x = x.astype(float)
        signs = np.where(labels[:, None] == np.arange(self.classes), 1.0, -1.0)
        signs = signs[:, :, None, None] * self._trains(fold)[:, None]
        xty = np.tensordot(x, signs, axes=(0, 0)).repeat(len(self.costs), axis=2)
        return (
            x.T @ x,
            xty.reshape(len(xty), -1),
            np.bincount(fold, minlength=self.folds),
        )

    def squared_hinge(
        self, weights: np.ndarray, x: np.ndarray, labels: np.ndarray, fold: np.ndarray
    ) -> Arrays:
        """Compute each problem's loss and descent direction from the rows that violate its margin.

        Sums over rows use double precision so that row order cannot change a prediction.
        """
        scores = self._scores(weights, x)
        losses = []
        directions = []
        for class_idx in range(self.classes):
            signs = np.where(labels == class_idx, 1, -1).astype(np.float32)[
                :, None, None
            ]
            slack = 1 - signs * scores[:, class_idx]
            active = np.flatnonzero(slack.max(axis=(1, 2)) > 0)
            residuals = (
                np.maximum(slack[active], 0)
                * signs[active]
                * self._trains(fold[active])
            )
            residuals = residuals.reshape(len(active), scores[0, 0].size).astype(float)
            losses.append((residuals**2).sum(axis=0))
            directions.append(x[active].astype(float).T @ residuals)
        return np.concatenate(losses), np.hstack(directions)

    def held_out_hits(
        self, weights: np.ndarray, x: np.ndarray, labels: np.ndarray, fold: np.ndarray
    ) -> Arrays:
        """Count correct predictions on held-out rows, per cost and fold."""
        held_out_scores = self._scores(weights, x)[np.arange(len(x)), :, :, fold]
        is_correct = held_out_scores.argmax(axis=1) == labels[:, None]
        return (is_correct.T.astype(int) @ (fold[:, None] == np.arange(self.folds)),)

    def _scores(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.matmul(x, weights, dtype=np.float32).reshape(len(x), *self.shape)

    def _trains(self, fold: np.ndarray) -> np.ndarray:
        held_out_folds = np.array([*range(self.folds), -1])
        return fold[:, None, None] != held_out_folds


def _fit_weights(
    blocks: Blocks,
    grid: _Grid,
    gram: np.ndarray,
    xty: np.ndarray,
    spans: dict[int, np.ndarray],
    stopping: StoppingCriteria,
) -> Arrays:
    """Fit all problems and return their weights and a convergence flag per cost and fold.

    Optimisation starts from the least-squares solution and runs in the Gram matrix's eigenbasis,
    so the number of passes does not depend on feature correlation. A fold with an entry in `spans`
    is restricted to that subspace.
    """
    _, cost_idx, fold_idx = (axis.ravel() for axis in np.indices(grid.shape))
    cost = np.array(grid.costs)[cost_idx]
    classifier_idx = cost_idx * grid.shape[2] + fold_idx
    variances, axes = zip(
        *(
            _subspace_principal_axes(gram, spans.get(fold))
            for fold in range(grid.shape[2])
        )
    )
    curvature = 2 * cost * np.maximum(variances, 0)[fold_idx].T

    def rotate(columns: np.ndarray, inverse: bool = False) -> np.ndarray:
        result = np.empty(columns.shape)
        for fold, basis in enumerate(axes):
            result[:, fold_idx == fold] = (basis if inverse else basis.T) @ columns[
                :, fold_idx == fold
            ]
        return result

    def objective(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = rotate(rotated, inverse=True).astype(np.float32)
        loss, direction = blocks.reduce(
            lambda *block: grid.squared_hinge(weights, *block)
        )
        return (rotated**2).sum(
            axis=0
        ) / 2 + cost * loss, rotated - 2 * cost * rotate(direction)

    initial = 2 * cost * rotate(xty) / (1 + curvature)
    preconditioner = _SUPPORT_FRACTION / (1 + _SUPPORT_FRACTION * curvature)
    solution, converged = minimise_columns(
        objective, initial, preconditioner, classifier_idx, **vars(stopping)
    )
    return rotate(solution, inverse=True), converged


def _subspace_principal_axes(gram: np.ndarray, span: np.ndarray | None) -> Arrays:
    """Return zero-padded eigenvalues and eigenvectors of `gram` within `span` plus the bias."""
    if span is None:
        return np.linalg.eigh(gram)
    basis = np.pad(span, (0, 1))
    basis[-1, -1] = 1
    variances, axes = np.linalg.eigh(basis.T @ gram @ basis)
    padding = 0, len(gram) - len(variances)
    return np.pad(variances, padding), np.pad(basis @ axes, ((0, 0), padding))
