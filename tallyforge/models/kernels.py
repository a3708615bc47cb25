"""Explicit kernel feature maps, which reduce a kernel machine to a linear model.

An exact kernel solver needs all pairs of rows, whereas a feature map has a constant cost per row.
Features should have a magnitude of about 1 or less.
"""

from dataclasses import dataclass

import numpy as np

# Duplicate landmarks add no rank; eigenvalues below this threshold are rounding error.
_MIN_VARIANCE = 1e-8


@dataclass(frozen=True)
class LinearFeatures:
    """Feature map for the linear kernel on inputs divided by `unit`."""

    unit: float = 1.0

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows / np.float32(self.unit)


@dataclass(frozen=True)
class GaussianFeatures:
    """Feature map for the kernel exp(-sigma * squared distance) on inputs divided by `unit`.

    Uses the Nystroem method (Williams and Seeger, 2001): each row is represented by its similarity
    to the landmarks, whitened so that feature dot products approximate the kernel. The landmarks
    only define the basis; the classifier is trained on all rows.
    """

    unit: float
    sigma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(
        cls, landmarks: np.ndarray, sigma: float, unit: float = 1.0
    ) -> "GaussianFeatures":
        """Build the feature map from the given landmark rows."""
        eigvals, eigvecs = _principal_axes(
            _gaussian_kernel(landmarks, landmarks, sigma, unit)
        )
        return cls(unit, sigma, landmarks, eigvecs / np.sqrt(eigvals))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (
            _gaussian_kernel(rows, self.landmarks, self.sigma, self.unit)
            @ self.whitening
        )

    def span(self, subset: np.ndarray) -> np.ndarray:
        """Return an orthonormal basis, as columns, for the span of a subset of the landmarks.

        Weights restricted to this subspace behave as if only those landmarks existed.
        """
        features = self(self.landmarks[subset])
        eigvals, eigvecs = _principal_axes(features @ features.T)
        return features.T @ (eigvecs / np.sqrt(eigvals))


FeatureMap = LinearFeatures | GaussianFeatures


def _gaussian_kernel(
    rows: np.ndarray, landmarks: np.ndarray, sigma: float, unit: float
) -> np.ndarray:
    a, b = rows / unit, landmarks / unit
    return np.exp(-sigma * (np.vecdot(a, a)[:, None] + np.vecdot(b, b) - 2 * (a @ b.T)))


def _principal_axes(gram_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigvals, eigvecs = np.linalg.eigh(gram_matrix)
    is_nonzero = eigvals > _MIN_VARIANCE
    return eigvals[is_nonzero], eigvecs[:, is_nonzero]
