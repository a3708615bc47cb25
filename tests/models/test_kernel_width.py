import numpy as np
import pytest

from tallyforge.models.kernel_width import (
    PAIRS_PER_ROW,
    estimate_width,
    sample_pairwise_distances,
)
from tallyforge.plans.digits.width import digits_kernel_width
from tallyforge.sources.tables import small_table
from tests.support import read_report_tables


def as_table(spark, points: np.ndarray):
    return small_table(
        spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )


@pytest.mark.parametrize(
    "different, copies", [(50, 0), (50, 2500), (3000, 0), (2000, 1000)]
)
def test_estimates_approximate_quantiles_of_nonzero_pairwise_distances(
    spark, different, copies
):
    rng = np.random.default_rng(different)
    points = rng.integers(100, size=(different, 4)) * rng.integers(
        1, 9, size=(different, 1)
    )
    points = np.vstack([points, points[[0] * copies]]).astype(float)
    squared_norms = np.vecdot(points, points)
    distances = (squared_norms[:, None] + squared_norms - 2 * points @ points.T).ravel()

    df = as_table(spark, points)
    width = estimate_width(df, "point", "id")
    ranks = [(distances[distances > 0] <= estimate).mean() for estimate in width]
    assert ranks == pytest.approx([0.1, 0.9], abs=0.025)
    assert estimate_width(df.repartition(5), "point", "id") == width
    assert sample_pairwise_distances(
        df, "point", "id", seed=1
    ).count() <= PAIRS_PER_ROW * len(points)


@pytest.mark.parametrize("rows", [0, 1, 5])
def test_width_is_none_with_fewer_than_two_distinct_points(spark, rows):
    assert estimate_width(as_table(spark, np.ones((rows, 3))), "point", "id") is None


def test_estimated_width_gives_high_test_accuracy(spark, large, tmp_path):
    result = digits_kernel_width(spark, large.dir, str(tmp_path)).toPandas()
    assert (result.label == result.predicted_digit).mean() >= 0.95
    assert np.allclose(
        result.sigma, (1 / result.low_distance + 1 / result.high_distance) / 2
    )
    assert read_report_tables(spark, digits_kernel_width, tmp_path)["confusion"][
        "count"
    ].sum() == len(result)


def test_rescaling_pixels_changes_width_but_not_predictions(spark, rough):
    scaled, raw = (
        digits_kernel_width(spark, rough.dir, unit=unit).orderBy("image_id").toPandas()
        for unit in (255, 1)
    )
    assert scaled.predicted_digit.equals(raw.predicted_digit)
    assert scaled.sigma[0] == pytest.approx(255**2 * raw.sigma[0])
    assert (scaled.label == scaled.predicted_digit).mean() >= 0.85
