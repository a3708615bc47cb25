import math

import numpy as np
import pytest

from tallyforge.plans.digits import classifiers, images, plain_sql
from tallyforge.plans.digits.job import digit_recognition
from tallyforge.sources.reports import get_report_folder
from tallyforge.sources.tables import read_table
from tests.support import assert_same_rows, read_report_tables

VALID_IMAGES_SQL = """
FROM digit_images WHERE label BETWEEN 0 AND 9 AND len(pixels) = 784 AND list_count(pixels) = 784
AND list_min(pixels) >= 0 AND list_max(pixels) <= 255"""


def get_test_label_counts(dataset) -> dict[int, int]:
    return dict(
        dataset.rows(
            f"SELECT label, count(*) {VALID_IMAGES_SQL} AND source_file = 'test' GROUP BY 1"
        )
    )


def test_pixel_summary_matches_plain_sql(spark, rough):
    summary = images.digit_pixel_summary(spark, rough.dir)
    assert rough.check(summary, plain_sql.DIGIT_PIXEL_SUMMARY) == 2 * 784


def test_file_overview_matches_plain_sql(spark, rough):
    overview = images.digit_file_overview(spark, rough.dir)
    assert rough.check(overview, plain_sql.DIGIT_FILE_OVERVIEW) == 2


def test_load_images_rejects_malformed_lines(spark, tmp_path):
    # One valid line, then: too short, too long, missing values, out of range, bad label, non-numeric, blank.
    valid_line = "7," + ",".join(["0", "51", "255", "102"] * 196)
    malformed_lines = [
        valid_line[:-4],
        valid_line + ",0",
        valid_line + ",",
        valid_line.replace(",51,", ",,", 1),
        valid_line.replace("255", "256", 1),
        "1" + valid_line,
        valid_line.replace("51", "x", 1),
        "",
    ]
    (tmp_path / "train.csv").write_text(
        "\n".join([valid_line, *malformed_lines]) + "\n"
    )
    loaded = images.load_images(
        spark, {"train": str(tmp_path / "train.csv")}, str(tmp_path)
    )

    assert_same_rows(loaded, [("train", 7, 0, 255, [0.0, 0.2, 1.0, 0.4] * 196)])
    summary = read_report_tables(spark, images.load_images, tmp_path)["files"]
    assert_same_rows(summary.values, [("train", 1, len(malformed_lines), 0, 255)])


def test_sample_is_uniform_and_exactly_ten_percent_per_file(spark, tables):
    sample = images.digits_sample(spark, tables.dir).toPandas()
    all_images = tables.frame("SELECT image_id, source_file, label FROM digit_images")
    all_images["drawn"] = all_images.image_id.isin(sample.image_id)
    assert sample.image_id.is_unique
    for _, file_images in all_images.groupby("source_file"):
        assert file_images.drawn.sum() == len(file_images) // 10
        lower_half = file_images[file_images.image_id <= file_images.image_id.median()]
        for subgroup in (
            lower_half,
            *(group for _, group in file_images.groupby("label")),
        ):
            assert (
                abs(subgroup.drawn.sum() - len(subgroup) / 10)
                <= 1.5 * math.sqrt(len(subgroup)) + 1
            )


def test_linear_svm_meets_test_accuracy_threshold(spark, large):
    matrix = classifiers.digits_linear_svm(spark, large.dir).toPandas()
    assert len(matrix) == 100
    assert matrix.groupby("label").images.sum().to_dict() == get_test_label_counts(
        large
    )
    assert dict(zip(matrix.label, matrix.label_images)) == get_test_label_counts(large)
    assert (
        matrix.query("label == predicted_digit").images.sum()
        >= 0.92 * matrix.images.sum()
    )


def test_rbf_svm_meets_test_accuracy_threshold(spark, large):
    metrics = classifiers.digits_rbf_svm(spark, large.dir).toPandas()
    assert dict(zip(metrics.label, metrics.label_images)) == get_test_label_counts(
        large
    )
    assert metrics.predicted_images.sum() == metrics.label_images.sum()
    accuracy = metrics.correct_images.sum() / metrics.label_images.sum()
    assert metrics.accuracy.unique() == pytest.approx([accuracy]) and accuracy >= 0.95


def test_job_uses_best_params_from_deterministic_grid_search(spark, rough, tmp_path):
    predictions = digit_recognition(spark, rough.dir, str(tmp_path)).toPandas()
    assert predictions.label.value_counts().to_dict() == get_test_label_counts(rough)
    assert (predictions.linear_digit == predictions.label).mean() >= 0.85
    assert (predictions.rbf_digit == predictions.label).mean() >= 0.85

    tables = read_report_tables(spark, digit_recognition, tmp_path)
    grid = tables["grid_search"].sort_values("setting_no")
    assert grid.pop("converged").all()
    assert_same_rows(classifiers.digits_grid_search(spark, rough.dir), grid.values)
    best = grid.loc[grid.accuracy.idxmax()]
    assert best.is_best and grid.is_best.sum() == 1 and best.accuracy >= 0.8
    assert set(zip(predictions.sigma, predictions.cost)) == {(best.sigma, best.cost)}
    assert [(best.images,)] == rough.rows(
        f"SELECT count(*) {VALID_IMAGES_SQL} AND source_file = 'train'"
    )

    assert len(tables["invalid_images"]) == tables["files"].invalid_images.sum()
    for name in ("linear_confusion", "rbf_confusion"):
        assert tables[name]["count"].sum() == len(predictions)


def test_job_and_grid_search_meet_accuracy_thresholds_on_large_dataset(
    spark, large, tmp_path
):
    predictions = digit_recognition(spark, large.dir, str(tmp_path))
    predictions_pdf = predictions.toPandas()
    assert (predictions_pdf.linear_digit == predictions_pdf.label).mean() >= 0.92
    assert (predictions_pdf.rbf_digit == predictions_pdf.label).mean() >= 0.95
    grid = read_report_tables(spark, digit_recognition, tmp_path)["grid_search"]
    assert grid.accuracy.max() >= 0.94 and grid.converged.all()

    path = get_report_folder(spark, "digit_recognition", str(tmp_path)).current_path()
    prediction_cols = classifiers.prediction_columns(
        classifiers.load_classifiers(spark, path)
    )
    test_images = classifiers.filter_valid_images(
        read_table(spark, large.dir, "digit_images"), "test"
    )
    assert_same_rows(
        test_images.select("image_id", "label", *prediction_cols),
        predictions_pdf.iloc[:, :4].values,
    )


def test_class_report_is_consistent_with_its_confusion_matrices(spark, rough):
    report = (
        classifiers.digits_class_report(spark, rough.dir)
        .toPandas()
        .sort_values("label")
    )
    assert sorted(report.model_name) == ["linear"] * 10 + ["rbf"] * 10
    for _, rows in report.groupby("model_name"):
        assert dict(
            zip(rows.label, rows.predicted_as.map(sum))
        ) == get_test_label_counts(rough)
        proportions = np.stack(rows.predicted_as) / rows.label_images.sum()
        chance_agreement = proportions.sum(axis=0) @ proportions.sum(axis=1)
        kappa = (proportions.trace() - chance_agreement) / (1 - chance_agreement)
        assert rows.kappa.unique() == pytest.approx([kappa])
        assert (
            rows.accuracy.unique() == pytest.approx([proportions.trace()])
            and proportions.trace() >= 0.85
        )
