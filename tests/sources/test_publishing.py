from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyforge.sources.partitions import add_partition, get_latest_partition
from tallyforge.sources.reports import publish_report, get_report_folder
from tallyforge.sources.versions import VersionedFolder
from tallyforge.sources.workspace import (
    materialize,
    materialize_step,
    release,
    get_shared_folder,
)
from tests.support import assert_same_rows


def test_only_complete_versions_become_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        folder.read("rows")

    for count in (1, 2):
        with folder.publish() as path:
            spark.range(count).write.parquet(f"{path}/rows")
    with pytest.raises(InterruptedError), folder.publish() as path:
        spark.range(3).write.parquet(f"{path}/rows")
        raise InterruptedError

    assert folder.current().number == 2 and folder.read("rows").count() == 2
    assert len(list(Path(folder.path).glob("v*"))) == 3


def test_prunes_only_current_run_versions_and_tolerates_truncated_pointer(
    spark, tmp_path
):
    previous_run_version = tmp_path / "v000007-0123456789ab"
    previous_run_version.mkdir()
    (previous_run_version / "_COMPLETE").touch()
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(4):
        with folder.publish() as path:
            pass
    assert sorted(version.name[:7] for version in tmp_path.glob("v*")) == [
        "v000007",
        "v000010",
        "v000011",
    ]
    assert tmp_path / (tmp_path / "CURRENT").read_text() == Path(path)

    (tmp_path / "CURRENT").write_text("v0000")
    assert folder.current() == (11, path)


def test_add_partition_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "table")
    assert get_latest_partition(spark, path, "day") == -1
    add_partition(spark.range(2), path, "day", 9)
    add_partition(spark.range(0), path, "day", 10)
    with pytest.raises(FileExistsError):
        add_partition(spark.range(5), path, "day", 9)
    failing_df = spark.range(80).selectExpr(
        "if(id < 79, id, raise_error('a made-up stop')) AS id"
    )
    with pytest.raises(Exception, match="made-up"):
        add_partition(failing_df, path, "day", 11)
    assert get_latest_partition(spark, path, "day") == 10
    assert_same_rows(spark.read.parquet(path), [(0, 9), (1, 9)])


def test_only_materialized_tables_can_be_released(spark, rough):
    df = materialize(spark.range(3))
    data_file = Path(df.inputFiles()[0].removeprefix("file:"))
    release(df)
    assert not data_file.exists()
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{rough.dir}/films.parquet"))


def test_materialize_step_deletes_intermediate_files(spark):
    intermediate_files = []

    def double_ids(df, times):
        input_df = (
            materialize_step(double_ids, df, times - 1)
            if times > 1
            else materialize(df)
        )
        intermediate_files.extend(
            Path(file.removeprefix("file:")) for file in input_df.inputFiles()
        )
        return input_df.selectExpr("2 * id AS id")

    assert_same_rows(materialize_step(double_ids, spark.range(2), 2), [(0,), (4,)])
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_failed_background_step_keeps_previous_report(spark, tmp_path):
    with publish_report(spark, "job", str(tmp_path)) as report:
        report.add("rows", spark.range, 1)
    with pytest.raises(ZeroDivisionError), publish_report(
        spark, "job", str(tmp_path)
    ) as report:
        report.write("rows", spark.range(2))
        report.start(lambda: 1 / 0)
    assert get_report_folder(spark, "job", str(tmp_path)).read("rows").count() == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(conf={})
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)

    cluster_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_shared_folder(cluster_spark) == "hdfs:///shared"
