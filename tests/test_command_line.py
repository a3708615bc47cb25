import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from tallyforge.__main__ import JOBS, main


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in JOBS)


def test_job_runs_in_subprocess_and_scans_input_at_most_three_times(
    data_root, tmp_path
):
    command = [
        "-m",
        "tallyforge",
        "loans",
        data_root / "sf0.001",
        tmp_path,
        "--master",
        "local[*]",
    ]
    event_log_conf = {
        "enabled": "true",
        "dir": tmp_path,
        "compress": "false",
        "rolling.enabled": "false",
    }
    options = [
        f"--conf spark.eventLog.{name}={value}"
        for name, value in event_log_conf.items()
    ]
    options.append("--conf spark.sql.shuffle.partitions=4")
    options.append("--conf spark.sql.maxMetadataStringLength=999")
    result = subprocess.run(
        [sys.executable, *command],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": " ".join([*options, "pyspark-shell"])},
        capture_output=True,
        text=True,
        timeout=600,
        check=True,
    )
    assert "status_share" in result.stdout
    assert list(tmp_path.glob("loan_default_drivers/v000001-*/_COMPLETE"))

    def count_scans(node: dict) -> int:
        is_loans_scan = "loans.parquet" in node["metadata"].get("Location", "")
        return is_loans_scan + sum(map(count_scans, node["children"]))

    [event_log] = tmp_path.glob("local-*")
    sql_events = (
        json.loads(line) for line in event_log.open() if "SQLExecutionStart" in line
    )
    assert 0 < sum(count_scans(event["sparkPlanInfo"]) for event in sql_events) <= 3
