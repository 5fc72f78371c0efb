"""The command-line entry point runs a job by name and writes its result."""

from __future__ import annotations

import pytest
from support import data_dir

from shopsnap.__main__ import _job_names, _parse_params, main


def test_every_job_is_offered():
    names = _job_names()
    assert "feature_snapshot" in names and "publish_snapshot_csv" in names and "sources" not in names


def test_params_are_typed():
    assert _parse_params(["n=3", "windows=1,7,30", "fmt=csv"]) == {"n": 3, "windows": (1, 7, 30), "fmt": "csv"}
    with pytest.raises(SystemExit):
        _parse_params(["oops"])


def test_writes_the_result(spark, scratch):
    out = f"{scratch}/snapshot"
    assert main(["sample_rows", "--source", data_dir("sf0.001"), "--run-date", "2025-09-01",
                 "--param", "n=3", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and {r["run_date"] for r in rows} == {"2025-09-01"}


def test_unknown_parameters_are_refused():
    with pytest.raises(SystemExit):
        main(["funnel_report", "--source", data_dir("sf0.001"), "--param", "run_date_typo=2025-01-01"])
