"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

import pytest

from rowgate.__main__ import find_job, main


def test_runs_a_job_and_writes_parquet(spark, sf0001, workdir):
    out = os.path.join(workdir, "out")
    assert main(["check_suite_report", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
