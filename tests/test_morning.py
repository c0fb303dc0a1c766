"""Tests for resuming an interrupted morning run."""

from pathlib import Path
from unittest.mock import patch

import pytest

from dunlake.plans.morning import run
from dunlake.plans.morning.sql import MORNING_RUN_RESTART
from dunlake.sources.exports import Destination
from tests.support import (
    RUN_TIME,
    list_export_files,
    read_export,
    run_sql,
    collect_sorted_tuples,
    values,
)


def test_restart_reruns_only_the_failed_step(spark, sample_dir, tmp_path):
    inputs = run.MorningInputs.from_tables(spark, sample_dir)
    destination = Destination(str(tmp_path), RUN_TIME, 2)
    partial_file = Path(destination.folder("IVR_"), "part-torn.csv")

    def fail_mid_write(*_):
        partial_file.parent.mkdir()
        partial_file.write_text("header\nhalf a rec")
        raise InterruptedError

    with patch.dict(run.STEPS, ivr_campaign=fail_mid_write), pytest.raises(
        InterruptedError
    ):
        run.run_morning(inputs, destination)
    assert values(run.read_completed_steps(spark, destination), "step_no") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    completed_files = set(list_export_files(tmp_path)) - {partial_file}

    run.run_morning(inputs, destination)
    completed_steps_df = run.read_completed_steps(spark, destination)
    assert (
        completed_files < set(list_export_files(tmp_path)) and not partial_file.exists()
    )
    assert values(completed_steps_df.filter("attempt = 2"), "job") == ["ivr_campaign"]
    assert collect_sorted_tuples(
        completed_steps_df, "job", "n_rows"
    ) == collect_sorted_tuples(
        run_sql(sample_dir, MORNING_RUN_RESTART), "job", "n_rows"
    )
    for job, n_rows, paths in collect_sorted_tuples(
        completed_steps_df, "job", "n_rows", "paths"
    ):
        assert (
            sum(
                len(read_export(path, ";" if job == "assignment_base" else ","))
                for path in paths
            )
            == n_rows
        )
