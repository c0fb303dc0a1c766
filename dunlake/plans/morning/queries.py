"""Query entry point for the morning run, reading from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.morning.run import MorningInputs, read_completed_steps, run_morning
from dunlake.sources.exports import Destination
from dunlake.sources.scratch import create_scratch_folder


def morning_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily exports, stopping after the assignment steps and then resuming, and return the run log."""
    inputs = MorningInputs.from_tables(spark, data_dir)
    destination = Destination(
        out_dir or create_scratch_folder(spark, "morning"), run_time
    )
    run_morning(inputs, destination, stop_after="repaired_lines")
    run_morning(inputs, destination)
    return read_completed_steps(spark, destination).drop("paths")
