"""Orchestrate the seven morning exports, tracking completed steps in a persistent run log.

A step is logged only after its files are fully written. A retry skips logged steps and reruns the rest, overwriting
any partial output. No step reads another's output, so they run concurrently and a failed step does not block the
others.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dunlake.operators.actions import run_concurrently
from dunlake.plans.archive.earlier_exports import EXPORTS_FOLDER, export_new_rows
from dunlake.plans.assignment.base import export_base
from dunlake.plans.assignment.lines import (
    export_repaired_landlines,
    export_valid_phones,
)
from dunlake.plans.campaigns.channels import DEFAULT_MESSAGE_OPTIONS, MessageOptions
from dunlake.plans.campaigns.eligibility import DEFAULT_CAMPAIGN_SPEC, CampaignSpec
from dunlake.plans.campaigns.forms import export_channel
from dunlake.plans.campaigns.wordings import load_templates
from dunlake.rules import Channel
from dunlake.sources.exports import Destination, ExportResult
from dunlake.sources.files import Folder
from dunlake.sources.tables import read_archive_folder, read_table

_RUN_LOG_PREFIX = "MORNING_RUN_"
_RUN_LOG_SCHEMA = (
    "step_no int, job string, attempt int, n_rows bigint, paths array<string>"
)


@dataclass(frozen=True)
class MorningInputs:
    """Inputs to the morning run. ``history`` holds the lines of previous portfolio exports."""

    raw: DataFrame
    portfolio: DataFrame
    history: DataFrame
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "MorningInputs":
        """Load the inputs from the tables in ``data_dir``."""
        return cls(
            raw=read_table(spark, data_dir, "raw_assignment"),
            portfolio=read_table(spark, data_dir, "portfolio"),
            history=read_archive_folder(spark, data_dir, EXPORTS_FOLDER),
            options=MessageOptions(
                load_templates(read_table(spark, data_dir, "sms_templates"))
            ),
        )

    def export_campaign(
        self, channel: Channel, destination: Destination
    ) -> list[ExportResult]:
        """Export one channel's contact list for the configured audience."""
        return export_channel(
            self.portfolio, channel, destination, self.spec, self.options
        )


STEPS: dict[str, Callable[[MorningInputs, Destination], list[ExportResult]]] = {
    "assignment_base": lambda inputs, dest: export_base(inputs.raw, dest),
    "valid_lines": lambda inputs, dest: [export_valid_phones(inputs.raw, dest)],
    "repaired_lines": lambda inputs, dest: [
        export_repaired_landlines(inputs.raw, dest)
    ],
    "new_accounts": lambda inputs, dest: [
        export_new_rows(inputs.portfolio, inputs.history, dest)
    ],
    "sms_campaign": lambda inputs, dest: inputs.export_campaign(Channel.SMS, dest),
    "email_campaign": lambda inputs, dest: inputs.export_campaign(Channel.EMAIL, dest),
    "ivr_campaign": lambda inputs, dest: inputs.export_campaign(Channel.IVR, dest),
}


def run_morning(
    inputs: MorningInputs, destination: Destination, stop_after: str | None = None
) -> None:
    """Start or resume the run for the destination's run time, optionally stopping after step ``stop_after``."""
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"No such step: {stop_after}")
    spark, jobs = inputs.raw.sparkSession, list(STEPS)
    run_log = Folder(spark, destination.folder(_RUN_LOG_PREFIX))
    attempt = run_log.count("attempt-*.json") + 1
    run_log.publish_json(f"attempt-{attempt}.json", {"attempt": attempt})

    def run_step(step_no: int) -> None:
        job = jobs[step_no - 1]
        marker_file = f"step-{step_no}.json"
        if not run_log.holds(marker_file):
            paths, counts = zip(*STEPS[job](inputs, destination))
            log_entry = {
                "step_no": step_no,
                "job": job,
                "attempt": attempt,
                "n_rows": sum(counts),
                "paths": paths,
            }
            run_log.publish_json(marker_file, log_entry)

    last_step = len(jobs) if stop_after is None else jobs.index(stop_after) + 1
    run_concurrently(spark, run_step, range(1, last_step + 1))


def read_completed_steps(spark: SparkSession, destination: Destination) -> DataFrame:
    """Read the run log: one row per completed step with its attempt number, row count and output paths."""
    return spark.read.json(
        destination.folder(_RUN_LOG_PREFIX),
        _RUN_LOG_SCHEMA,
        pathGlobFilter="step-*.json",
    )
