"""Job outputs that are replaced atomically on each run.

Every run writes to its own numbered folder, e.g. ``<output>/run-000001``, and commits by writing
``report.json`` there last. A job's current output is its latest run with a report, so readers never
see a mix of two runs, and an interrupted run leaves the previous output current.
"""

import json
import logging
import re
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from refillbook.sources import files
from refillbook.sources.tables import WriteResult, write_table

REPORT_FILE = "report.json"

logger = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's main DataFrame, its reported metrics, and its output folder, if any."""

    rows: DataFrame
    report: dict[str, Any]
    folder: str | None = None


def _list_run_numbers(spark: SparkSession, output: str) -> list[int]:
    matches = [
        re.fullmatch(r"run-(\d+)", name) for name in files.list_names(spark, output)
    ]
    return sorted(int(match[1]) for match in matches if match)


def _run_folder(output: str, run_number: int) -> str:
    return files.join_path(output, f"run-{run_number:06d}")


def get_latest_run_folder(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest completed run."""
    for run_number in reversed(_list_run_numbers(spark, output)):
        if files.exists(
            spark, files.join_path(_run_folder(output, run_number), REPORT_FILE)
        ):
            return _run_folder(output, run_number)
    raise FileNotFoundError(f"no finished run in {output}")


def format_report(report: dict[str, Any]) -> str:
    """Serialize a report as pretty-printed JSON."""
    return json.dumps(report, indent=2, ensure_ascii=False, default=str)


class Run:
    """The outputs and metrics of a single job run."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = _run_folder(
            output, max(_list_run_numbers(spark, output), default=0) + 1
        )
        self.report: dict[str, Any] = {}

    def location(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return files.join_path(self.folder, name)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Write a Parquet output and report its row count under its name."""
        result = write_table(df, self.location(name), partition_by, **metrics)
        self.note(**{name: result.row_count}, **result.metrics)
        return result

    def note(self, **metrics: Any) -> None:
        """Log metrics and add them to the report."""
        logger.info("%s: %s", self.folder, metrics)
        self.report.update(metrics)

    def log_stage(self, name: str) -> None:
        """Save the current metrics under ``log/`` to record progress in case the run fails."""
        location = files.join_path(self.folder, "log", f"{name}.json")
        files.publish_text(self.spark, location, format_report(self.report))

    def finish(self, df: DataFrame) -> JobResult:
        """Commit the run by publishing its report, making it the job's current output."""
        files.publish_text(
            self.spark, self.location(REPORT_FILE), format_report(self.report)
        )
        return JobResult(df, self.report, self.folder)
