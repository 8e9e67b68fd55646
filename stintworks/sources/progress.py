"""Track the completed steps of a job so that a rerun can resume."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from stintworks.sources.files import HadoopFiles


class ProgressTracker:
    """Stores one JSON completion marker per step, alongside the output data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFiles(spark)
        self._folder = folder

    def outcome(self, step: str) -> Any:
        """Return the step's recorded outcome, or None if it has not completed."""
        return self._files.read_record(f"{self._folder}/{step}.json")

    def reopen(self, step: str) -> None:
        """Mark a step as incomplete before its output is overwritten."""
        if self.outcome(step) is not None:
            self._files.write_record(f"{self._folder}/{step}.json", None)

    def finish(self, step: str, outcome: Any = True) -> None:
        self._files.write_record(f"{self._folder}/{step}.json", outcome)

    def run_once(
        self, step: str, action: Callable[[], Any], version: Any = True
    ) -> None:
        """Run `action` unless the step has already completed for this `version` of its input."""
        if self.outcome(step) != version:
            self.reopen(step)
            action()
            self.finish(step, version)
