"""The common result type for jobs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

_LOG = logging.getLogger("tillroll")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``rows`` and its metrics ``report``."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it together with the rows."""
    _LOG.info("%s: %s", job_name, report)
    return JobResult(rows, report)
