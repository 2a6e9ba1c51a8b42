"""What a job reports about its run."""

from __future__ import annotations

import functools
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

logger = logging.getLogger(__name__)

Arguments = ParamSpec("Arguments")


@dataclass(frozen=True)
class Report:
    job: str
    counts: dict[str, int]
    seconds: float


def job(run: Callable[Arguments, dict[str, int]]) -> Callable[Arguments, Report]:
    """Time a function that returns row counts, log both and return them as a ``Report``."""

    @functools.wraps(run)
    def timed(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Report:
        started = time.monotonic()
        counts = run(*args, **kwargs)
        report = Report(run.__name__, counts, time.monotonic() - started)
        logger.info("%s took %.1f s: %s", report.job, report.seconds, report.counts)
        return report

    return timed


def observe_counts(rows: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Count the rows that meet each SQL condition while they are written, instead of in a second pass."""
    observation = Observation()
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return rows.observe(observation, *counts), observation
