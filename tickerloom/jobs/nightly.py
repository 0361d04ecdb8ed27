"""Nightly pipeline: load the feeds, build the models and run data quality checks."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.build import build_models
from tickerloom.jobs.filings import load_filings
from tickerloom.jobs.intake import RejectedInput
from tickerloom.jobs.macro import load_macros
from tickerloom.jobs.prices import load_daily_prices
from tickerloom.quality.suite import run_checks, summarise_by_model
from tickerloom.session import run_concurrently
from tickerloom.warehouse.schema import HISTORY_TABLES
from tickerloom.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


class StageFailed(RuntimeError):
    """Raised when a stage fails and will not be retried. Downstream stages do not run."""


@dataclass(frozen=True)
class StagePolicy:
    """Retry and SLA settings for a stage, with an alert callback for failures and SLA misses."""

    retries: int = 3
    retry_seconds: float = 5
    deadline_seconds: float = 2 * 60 * 60
    alert: Callable[[str], None] = logger.error

    def run(self, stage: str, action: Callable[[], Result]) -> Result:
        """Run a stage with retries. `action` must be idempotent. `RejectedInput` is not retried, as it would recur."""
        start_time = time.monotonic()
        for attempt in count(1):
            try:
                result = action()
                break
            except Exception as error:
                if attempt > self.retries or isinstance(error, RejectedInput):
                    self.alert(f"Stage '{stage}' failed on attempt {attempt}: {error}")
                    raise StageFailed(stage) from error
                logger.warning(
                    "Stage '%s' failed on attempt %d and will be retried: %s",
                    stage,
                    attempt,
                    error,
                )
                time.sleep(self.retry_seconds)
        elapsed = time.monotonic() - start_time
        logger.info("Stage '%s' took %.1f seconds", stage, elapsed)
        if elapsed > self.deadline_seconds:
            self.alert(
                f"Stage '{stage}' took {elapsed:.0f} seconds, over its deadline of {self.deadline_seconds:.0f}"
            )
        return result


def run_nightly(
    warehouse: Warehouse,
    landing: str,
    symbols: Collection[str] | None = None,
    series: Collection[str] | None = None,
    strict: bool = False,
    policy: StagePolicy | None = None,
) -> DataFrame:
    """Load prices, filings and macro series concurrently; once all three succeed, build and validate the models.

    Returns the saved data quality report. Failed checks are reported but do not fail the run.
    """
    run_stage = (policy or StagePolicy()).run
    run_concurrently(
        warehouse.spark,
        lambda: run_stage(
            "prices",
            lambda: load_daily_prices(warehouse, landing, symbols, strict=strict),
        ),
        lambda: run_stage(
            "filings", lambda: load_filings(warehouse, landing, symbols, strict=strict)
        ),
        lambda: run_stage(
            "macro", lambda: load_macros(warehouse, landing, series, strict=strict)
        ),
    )
    model_dfs = run_stage("build", lambda: build_models(warehouse))
    return run_stage("checks", lambda: run_checks(warehouse, model_dfs.get))


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline and return per-model counts of rows, checks, failed checks and violations."""
    return summarise_by_model(
        run_nightly(Warehouse.scratch(spark, data_dir, *HISTORY_TABLES), data_dir)
    )
