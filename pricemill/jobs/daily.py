"""Run the daily refresh as six tasks, with retries and support for resuming an interrupted run.

A scheduler can call ``DailyRun.run`` to run all tasks or ``DailyRun.run_task`` to run a single one.
A run covers only its own date. Every refresh reloads the full history, so missed days are not backfilled.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pricemill.conventions import FAILED, SUCCESS
from pricemill.jobs.backup import back_up_snapshots, require_success
from pricemill.jobs.extract import load_snapshots, snapshot_categories, snapshot_panel
from pricemill.jobs.layers import sync_states
from pricemill.jobs.refresh import Refresh
from pricemill.jobs.transform import build_marts, build_staging
from pricemill.session import create_local_df
from pricemill.sources.files import Location
from pricemill.tables import STAGED_PANEL, STATE_MART

logger = logging.getLogger(__name__)

STARTED = "STARTED"

_EVENT_SCHEMA = "task string, attempt int, status string, logged_at timestamp, row_count bigint, error string"


class UpstreamError(RuntimeError):
    """Raised when a task is started before its upstream tasks have succeeded."""


@dataclass(frozen=True)
class Task:
    """An idempotent task: ``work`` overwrites its entire output, so a retry recovers from a partial write."""

    work: Callable[[Refresh], int]
    after: tuple[str, ...] = ()


def _extract_panel(refresh: Refresh) -> int:
    return snapshot_panel(refresh.source, refresh.warehouse)


def _extract_categories(refresh: Refresh) -> int:
    return snapshot_categories(refresh.source, refresh.warehouse)


def _load(refresh: Refresh) -> int:
    return sum(load_snapshots(refresh.warehouse).values())


def _stage(refresh: Refresh) -> int:
    sync_states(refresh.warehouse, refresh.source)
    return build_staging(refresh.warehouse, refresh.strict)[STAGED_PANEL]


def _build_marts(refresh: Refresh) -> int:
    return build_marts(refresh.warehouse, strict=refresh.strict)[STATE_MART]


def _back_up(refresh: Refresh) -> int:
    uploads = require_success(
        back_up_snapshots(refresh.warehouse, refresh.backups, refresh.day)
    )
    return sum(upload.row_count or 0 for upload in uploads)


TASKS = {
    "extract_cpi_data": Task(_extract_panel),
    "extract_categories": Task(_extract_categories),
    "load_to_database": Task(_load, after=("extract_cpi_data", "extract_categories")),
    "transform_staging": Task(_stage, after=("load_to_database",)),
    "transform_mart": Task(_build_marts, after=("transform_staging",)),
    "upload_backup": Task(_back_up, after=("transform_mart",)),
}


@dataclass(frozen=True)
class DailyRun:
    """A single daily run. Its only persisted state is the attempt log in ``<warehouse>/task_log/<day>``."""

    refresh: Refresh
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)
    tasks: Mapping[str, Task] = field(default_factory=TASKS.copy)

    def run(self) -> DataFrame:
        """Run, in order, every task that has not yet succeeded for the run date, and return ``outcomes``."""
        previous_outcomes = self._known_outcomes()
        for name in self.tasks:
            self._complete(name, previous_outcomes.get(name))
        return self.outcomes()

    def run_task(self, name: str) -> DataFrame:
        """Run one task unless it has already succeeded for the run date, and return ``outcomes``."""
        previous_outcomes = self._known_outcomes()
        succeeded_tasks = {
            task
            for task, outcome in previous_outcomes.items()
            if outcome.status == SUCCESS
        }
        if pending_upstream := [
            task for task in self.tasks[name].after if task not in succeeded_tasks
        ]:
            raise UpstreamError(f"{name} has to wait for {', '.join(pending_upstream)}")
        self._complete(name, previous_outcomes.get(name))
        return self.outcomes()

    def events(self) -> DataFrame:
        """Return the start and end events of every attempt, each with its ``logged_at`` timestamp."""
        spark = self.refresh.warehouse.spark
        log_dir = self._log_folder()
        if not log_dir.exists():
            return create_local_df(spark, [], _EVENT_SCHEMA)
        # An entry truncated by an interrupted run is malformed JSON and is treated as never written.
        return spark.read.json(log_dir.uri, _EVENT_SCHEMA, mode="DROPMALFORMED")

    def outcomes(self) -> DataFrame:
        """Return each started task's attempt count and latest status, which remains ``STARTED`` if interrupted."""
        latest_event = F.max(
            struct("attempt", col("status") != STARTED, "status", "row_count")
        )
        columns = {"attempts": "attempt", "status": "status", "row_count": "row_count"}
        return (
            self.events()
            .groupBy("task")
            .agg(
                *(
                    latest_event[field_name].alias(name)
                    for name, field_name in columns.items()
                )
            )
        )

    def _known_outcomes(self) -> dict[str, Row]:
        return {outcome.task: outcome for outcome in self.outcomes().collect()}

    def _complete(self, name: str, outcome: Row | None) -> None:
        if outcome and outcome.status == SUCCESS:
            logger.info("Task %s has already succeeded", name)
            return
        first_attempt = outcome.attempts + 1 if outcome else 1
        for attempt in range(first_attempt, first_attempt + self.retries):
            try:
                return self._attempt(name, attempt)
            except Exception as error:
                logger.warning(
                    "Task %s failed and is retried in %s: %s",
                    name,
                    self.retry_delay,
                    error,
                )
                sleep(self.retry_delay.total_seconds())
        self._attempt(name, first_attempt + self.retries)

    def _attempt(self, name: str, attempt: int) -> None:
        self._log(name, attempt, STARTED)
        try:
            row_count = self.tasks[name].work(self.refresh)
        except Exception as error:
            self._log(name, attempt, FAILED, error=str(error))
            raise
        self._log(name, attempt, SUCCESS, row_count=row_count)

    def _log(self, name: str, attempt: int, status: str, **details: int | str) -> None:
        event = {
            "task": name,
            "attempt": attempt,
            "status": status,
            "logged_at": datetime.now(UTC).isoformat(),
        }
        (self._log_folder() / f"{name}-{attempt}-{status}.json").write_text(
            json.dumps(event | details)
        )

    def _log_folder(self) -> Location:
        return self.refresh.warehouse.root / f"task_log/{self.refresh.day.isoformat()}"
