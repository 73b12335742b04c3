"""Tests for the full refresh and the daily run."""

from dataclasses import replace
from datetime import date

import pytest

from pricemill.jobs import daily
from pricemill.jobs.daily import DailyRun, Task
from pricemill.jobs.transform import build_marts, build_staging
from pricemill.plans import layers_sql, marts_sql
from pricemill.sources.audit import load_log
from pricemill.sources.warehouse import MissingTableError
from pricemill.tables import (
    CATEGORY_MART,
    COMPARISON_MART,
    STAGED_CATEGORIES,
    STAGED_PANEL,
    STATE_MART,
)
from tests.compare import assert_matches_sql

DAY = date(2026, 3, 26)

STORED_TABLES = {
    STAGED_CATEGORIES: layers_sql.STAGED_CATEGORIES,
    STAGED_PANEL: layers_sql.STAGED_PANEL,
    STATE_MART: marts_sql.INFLATION_BY_STATE,
    CATEGORY_MART: marts_sql.INFLATION_BY_CATEGORY,
    COMPARISON_MART: marts_sql.STATE_COMPARISON,
}


def assert_refreshed(warehouse, data_dir):
    for table, sql in STORED_TABLES.items():
        assert_matches_sql(warehouse.read(table), data_dir, sql)


@pytest.mark.parametrize("job", [build_staging, build_marts])
def test_jobs_fail_when_input_tables_are_missing(warehouse, job):
    with pytest.raises(MissingTableError):
        job(warehouse)


def make_flaky_task(num_failures):
    outcomes = iter([False] * num_failures + [True])

    def run_attempt(_refresh):
        if not next(outcomes):
            raise OSError("unreachable")
        return 7

    return Task(run_attempt)
