"""Build the staging tables from the raw layer, and the marts from staging."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import lit

from pricemill.operators import marts
from pricemill.operators.panel import normalize_panel
from pricemill.operators.quality import build_staging_metrics, evaluate_staging_metrics
from pricemill.operators.staging import stage_categories, stage_panel
from pricemill.session import run_concurrently, create_local_df
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import (
    CATEGORY_MART,
    COMPARISON_MART,
    MARTS,
    RAW_CATEGORIES,
    RAW_PANEL,
    STAGED_CATEGORIES,
    STAGED_PANEL,
    STATE_MART,
    STATES,
)

logger = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised when a data quality check fails in strict mode."""


def replace_tables(
    warehouse: Warehouse,
    builders: Mapping[str, Callable[[], DataFrame]],
    is_clustered: bool = False,
) -> dict[str, int]:
    """Build and overwrite independent tables concurrently, and return their row counts."""

    def replace_table(table: str) -> int:
        return warehouse.write(table, builders[table](), is_clustered=is_clustered)

    row_counts = run_concurrently(
        warehouse.spark, [partial(replace_table, table) for table in builders]
    )
    return dict(zip(builders, row_counts, strict=True))


def read_raw_panel(warehouse: Warehouse) -> DataFrame:
    """Read the raw panel and normalize its types and NaN values, in case it was not loaded by ``load_raw``."""
    return normalize_panel(warehouse.read(RAW_PANEL))


def report_quality_checks(checks_df: DataFrame, strict: bool = False) -> DataFrame:
    """Evaluate and return the ``check_staging`` row. Log failures as warnings, or raise if ``strict`` is set."""
    result = checks_df.first()
    failures = []
    if not result.counts_match:
        failures.append(
            f"Staging turned {result.raw_count} raw rows into {result.staging_count}"
        )
    if result.has_nulls:
        failures.append(
            f"Staged rows have nulls: {result.null_state} in state, {result.null_date} in date"
            f" and {result.null_index} in index_value"
        )
    if failures and strict:
        raise DataQualityError("; ".join(failures))
    for failure in failures:
        logger.warning(failure)
    return create_local_df(checks_df.sparkSession, [result], checks_df.schema.toDDL())


def store_staging(
    warehouse: Warehouse,
    panel_df: DataFrame,
    categories_df: DataFrame,
    is_clustered: bool = False,
) -> dict[str, int]:
    """Overwrite both staging tables from a panel and a category dictionary, and return their row counts.

    Set ``is_clustered`` to skip the sort when the panel comes from a table already in the lookup layout.
    """
    return _replace_staging(
        warehouse, stage_panel(panel_df, categories_df), categories_df, is_clustered
    )


def build_staging(warehouse: Warehouse, strict: bool = False) -> dict[str, int]:
    """Overwrite both staging tables from the raw tables and return their row counts.

    Quality metrics for the staged panel are collected during the write, which avoids an extra scan.
    """
    categories_df = warehouse.read(RAW_CATEGORIES)
    observation = Observation()
    staged_df = stage_panel(read_raw_panel(warehouse), categories_df).observe(
        observation, *build_staging_metrics()
    )
    row_counts = _replace_staging(warehouse, staged_df, categories_df)
    metrics_df = create_local_df(
        warehouse.spark,
        [observation.get.values()],
        ", ".join(f"{name} bigint" for name in observation.get),
    )
    report_quality_checks(
        evaluate_staging_metrics(
            metrics_df, lit(warehouse.summary(RAW_PANEL).row_count)
        ),
        strict,
    )
    return row_counts


def _replace_staging(
    warehouse: Warehouse,
    staged_df: DataFrame,
    categories_df: DataFrame,
    is_clustered: bool = False,
) -> dict[str, int]:
    builders = {
        STAGED_CATEGORIES: partial(stage_categories, categories_df),
        STAGED_PANEL: lambda: staged_df,
    }
    return replace_tables(warehouse, builders, is_clustered)


def build_marts(
    warehouse: Warehouse,
    tables: tuple[str, ...] = MARTS,
    strict: bool = False,
    latest: Column | None = None,
) -> dict[str, int]:
    """Overwrite marts from the staging tables and return their row counts. ``strict`` fails on a zero base value.

    If the maximum staged date is already known, pass it as ``latest`` to avoid looking it up.
    """
    staged_df = warehouse.read(STAGED_PANEL)
    latest = warehouse.summary(STAGED_PANEL).latest_date if latest is None else latest
    builders = {
        STATE_MART: partial(marts.build_state_mart, staged_df, strict=strict),
        CATEGORY_MART: partial(marts.build_category_mart, staged_df, strict=strict),
        COMPARISON_MART: partial(
            marts.build_comparison_mart,
            staged_df,
            warehouse.read(STATES),
            latest=latest,
        ),
    }
    return replace_tables(warehouse, {table: builders[table] for table in tables})
