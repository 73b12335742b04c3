"""Incrementally propagate releases to staging and the marts, so that every report reflects them.

The first merge after a full refresh initializes the current panel from the new raw panel, deduplicated by key, and
rebuilds staging and the marts from it. Subsequent merges append only the rows affected by their releases.
"""

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, isnull

from pricemill.conventions import OBSERVATION_KEY
from pricemill.jobs.merge import MergedPanel
from pricemill.jobs.transform import build_marts, read_raw_panel, store_staging
from pricemill.operators import incremental
from pricemill.operators.releases import figures_to_panel, deduplicate_figures
from pricemill.operators.sieve import filter_by_keys
from pricemill.operators.staging import stage_panel
from pricemill.session import run_concurrently
from pricemill.sources.files import Summary
from pricemill.sources.keyed import KeyedTable, read_stored_rows
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import (
    CATEGORY_MART,
    COMPARISON_MART,
    CURRENT_PANEL,
    TABLE_DEFINITIONS,
    RAW_CATEGORIES,
    RAW_PANEL,
    STAGED_PANEL,
    STATE_MART,
)

_UPSERTED_TABLES = (STAGED_PANEL, STATE_MART, CATEGORY_MART)


def incremental_refresh(warehouse: Warehouse, releases_df: DataFrame) -> int:
    """Merge releases into a loaded warehouse with audit logging, and return the number of released keys.

    The resulting staging tables and marts match a full rebuild from the merged panel. A failed run leaves every
    table readable and can be completed by rerunning it.
    """
    merged_panel = MergedPanel(warehouse)
    raw_fingerprint = _fingerprint_raw_tables(warehouse)
    if raw_fingerprint not in warehouse.marks(CURRENT_PANEL):
        merged_panel.start_from(read_raw_panel(warehouse))
        warehouse.mark(CURRENT_PANEL, raw_fingerprint)
    if any(raw_fingerprint not in warehouse.marks(table) for table in _UPSERTED_TABLES):
        panel_df = figures_to_panel(merged_panel.figures.read())
        store_staging(
            warehouse, panel_df, warehouse.read(RAW_CATEGORIES), is_clustered=True
        )
        build_marts(warehouse)
        for table in _UPSERTED_TABLES:
            warehouse.mark(table, raw_fingerprint)
    return merged_panel.merge(releases_df, then=partial(_propagate_changes, warehouse))


def _fingerprint_raw_tables(warehouse: Warehouse) -> str:
    """Fingerprint the raw tables by hashing their file paths, which works because Spark never reuses file names."""
    files = sorted(
        file
        for table in (RAW_PANEL, RAW_CATEGORIES)
        for file in warehouse.read(table).inputFiles()
    )
    return "merged-onto-" + hashlib.sha256("\n".join(files).encode()).hexdigest()[:32]


def _propagate_changes(warehouse: Warehouse, changed: DataFrame) -> None:
    staging, state_mart, category_mart = (
        KeyedTable(warehouse, table, TABLE_DEFINITIONS[table].key)
        for table in _UPSERTED_TABLES
    )
    staging.upsert(
        stage_panel(
            _get_current_records(warehouse, changed), warehouse.read(RAW_CATEGORIES)
        )
    )
    staged_df = staging.read()
    update_tasks = [
        partial(
            state_mart.upsert,
            incremental.compute_state_mart_updates(staged_df, changed),
        ),
        partial(
            category_mart.upsert,
            incremental.compute_labelled_mart_updates(
                staged_df, changed, category_mart.read()
            ),
        ),
        partial(
            build_marts,
            warehouse,
            (COMPARISON_MART,),
            latest=_get_latest_staged_date(warehouse, changed),
        ),
    ]
    run_concurrently(warehouse.spark, update_tasks)


def _get_current_records(warehouse: Warehouse, changed: DataFrame) -> DataFrame:
    """Return the current panel rows for the ``changed`` keys, which may hold a newer release from an earlier merge.

    Records with a publication time take precedence over those without, so when every changed record has one, the
    base panel rows can be filtered out at scan time.
    """
    versions_df = read_stored_rows(warehouse, CURRENT_PANEL)
    if changed.filter(isnull("published_at")).isEmpty():
        versions_df = versions_df.filter(isnotnull("published_at"))
    return figures_to_panel(
        deduplicate_figures(filter_by_keys(versions_df, changed, OBSERVATION_KEY))
    )


def _get_latest_staged_date(warehouse: Warehouse, changed: DataFrame) -> Column:
    """Return the maximum date in staging after ``changed`` is staged, as a constant expression.

    Only dates after the latest changed date can raise the maximum, so predicate pushdown skips older Parquet data.
    A superseded row has the same date as its replacement, so the deltas do not need to be applied.
    """
    changes_summary = Summary.of(changed)
    candidates_df = read_stored_rows(warehouse, STAGED_PANEL)
    if changes_summary.latest_day is not None:
        candidates_df = candidates_df.filter(col("date") > changes_summary.latest_date)
    return greatest(changes_summary.latest_date, Summary.of(candidates_df).latest_date)
