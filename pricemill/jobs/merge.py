"""Upsert the release feed into a stored panel without reloading history."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from pricemill.conventions import OBSERVATION_KEY
from pricemill.operators import incremental
from pricemill.operators.releases import (
    filter_invalid_releases,
    panel_to_figures,
    replace_base_panel,
    releases_to_figures,
    find_invalid_panel_rows,
)
from pricemill.session import run_concurrently, materialize, create_local_df
from pricemill.sources.audit import run_with_audit
from pricemill.sources.keyed import KeyedTable, compact, get_table_stats
from pricemill.sources.warehouse import MissingTableError, Warehouse
from pricemill.tables import CURRENT_PANEL

logger = logging.getLogger(__name__)

NULL_KEY_ROWS_TABLE = "raw.cpi_data_unkeyed"


class MergedPanel:
    """Maintains the latest figure per key, plus two optional downstream marts that need no category dictionary.

    ``incremental_refresh`` propagates the same figures to the warehouse's main staging tables and marts.

    Updates are derived from the stored figures and the release keys, not from the rows that a merge actually
    changed. Merges are therefore idempotent: replaying releases is either a no-op or completes an interrupted run.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.figures = KeyedTable(
            warehouse, CURRENT_PANEL, OBSERVATION_KEY, of_figures=True
        )
        self.invalid = KeyedTable(warehouse, "raw.cpi_releases_invalid", ["release_id"])
        self.state_mart = KeyedTable(
            warehouse, "mart.inflation_by_state_current", ["state", "date"]
        )
        self.category_mart = KeyedTable(
            warehouse, "mart.inflation_by_category_current", ["date", "division"]
        )

    def start_from(self, panel_df: DataFrame) -> None:
        """Set ``panel_df`` as the base panel and quarantine null-key rows. Already merged releases take precedence."""
        figures_df = (
            replace_base_panel(self.figures.read(), panel_df)
            if self.figures.exists()
            else panel_to_figures(panel_df)
        )
        tables = {
            CURRENT_PANEL: figures_df,
            NULL_KEY_ROWS_TABLE: find_invalid_panel_rows(panel_df),
        }
        run_concurrently(
            self.warehouse.spark,
            [partial(self.warehouse.write, *table) for table in tables.items()],
        )
        for mart, build in (
            (self.state_mart, incremental.state_mart),
            (self.category_mart, incremental.category_mart),
        ):
            if mart.exists():
                self.warehouse.write(mart.name, build(self.figures.read()))

    def keep_state_mart(self) -> None:
        """Build the state mart from the stored figures if it does not exist; ``merge`` then keeps it up to date."""
        self.state_mart.open(lambda: incremental.state_mart(self.figures.read()))

    def keep_category_mart(self) -> None:
        """Build the category mart from the stored figures if it does not exist; ``merge`` then keeps it up to date."""
        self.category_mart.open(lambda: incremental.category_mart(self.figures.read()))

    def merge(
        self, releases_df: DataFrame, then: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Upsert releases into the figures and existing marts with audit logging; return the number of released keys.

        The ``then`` callback receives the released figures after they are written. If it raises, the merge fails.
        """
        return run_with_audit(
            self.warehouse, CURRENT_PANEL, partial(self._merge, releases_df, then)
        )

    def _merge(
        self, releases_df: DataFrame, then: Callable[[DataFrame], None] | None
    ) -> int:
        if not self.figures.exists():
            raise MissingTableError(
                "There is no stored panel to merge into; call start_from first"
            )
        spark = self.warehouse.spark
        changed = materialize(releases_to_figures(releases_df))
        quarantine_invalid = partial(
            self.invalid.upsert, filter_invalid_releases(releases_df).distinct()
        )
        key_count, _ = run_concurrently(
            spark, [partial(self.figures.upsert, changed), quarantine_invalid]
        )
        downstream_updates = filter(
            None, (self._update_states, self._update_categories, then)
        )
        run_concurrently(
            spark, [partial(update, changed) for update in downstream_updates]
        )
        return key_count

    def _update_states(self, changed: DataFrame) -> None:
        if self.state_mart.exists():
            self.state_mart.upsert(
                incremental.compute_state_mart_updates(self.figures.read(), changed)
            )

    def _update_categories(self, changed: DataFrame) -> None:
        if self.category_mart.exists():
            figures_df = self.figures.read()
            mart_df = self.category_mart.read()
            self.category_mart.upsert(
                incremental.category_mart_updates(figures_df, changed, mart_df)
            )


def compact_tables(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """Compact each table's deltas into its base files; return file and stored row counts before and after."""
    report_rows = []
    for table in tables:
        stats_before = get_table_stats(warehouse, table)
        rows_after = compact(warehouse, table, stats_before.rows)
        report_rows.append(
            (table, *stats_before, *get_table_stats(warehouse, table, rows_after))
        )
        logger.info(
            "Compacted %s from %d files with %d rows to %d files with %d rows",
            *report_rows[-1]
        )
    schema = "table_name string, files_before bigint, rows_before bigint, files_after bigint, rows_after bigint"
    return create_local_df(warehouse.spark, report_rows, schema)
