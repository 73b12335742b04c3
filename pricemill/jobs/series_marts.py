"""Build all time series marts from a single shuffle of the panel.

Every analysis aggregates the panel to monthly cells and partitions them by series key. This job does that
once and stores the cells bucketed by series key, so each analysis can read them without a shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricemill.conventions import NEW_BASE_YEAR, SERIES_KEY
from pricemill.jobs.transform import replace_tables
from pricemill.models.smoothing import smooth_trend
from pricemill.operators import series
from pricemill.operators.cells import (
    get_latest_month,
    aggregate_monthly_cells,
    with_calendar_changes,
)
from pricemill.operators.spreading import repartition_by_size, estimate_partition_count
from pricemill.sources.warehouse import Warehouse

CELLS_TABLE = "staging.cpi_cells"

_BUCKET_ORDER_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@contextmanager
def _enable_bucket_ordering(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark use the sort order of bucketed tables, which it otherwise re-sorts on every read."""
    previous_value = spark.conf.get(_BUCKET_ORDER_SETTING)
    spark.conf.set(_BUCKET_ORDER_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_BUCKET_ORDER_SETTING, previous_value)


def write_cells(warehouse: Warehouse, panel_df: DataFrame) -> int:
    """Overwrite ``CELLS_TABLE`` with monthly cells and return the row count. Bucket count scales with panel size."""
    cells_df = aggregate_monthly_cells(repartition_by_size(panel_df, SERIES_KEY))
    sort_cols = (*SERIES_KEY, "month")
    return warehouse.write(
        CELLS_TABLE,
        cells_df,
        bucket_by=SERIES_KEY,
        sort_by=sort_cols,
        buckets=estimate_partition_count(panel_df),
    )


def build_series_marts(
    warehouse: Warehouse, panel_df: DataFrame, base_year: int = NEW_BASE_YEAR
) -> dict[str, int]:
    """Overwrite the cells table and every mart derived from it, and return their row counts."""
    row_counts = {CELLS_TABLE: write_cells(warehouse, panel_df)}
    transforms = {
        "mart.inflation_by_state_category": with_calendar_changes,
        "mart.annual_inflation": series.compute_annual_inflation,
        "mart.deflation_spells": partial(
            series.find_deflation_spells, current_month=get_latest_month(panel_df)
        ),
        "mart.rebased_index": partial(series.rebase, base_year=base_year),
        "mart.filled_months": series.fill_missing_months,
        "mart.seasonal_adjustment": series.compute_seasonal_adjustment,
        "mart.smoothed_trend": smooth_trend,
        "mart.series_gaps": series.find_series_gaps,
        "mart.index_outliers": series.find_index_outliers,
    }
    cells_df = warehouse.read(CELLS_TABLE)
    builders = {
        table: partial(transform, cells_df) for table, transform in transforms.items()
    }
    with _enable_bucket_ordering(warehouse.spark):
        return row_counts | replace_tables(warehouse, builders)
