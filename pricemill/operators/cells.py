"""Monthly cells: the panel aggregated to one valid index value per series and calendar month.

The three core marts use row-based lags on the data as published. Analyses that must be robust to gaps,
duplicates or invalid values use cells and calendar-based lags instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first

from pricemill.conventions import (
    ESSENTIAL_DIVISIONS,
    NATIONAL,
    PANEL_COLUMNS,
    SERIES_KEY,
)
from pricemill.functions.dates import month_number, month_start
from pricemill.functions.numeric import is_valid_price, pct_change
from pricemill.operators.panel import (
    filter_headline_rows,
    filter_non_null_keys,
    pivot_divisions,
    filter_state_rows,
)
from pricemill.operators.spreading import repartition_with_preaggregation

# A task that aggregates and then applies a window holds each cell in two hash tables and up to two sort buffers.
_MAX_COPIES_PER_TASK = 4


def filter_valid_observations(panel: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a positive finite index, adding ``month`` and ``index_value``."""
    valid_rows = filter_non_null_keys(panel).filter(is_valid_price(col("index")))
    return valid_rows.withColumns(
        {"month": month_start("date"), "index_value": col("index")}
    )


def aggregate_monthly_cells(
    panel: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the maximum valid index per series and calendar month as ``keys``, ``month`` and ``index_value``."""
    return (
        filter_valid_observations(panel)
        .groupBy(*keys, "month")
        .agg(F.max("index_value").alias("index_value"))
    )


def aggregate_cells_by_series(panel: DataFrame) -> DataFrame:
    """Like ``aggregate_monthly_cells``, but on a large panel later per-series windows reuse the same shuffle."""

    def preaggregate(df: DataFrame) -> DataFrame:
        return aggregate_monthly_cells(df).withColumnsRenamed(
            {"month": "date", "index_value": "index"}
        )

    df = filter_non_null_keys(panel).select(*PANEL_COLUMNS)
    return aggregate_monthly_cells(
        repartition_with_preaggregation(
            df, SERIES_KEY, preaggregate, _MAX_COPIES_PER_TASK
        )
    )


def get_headline_cells(panel: DataFrame) -> DataFrame:
    """Return the cells of the all-items index as ``state``, ``month`` and ``index_value``."""
    return aggregate_monthly_cells(filter_headline_rows(panel), ["state"])


def pivot_cells(panel: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per state and month, with one column for each division in ``columns``."""
    observations = filter_valid_observations(panel).filter(
        col("division").isin(*columns.values())
    )
    return pivot_divisions(observations, ["state", "month"], columns)


def get_latest_month(panel: DataFrame) -> Column:
    """Return the month of the panel's maximum date, including invalid rows, as a scalar subquery."""
    return panel.select(month_start(F.max("date"))).scalar()


def get_latest_profiles(panel: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return the latest month's food, housing and transport indexes for states that have all three."""
    latest_rows = filter_state_rows(panel, national).filter(
        col("date") >= get_latest_month(panel)
    )
    return pivot_cells(latest_rows, ESSENTIAL_DIVISIONS).drop("month").dropna()


def monthly_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month")


def with_calendar_lag(
    cells: DataFrame, keys: Sequence[str], value: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Add ``value`` lagged by each of ``offsets``, in calendar months; null if that exact month is missing."""
    window = Window.partitionBy(*keys).orderBy("_month_number")
    lags = {
        name: first(value).over(window.rangeBetween(-offset, -offset))
        for name, offset in offsets.items()
    }
    return (
        cells.withColumn("_month_number", month_number("month"))
        .withColumns(lags)
        .drop("_month_number")
    )


def with_calendar_changes(
    cells: DataFrame, keys: Sequence[str] = SERIES_KEY, value: str = "index_value"
) -> DataFrame:
    """Add ``mom_change`` and ``yoy_change`` using lags of exactly 1 and 12 calendar months."""
    offsets = {"mom_change": 1, "yoy_change": 12}
    changes = {name: pct_change(col(value), col(name)) for name in offsets}
    return with_calendar_lag(cells, keys, value, offsets).withColumns(changes)


def compute_yoy_rates(cells: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return ``keys``, ``month`` and ``yoy_change`` for cells that have a value 12 months earlier."""
    return (
        with_calendar_changes(cells, keys)
        .select(*keys, "month", "yoy_change")
        .dropna(subset="yoy_change")
    )
