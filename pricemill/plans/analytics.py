"""Queries that analyze prices over time, across states and relative to incomes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricemill.conventions import NATIONAL, NEW_BASE_YEAR, SERIES_KEY
from pricemill.jobs.series_marts import build_series_marts
from pricemill.models.smoothing import smooth_trend
from pricemill.operators import affordability, comparisons, series
from pricemill.operators.cells import (
    aggregate_cells_by_series,
    get_headline_cells,
    get_latest_month,
    aggregate_monthly_cells,
)
from pricemill.session import create_local_df
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse


def _load_cells(
    spark: SparkSession,
    data_dir: str,
    group: Callable[[DataFrame], DataFrame] = aggregate_monthly_cells,
) -> DataFrame:
    return group(Source(spark, data_dir).panel())


def annual_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mean index and annual inflation for each state and division."""
    return series.compute_annual_inflation(
        _load_cells(spark, data_dir).repartition(*SERIES_KEY)
    )


def deflation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive year-over-year price declines for each state and division."""
    panel = Source(spark, data_dir).panel()
    return series.find_deflation_spells(
        aggregate_monthly_cells(panel), get_latest_month(panel)
    )


def rebase_index(
    spark: SparkSession, data_dir: str, base_year: int = NEW_BASE_YEAR
) -> DataFrame:
    """Rebase every series to ``base_year`` so that recent price growth is directly comparable."""
    return series.rebase(_load_cells(spark, data_dir), base_year)


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing months in every series so that row offsets equal month offsets."""
    return series.fill_missing_months(_load_cells(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, seasonal factor and seasonally adjusted index of every series."""
    return series.compute_seasonal_adjustment(
        _load_cells(spark, data_dir, aggregate_cells_by_series)
    )


def smooth_index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed level and one-month-ahead forecast at each point of every series."""
    return smooth_trend(_load_cells(spark, data_dir))


def run_series_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all time series marts from one bucketed table of cells and return each table's row count."""
    counts = build_series_marts(
        Warehouse.scratch(spark), Source(spark, data_dir).panel()
    )
    return create_local_df(spark, counts.items(), "table_name string, row_count bigint")


def inflation_by_region(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return the mean index and inflation per region, division and month."""
    return comparisons.compute_inflation_by_region(
        _load_cells(spark, data_dir), Source(spark, data_dir).states(), national
    )


def inflation_vs_national(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Compare each state's inflation with the published national rate for the same division and month."""
    return comparisons.compare_inflation_to_national(
        _load_cells(spark, data_dir), national
    )


def approx_inflation_quantiles(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return approximate percentiles of inflation across states, per division and month."""
    return comparisons.compute_inflation_quantiles(
        _load_cells(spark, data_dir), national=national
    )


def price_gap_history(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return the gap between the most and least expensive states for each division and month."""
    return comparisons.compute_price_gap_history(_load_cells(spark, data_dir), national)


def state_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly rank, premium over the cheapest state and year-over-year rank change."""
    return comparisons.compute_rank_history(
        get_headline_cells(Source(spark, data_dir).panel())
    )


def top_categories_per_state(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the categories with the highest inflation in each state for the latest month."""
    source = Source(spark, data_dir)
    return comparisons.get_top_categories_per_state(
        source.panel(), source.categories(), top
    )


def real_household_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate each household's income to base-year prices using its state's headline index as of the survey date."""
    source = Source(spark, data_dir)
    return affordability.real_income(
        source.households(), get_headline_cells(source.panel())
    )


def affordability_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median income with the price level per state and year, and rank states by purchasing power."""
    source = Source(spark, data_dir)
    return affordability.compute_affordability_by_state(
        source.households(), get_headline_cells(source.panel())
    )
