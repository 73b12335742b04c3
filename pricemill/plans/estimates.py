"""Forecasts and other estimates from models fitted to the panel."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.conventions import NATIONAL
from pricemill.models import composition, forecast, headline
from pricemill.models.clusters import cluster_profiles
from pricemill.models.peers import find_nearest_peers
from pricemill.operators.cells import (
    get_headline_cells,
    get_latest_profiles,
    aggregate_monthly_cells,
)
from pricemill.operators.panel import filter_state_rows
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse


def similar_states(
    spark: SparkSession, data_dir: str, peers: int = 5, national: str = NATIONAL
) -> DataFrame:
    """Find each state's nearest neighbors by latest food, housing and transport prices."""
    return find_nearest_peers(
        get_latest_profiles(Source(spark, data_dir).panel(), national), peers
    )


def cluster_states(
    spark: SparkSession, data_dir: str, groups: int = 5, national: str = NATIONAL
) -> DataFrame:
    """Cluster states into cost-of-living groups by latest food, housing and transport prices."""
    return cluster_profiles(
        get_latest_profiles(Source(spark, data_dir).panel(), national), groups
    )


def composition_adjusted_trend(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Fit a cross-state headline trend, adjusted for states that enter or leave the panel or miss a month."""
    cells = get_headline_cells(
        filter_state_rows(Source(spark, data_dir).panel(), national)
    )
    return composition.fit_composition_adjusted_trend(cells)


def forecast_state_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's headline index and inflation for the next twelve months and store the result."""
    forecasts = forecast.forecast_inflation(
        get_headline_cells(Source(spark, data_dir).panel())
    )
    return Warehouse.scratch(spark).store("mart.inflation_forecast", forecasts)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecasts for every state and division against a held-out final year."""
    return forecast.backtest(aggregate_monthly_cells(Source(spark, data_dir).panel()))


def implied_basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each division's weight in the headline index, since the weights are not published."""
    return headline.fit_basket_weights(Source(spark, data_dir).panel())


def nowcast_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the last year's monthly headline inflation from food, housing and transport prices only."""
    return headline.nowcast(Source(spark, data_dir).panel())
