"""Reports and dashboard data built from the raw panel and the core marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricemill.conventions import HIGH_PRICE_LEVEL, NATIONAL
from pricemill.jobs.layers import link_raw_tables
from pricemill.jobs.reports import (
    write_reports,
    build_headline_reports,
    build_mart_layer_reports,
    build_raw_layer_reports,
)
from pricemill.jobs.transform import replace_tables
from pricemill.operators import mart_reports, raw_reports
from pricemill.operators.marts import build_state_mart
from pricemill.operators.panel import filter_by_states
from pricemill.operators.staging import rename_to_staged_columns
from pricemill.plans.marts import CORE_MARTS, category_mart, comparison_mart, state_mart
from pricemill.session import checkpoint, make_scratch_path, create_local_df
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from pricemill.tables import LOAD_LOG, RAW_CATEGORIES, RAW_PANEL


def explore_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw-layer reports and return the first, a summary of the panel's size and coverage."""
    warehouse = Warehouse.scratch(spark)
    link_raw_tables(
        warehouse, Source(spark, data_dir), [RAW_PANEL, RAW_CATEGORIES, LOAD_LOG]
    )
    return write_reports(
        build_raw_layer_reports(warehouse), make_scratch_path(spark, "reports")
    )


def quick_analysis(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Write the data for the two overview charts and return the headline metrics."""
    return write_reports(
        build_headline_reports(Source(spark, data_dir).panel(), national),
        make_scratch_path(spark, "reports"),
    )


def view_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and their four standard reports, and return each state's latest inflation."""
    source = Source(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replace_tables(
        warehouse,
        {
            table: partial(build_mart, source)
            for table, build_mart in CORE_MARTS.items()
        },
    )
    reports = build_mart_layer_reports(warehouse)
    # A checkpoint preserves row order, unlike reading back the report files.
    latest_inflation_df = checkpoint(reports["latest_inflation_by_state"])
    write_reports(
        reports | {"latest_inflation_by_state": latest_inflation_df},
        make_scratch_path(spark, "reports"),
    )
    return latest_inflation_df


def latest_index_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest headline index, highest first."""
    return raw_reports.latest_index_by_state(Source(spark, data_dir).panel())


def distinct_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct component division codes in the panel."""
    return raw_reports.distinct_divisions(Source(spark, data_dir).panel())


def category_definitions(
    spark: SparkSession, data_dir: str, first: int = 15
) -> DataFrame:
    """Return up to ``first`` divisions from the category lookup table with their English labels."""
    return raw_reports.category_definitions(Source(spark, data_dir).categories(), first)


def national_trend(
    spark: SparkSession, data_dir: str, national: str = NATIONAL
) -> DataFrame:
    """Return the national headline index time series as published."""
    return raw_reports.get_national_trend(Source(spark, data_dir).panel(), national)


def latest_state_levels(
    spark: SparkSession,
    data_dir: str,
    threshold: float = HIGH_PRICE_LEVEL,
    national: str = NATIONAL,
) -> DataFrame:
    """Return each state's latest headline index and the mean across states, flagging values above ``threshold``."""
    return raw_reports.get_latest_state_levels(
        Source(spark, data_dir).panel(), threshold, national
    )


def latest_inflation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest index with MoM and YoY inflation, highest YoY first."""
    return mart_reports.latest_inflation_by_state(state_mart(Source(spark, data_dir)))


def state_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest YoY inflation in descending order, nulls first."""
    return mart_reports.get_state_inflation_rates(state_mart(Source(spark, data_dir)))


def top_inflation_states(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the ``top`` states by YoY inflation in the latest month."""
    return mart_reports.top_inflation_states(state_mart(Source(spark, data_dir)), top)


def inflation_trend(
    spark: SparkSession,
    data_dir: str,
    region: str = "Midvale",
    states: tuple[str, ...] = (NATIONAL,),
) -> DataFrame:
    """Return the YoY inflation time series for the given ``states`` and all states in ``region``."""
    source = Source(spark, data_dir)
    region_states_df = (
        source.states().filter(col("region") == region).select("state_name")
    )
    selected_states_df = create_local_df(
        spark, [(state,) for state in states], "state string"
    ).union(region_states_df)
    filtered_df = filter_by_states(
        rename_to_staged_columns(source.panel()), selected_states_df
    )
    return mart_reports.get_inflation_trend(build_state_mart(filtered_df))


def _load_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and checkpoint the small category mart so that finding its latest date does not rescan the panel."""
    return checkpoint(category_mart(Source(spark, data_dir)))


def latest_inflation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's latest mean index with MoM and YoY inflation, highest YoY first."""
    return mart_reports.latest_inflation_by_category(
        _load_category_mart(spark, data_dir)
    )


def top_inflating_categories(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the ``top`` categories by YoY inflation in the latest month."""
    return mart_reports.get_top_inflating_categories(
        _load_category_mart(spark, data_dir), top
    )


def state_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states from most to least expensive in the latest month."""
    return mart_reports.state_rankings(comparison_mart(Source(spark, data_dir)))


def state_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest index, region and premium over the cheapest state, highest index first."""
    return mart_reports.get_state_price_comparison(
        comparison_mart(Source(spark, data_dir))
    )
