"""Exploratory reports on the raw layer, before staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_first,
    isnotnull,
    struct,
)

from pricemill.conventions import HIGH_PRICE_LEVEL, NATIONAL
from pricemill.functions.numeric import exceeds, pct_change, format_percent
from pricemill.operators.ordering import sort_rows
from pricemill.operators.panel import (
    filter_component_rows,
    filter_headline_rows,
    filter_latest_rows,
    filter_national_rows,
    filter_state_rows,
)
from pricemill.operators.staging import filter_division_entries


def latest_index_by_state(panel: DataFrame) -> DataFrame:
    """Return headline rows for the latest date, sorted by index descending with nulls first."""
    latest_df = filter_headline_rows(filter_latest_rows(panel)).select(
        "state", "date", col("index").alias("cpi_index")
    )
    return sort_rows(latest_df, desc_nulls_first("cpi_index"), "state")


def distinct_divisions(panel: DataFrame) -> DataFrame:
    """Return the panel's distinct component codes, including any missing from the category dictionary."""
    return (
        filter_component_rows(panel).select("division").distinct().orderBy("division")
    )


def category_definitions(categories: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` division entries of the category dictionary, sorted by code."""
    divisions_df = filter_division_entries(categories).select("division", "desc_en")
    return divisions_df.orderBy(
        asc_nulls_last("division"), asc_nulls_last("desc_en")
    ).limit(limit)


def get_national_trend(panel: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return the published national headline series in date order; empty if the source has no such series."""
    series_df = filter_national_rows(filter_headline_rows(panel), national).select(
        "date", "index"
    )
    return sort_rows(series_df, asc_nulls_last("date"), "index")


def get_national_latest(panel: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return one row with the national headline index at that series' own latest date, or null if unavailable."""
    national_df = filter_national_rows(filter_headline_rows(panel), national).filter(
        col("date").isNotNull()
    )
    return national_df.select(
        F.max(struct("date", "index"))["index"].alias("national_cpi")
    )


def _get_latest_state_headlines(panel: DataFrame, national: str) -> DataFrame:
    return filter_state_rows(
        filter_headline_rows(filter_latest_rows(panel)), national
    ).select("state", "index")


def get_latest_state_levels(
    panel: DataFrame, threshold: float = HIGH_PRICE_LEVEL, national: str = NATIONAL
) -> DataFrame:
    """Return state headline indexes at the latest date with their mean, flagging those above ``threshold``."""
    levels_df = _get_latest_state_headlines(panel, national)
    mean_index = levels_df.select(avg("index")).scalar()
    sorted_df = sort_rows(levels_df, desc_nulls_first("index"), "state")
    return sorted_df.withColumns(
        {"above_threshold": exceeds(col("index"), threshold), "mean_index": mean_index}
    )


def build_gap_aggregates(price_level: Column) -> list[Column]:
    """Build aggregates for the state count, the highest- and lowest-priced states, and the gap between them.

    Ties are broken alphabetically by state.
    """
    highest = F.max(price_level)
    lowest = F.min(price_level)
    return [
        count("*").alias("n_states"),
        F.min(struct(-price_level, "state"))["state"].alias("highest_state"),
        highest.alias("highest_index"),
        F.min(struct(price_level, "state"))["state"].alias("lowest_state"),
        lowest.alias("lowest_index"),
        (highest - lowest).alias("gap_points"),
        pct_change(highest, lowest).alias("gap_pct"),
    ]


def compute_latest_price_gap(panel: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return one row with the mean and ``build_gap_aggregates`` metrics of the latest non-null state headlines."""
    levels_df = _get_latest_state_headlines(panel, national).filter(isnotnull("index"))
    return levels_df.agg(
        avg("index").alias("mean_index"), *build_gap_aggregates(col("index"))
    )


def compute_headline_figures(panel: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return one row with the latest national index, the mean across states and the highest-to-lowest gap."""
    gap_df = compute_latest_price_gap(panel, national).drop("n_states")
    return gap_df.select(
        get_national_latest(panel, national).scalar().alias("national_cpi"),
        "*",
        format_percent(col("gap_pct")).alias("gap_text"),
    )
