"""Reports on the three core marts.

Reports sort on unrounded values and round only for display. Unless documented otherwise, descending
sorts put nulls first so that missing values stand out. Callers that already know the mart's maximum date
can pass it as ``latest``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from pricemill.functions.numeric import round_half_up
from pricemill.operators.ordering import sort_rows
from pricemill.operators.panel import filter_latest_rows


def _round_columns(**columns: str) -> list[Column]:
    return [round_half_up(col(source)).alias(name) for name, source in columns.items()]


def latest_inflation_by_state(
    state_mart: DataFrame, latest: Column | None = None
) -> DataFrame:
    """Return each state's latest index and inflation, sorted by YoY change descending with nulls last."""
    sort_order = [desc_nulls_last("yoy_change"), "state", "index_value", "mom_change"]
    ordered = sort_rows(filter_latest_rows(state_mart, latest), *sort_order)
    rounded_cols = _round_columns(mom_pct="mom_change", yoy_pct="yoy_change")
    return ordered.select(
        "state", "date", col("index_value").alias("cpi"), *rounded_cols
    )


def get_state_inflation_rates(state_mart: DataFrame) -> DataFrame:
    """Return each state's latest YoY inflation, highest first."""
    ordered = sort_rows(
        filter_latest_rows(state_mart), desc_nulls_first("yoy_change"), "state"
    )
    return ordered.select("state", *_round_columns(inflation_rate="yoy_change"))


def top_inflation_states(
    state_mart: DataFrame, top_n: int = 5, latest: Column | None = None
) -> DataFrame:
    """Return the states with the highest non-null YoY inflation in the latest month."""
    non_null_rates = filter_latest_rows(state_mart, latest).filter(
        col("yoy_change").isNotNull()
    )
    top_states = non_null_rates.orderBy(
        desc("yoy_change"), asc_nulls_last("state")
    ).limit(top_n)
    return top_states.select("state", *_round_columns(inflation_rate_pct="yoy_change"))


def get_inflation_trend(state_mart: DataFrame) -> DataFrame:
    """Return each state's YoY inflation time series. Filter the mart with ``panel.filter_by_states`` first."""
    rates = state_mart.select("state", "date", "inflation_rate")
    return sort_rows(rates, "state", asc_nulls_last("date"), "inflation_rate")


def latest_inflation_by_category(
    category_mart: DataFrame, latest: Column | None = None
) -> DataFrame:
    """Return each category's latest mean index and inflation, sorted by YoY change descending with nulls last."""
    ordered = filter_latest_rows(category_mart, latest).orderBy(
        desc_nulls_last("yoy_change"), "division", "category_name"
    )
    rounded_cols = _round_columns(
        avg_cpi="avg_index", mom_pct="mom_change", yoy_pct="yoy_change"
    )
    return ordered.select("category_name", *rounded_cols)


def get_top_inflating_categories(category_mart: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the categories with the highest YoY inflation in the latest month; nulls count toward ``top_n``."""
    ordered = filter_latest_rows(category_mart).orderBy(
        desc_nulls_first("yoy_change"), "division", "category_name"
    )
    return ordered.limit(top_n).select(
        "category_name", *_round_columns(yoy_inflation="yoy_change")
    )


def state_rankings(comparison_mart: DataFrame) -> DataFrame:
    """Return states from most to least expensive, with their rank, premium over the cheapest state and region."""
    rounded_cols = _round_columns(
        cpi="overall_cpi", pct_above_cheapest="pct_vs_cheapest"
    )
    return comparison_mart.select(
        "rank_overall", "state", *rounded_cols, "region"
    ).orderBy("rank_overall", "state")


def get_state_price_comparison(comparison_mart: DataFrame) -> DataFrame:
    """Return ``state_rankings`` without the rank column, for the dashboard's state bar chart."""
    return state_rankings(comparison_mart).drop("rank_overall")


def compute_control_totals(df: DataFrame, date_col: str, level_col: str) -> DataFrame:
    """Compute the row count and sum of ``level_col`` per date, for reconciling two builds of a mart."""
    grouped = df.groupBy(col(date_col).alias("date"))
    return grouped.agg(
        count("*").alias("row_count"), F.sum(level_col).alias("level_sum")
    )
