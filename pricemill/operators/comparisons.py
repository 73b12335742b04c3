"""Comparisons across states, regions and levels of the category hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    left,
    length,
    percentile_approx,
    row_number,
    when,
)

from pricemill.conventions import NATIONAL, SERIES_KEY
from pricemill.functions.dates import month_start
from pricemill.functions.numeric import pct_change
from pricemill.operators.cells import (
    get_latest_month,
    aggregate_monthly_cells,
    filter_valid_observations,
    with_calendar_changes,
    with_calendar_lag,
    compute_yoy_rates,
)
from pricemill.operators.joins import join_lookup
from pricemill.operators.marts import attach_region
from pricemill.operators.order_statistics import summarize_with_median, with_rank
from pricemill.operators.panel import (
    filter_component_rows,
    filter_national_rows,
    filter_state_rows,
)
from pricemill.operators.raw_reports import build_gap_aggregates
from pricemill.operators.staging import get_category_names
from pricemill.session import materialize

_CROSS_SECTION_KEYS = ["division", "month"]

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_inflation_by_region(
    cells: DataFrame, states: DataFrame, national: str = NATIONAL
) -> DataFrame:
    """The mean index of each region's states with its changes; unknown states form the null region."""
    means = (
        attach_region(filter_state_rows(cells, national), states)
        .groupBy("region", *_CROSS_SECTION_KEYS)
        .agg(count("*").alias("n_states"), avg("index_value").alias("avg_index"))
    )
    return with_calendar_changes(means, ["region", "division"], "avg_index")


def compare_inflation_to_national(
    cells: DataFrame, national: str = NATIONAL
) -> DataFrame:
    """Each state's yearly inflation beside the published national rate of that division and month."""
    benchmark = compute_yoy_rates(filter_national_rows(cells, national)).select(
        *_CROSS_SECTION_KEYS, col("yoy_change").alias("national_yoy")
    )
    # Once stored, the national rates have a known size, and the states' rates need no shuffle to meet them.
    compared = join_lookup(
        compute_yoy_rates(filter_state_rows(cells, national)),
        materialize(benchmark),
        _CROSS_SECTION_KEYS,
    )
    return compared.withColumn("excess_points", col("yoy_change") - col("national_yoy"))


def compute_inflation_quantiles(
    cells: DataFrame, accuracy: int = 1000, national: str = NATIONAL
) -> DataFrame:
    """The spread of yearly inflation across states; each quantile is off by at most 1/``accuracy`` in rank."""
    estimates = percentile_approx("yoy_change", list(_QUANTILES.values()), accuracy)
    quantiles = (estimates[place].alias(name) for place, name in enumerate(_QUANTILES))
    rates = compute_yoy_rates(filter_state_rows(cells, national))
    return rates.groupBy(*_CROSS_SECTION_KEYS).agg(
        count("*").alias("n_states"), *quantiles
    )


def compute_rank_history(headline: DataFrame) -> DataFrame:
    """The ranking of headline cells in every month; a positive ``rank_change`` is a climb within a year."""
    levels = headline.withColumnRenamed("index_value", "overall_cpi")
    cheapest = levels.groupBy("month").agg(F.min("overall_cpi").alias("cheapest"))
    ranked = join_lookup(
        with_rank(levels, ["month"], col("overall_cpi"), "rank_overall"),
        cheapest,
        ["month"],
    )
    return with_calendar_lag(
        ranked, ["state"], "rank_overall", {"earlier_rank": 12}
    ).select(
        "state",
        "month",
        "overall_cpi",
        "rank_overall",
        pct_change(col("overall_cpi"), col("cheapest")).alias("pct_vs_cheapest"),
        (col("earlier_rank") - col("rank_overall")).alias("rank_change"),
    )


def compute_price_gap_history(cells: DataFrame, national: str = NATIONAL) -> DataFrame:
    """The dearest and cheapest state, their gap and the median state for every division and month."""
    gaps = build_gap_aggregates(col("index_value"))
    return summarize_with_median(
        filter_state_rows(cells, national),
        _CROSS_SECTION_KEYS,
        "index_value",
        "median_index",
        *gaps
    )


def get_top_categories_per_state(
    panel: DataFrame, categories: DataFrame, top: int = 5
) -> DataFrame:
    """Each state's fastest-rising divisions in the latest month. Only two months of the panel are shuffled."""
    now = get_latest_month(panel)
    year_before = add_months(now, -12)
    figures = (
        filter_valid_observations(filter_component_rows(panel))
        .filter((col("month") == now) | (col("month") == year_before))
        .withColumn("is_current", col("month") == now)
    )
    current = F.max(when(col("is_current"), col("index_value")))
    earlier = F.max(when(~col("is_current"), col("index_value")))
    rates = figures.groupBy(*SERIES_KEY).agg(
        pct_change(current, earlier).alias("yoy_change")
    )
    place = row_number().over(
        Window.partitionBy("state").orderBy(desc("yoy_change"), "division")
    )
    fastest = (
        rates.dropna(subset="yoy_change")
        .withColumn("place", place)
        .filter(col("place") <= top)
    )
    names = get_category_names(categories).withColumnRenamed("code", "division")
    named = join_lookup(fastest, names, ["division"])
    return named.select("state", "place", "division", "category_name", "yoy_change")


def check_hierarchy(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Check that each cell of one panel lies within the range of the finer panel's cells below it.

    An index is a weighted mean of its parts, so a value outside their range is an error or a sign of
    parts that were not reported. Finer panels start later, so the history before them is not read.
    """
    code_length = length("division")
    ranges = (
        aggregate_monthly_cells(fine.filter(code_length > 0))
        .groupBy("state", left("division", code_length - 1).alias("code"), "month")
        .agg(
            count("*").alias("children"),
            F.min("index_value").alias("min_child"),
            F.max("index_value").alias("max_child"),
        )
    )
    first_month = fine.select(month_start(F.min("date"))).scalar()
    return (
        aggregate_monthly_cells(coarse.filter(col("date") >= first_month))
        .withColumnRenamed("division", "code")
        .join(ranges, ["state", "code", "month"])
        .withColumn(
            "within_range",
            col("index_value").between(col("min_child"), col("max_child")),
        )
    )
