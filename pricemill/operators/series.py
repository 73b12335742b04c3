"""Time series analyses per state and division. All take monthly cells and need no shuffle if partitioned by series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lead,
    lit,
    median,
    month,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from pricemill.conventions import SERIES_KEY
from pricemill.functions.dates import month_number
from pricemill.functions.numeric import pct_change
from pricemill.operators.cells import (
    monthly_window,
    with_calendar_changes,
    with_calendar_lag,
)

# Scale factor and conventional threshold for the modified z-score of Iglewicz and Hoaglin (1993).
_NORMAL_QUARTILE = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5

# Series with fewer changes or less variation have no reliable baseline for outlier detection.
_MIN_CHANGES = 12
_MIN_DEVIATION = 1e-6


def find_series_gaps(cells: DataFrame) -> DataFrame:
    """Return each range of missing months between consecutive cells of a series."""
    with_next_month_df = cells.withColumn(
        "next_month", lead("month").over(monthly_window())
    )
    return with_next_month_df.select(
        *SERIES_KEY,
        add_months("month", 1).alias("gap_start"),
        add_months("next_month", -1).alias("gap_end"),
        (month_number("next_month") - month_number("month") - 1).alias(
            "missing_months"
        ),
    ).filter(col("missing_months") > 0)


def fill_missing_months(cells: DataFrame) -> DataFrame:
    """Forward-fill missing months between the first and last cell of each series."""
    fill_end_month = coalesce(
        add_months(lead("month").over(monthly_window()), -1), "month"
    )
    fill_ranges_df = cells.withColumn(
        "carried", month_number(fill_end_month) - month_number("month")
    )
    return fill_ranges_df.withColumn(
        "age", explode(sequence(lit(0), "carried"))
    ).select(
        *SERIES_KEY,
        add_months("month", "age").alias("month"),
        "index_value",
        col("month").alias("source_month"),
        (col("age") > 0).alias("filled"),
    )


def compute_annual_inflation(cells: DataFrame) -> DataFrame:
    """Compute the annual mean index, and its year-over-year change where both years have all 12 months."""
    grouped_by_year = cells.groupBy(*SERIES_KEY, year("month").alias("year"))
    yearly_df = grouped_by_year.agg(
        count("*").alias("n_months"), avg("index_value").alias("avg_index")
    )
    full_year_avg = when(col("n_months") == 12, col("avg_index"))
    prior_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_df.withColumn(
        "annual_change",
        pct_change(full_year_avg, first(full_year_avg).over(prior_year_window)),
    )


def rebase(cells: DataFrame, base_year: int) -> DataFrame:
    """Rescale each series to average 100 over ``base_year``; null for series with no data in that year."""
    series_window = Window.partitionBy(*SERIES_KEY)
    base_year_value = when(year("month") == base_year, col("index_value"))
    return cells.withColumns(
        {
            "base_months": count(base_year_value).over(series_window),
            "rebased_index": 100
            * col("index_value")
            / avg(base_year_value).over(series_window),
        }
    )


def find_deflation_spells(cells: DataFrame, current_month: Column) -> DataFrame:
    """Find runs of consecutive months in which the index is lower than a year earlier.

    A spell that ends at ``current_month`` is flagged as ``ongoing``.
    """
    lagged_df = with_calendar_lag(cells, SERIES_KEY, "index_value", {"year_before": 12})
    deflation_df = lagged_df.filter(col("index_value") < col("year_before"))
    # Gaps and islands: month number minus row number is constant within a run, so it identifies the run.
    spells_df = deflation_df.withColumn(
        "spell", month_number("month") - row_number().over(monthly_window())
    )
    return (
        spells_df.groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            count("*").alias("n_months"),
            F.min(pct_change(col("index_value"), col("year_before"))).alias(
                "lowest_yoy"
            ),
        )
        .withColumn("ongoing", col("end_month") == current_month)
        .drop("spell")
    )


def find_index_outliers(
    cells: DataFrame, limit: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Find month-over-month changes that are outliers within their series, such as misplaced decimal points.

    Scores use the series' median and median absolute deviation (MAD), which are robust to outliers.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    changes_df = with_calendar_changes(cells).filter(col("mom_change").isNotNull())
    centred_df = changes_df.withColumns(
        {
            "distance": col("mom_change") - median("mom_change").over(series_window),
            "changes": count("*").over(series_window),
        }
    )
    return (
        centred_df.withColumn(
            "deviation", median(F.abs("distance")).over(series_window)
        )
        .withColumn(
            "score", try_divide(_NORMAL_QUARTILE * col("distance"), "deviation")
        )
        .filter((col("changes") >= _MIN_CHANGES) & (col("deviation") >= _MIN_DEVIATION))
        .filter(F.abs("score") > limit)
        .select(*SERIES_KEY, "month", "index_value", "mom_change", "score")
    )


def compute_seasonal_adjustment(cells: DataFrame) -> DataFrame:
    """Seasonally adjust each series using classical multiplicative decomposition.

    The trend is a centred 2x12 moving average and requires all 13 months of its window. The seasonal
    factor is the median ratio of index to trend for each calendar month.
    """
    series_window = monthly_window()
    has_full_window = lead("month", 6).over(series_window) == add_months(
        lag("month", 6).over(series_window), 12
    )
    endpoint_sum = lag("index_value", 6).over(series_window) + lead(
        "index_value", 6
    ).over(series_window)
    interior_sum = F.sum("index_value").over(series_window.rowsBetween(-5, 5))
    calendar_month_window = Window.partitionBy(*SERIES_KEY, month("month"))
    return (
        cells.withColumn(
            "trend", when(has_full_window, endpoint_sum / 24 + interior_sum / 12)
        )
        .withColumn(
            "seasonal_factor",
            median(try_divide("index_value", "trend")).over(calendar_month_window),
        )
        .withColumn("adjusted_index", try_divide("index_value", "seasonal_factor"))
    )
