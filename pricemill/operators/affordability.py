"""Real household income and affordability, based on state price levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, max_by, struct, year

from pricemill.functions.dates import month_start
from pricemill.functions.numeric import is_finite, nan_to_null
from pricemill.operators.joins import join_lookup
from pricemill.operators.order_statistics import summarize_with_median, with_rank
from pricemill.operators.panel import all_not_null
from pricemill.session import checkpoint

# Real median incomes that are equal when rounded to this many decimals share a rank.
_RANK_DECIMALS = 6


def get_prices_as_of(state_months: DataFrame, headline: DataFrame) -> DataFrame:
    """Return the latest headline cell as of each distinct ``state`` and ``month`` in ``state_months``.

    The as-of join unions requests with prices and forward-fills per state. The number of calendar months
    bounds the size of each window partition.
    """
    requests = state_months.select("state", "month").distinct()
    prices = headline.select(
        "state", "month", struct("month", "index_value").alias("price")
    )
    state_window = Window.partitionBy("state").orderBy("month")
    return (
        requests.unionByName(prices, allowMissingColumns=True)
        .withColumn("known", last("price", ignorenulls=True).over(state_window))
        .filter(col("price").isNull())
        .select(
            "state",
            "month",
            col("known.month").alias("price_month"),
            "known.index_value",
        )
    )


def real_income(households: DataFrame, headline: DataFrame) -> DataFrame:
    """Deflate household income to base-year prices using the state's headline index as of the survey month."""
    with_month = households.withColumn("month", month_start("survey_date"))
    with_prices = join_lookup(
        with_month, get_prices_as_of(with_month, headline), ["state", "month"]
    )
    real_income = nan_to_null(col("monthly_income")) * 100 / col("index_value")
    return with_prices.select(
        "household_id", "price_month", "index_value", real_income.alias("real_income")
    )


def compute_affordability_by_state(
    households: DataFrame, headline: DataFrame
) -> DataFrame:
    """Rank states within each year by median income, deflated by the year's last price level."""
    keys = ["state", "year"]
    is_valid = all_not_null(["state", "survey_date"]) & is_finite(col("monthly_income"))
    incomes = households.filter(is_valid).withColumn("year", year("survey_date"))
    medians = summarize_with_median(
        incomes, keys, "monthly_income", "median_income", count("*").alias("households")
    )
    prices = headline.groupBy("state", year("month").alias("year")).agg(
        max_by("index_value", "month").alias("price_level")
    )
    real_median = col("median_income") * 100 / col("price_level")
    real_incomes = checkpoint(
        medians.join(prices, keys).withColumn("real_median_income", real_median)
    )
    return with_rank(
        real_incomes,
        ["year"],
        F.round("real_median_income", _RANK_DECIMALS),
        "rank_affordable",
    )
