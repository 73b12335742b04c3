"""DuckDB reference SQL for the queries in ``analytics``."""

from pricemill.plans.marts_sql import INFLATION_BY_STATE_CATEGORY
from pricemill.plans.quality_sql import INDEX_OUTLIERS, SERIES_GAPS
from pricemill.plans.shared_sql import (
    CELL_CHANGES_CTE,
    CELLS_CTE,
    LATEST_MONTH,
    pct_change_sql,
)

_HEADLINE_CTE = f"{CELLS_CTE}, headline AS (SELECT state, month, index_value FROM cells WHERE division = 'overall')"

ANNUAL_INFLATION = f"""
WITH {CELLS_CTE},
years AS (
    SELECT state, division, year(month)::INTEGER AS year, count(*) AS n_months, avg(index_value) AS avg_index
    FROM cells GROUP BY ALL)
SELECT y.*, CASE WHEN y.n_months = 12 AND p.n_months = 12 THEN {pct_change_sql("y.avg_index", "p.avg_index")} END
    AS annual_change
FROM years y LEFT JOIN years p ON p.state = y.state AND p.division = y.division AND p.year = y.year - 1
"""

DEFLATION_SPELLS = f"""
WITH {CELL_CHANGES_CTE},
falling AS (
    SELECT *, lag(month) OVER (PARTITION BY state, division ORDER BY month) + INTERVAL 1 MONTH = month AS goes_on
    FROM changes WHERE index_value < year_before),
spells AS (
    SELECT *, max(if(goes_on, NULL, month)) OVER (PARTITION BY state, division ORDER BY month) AS start_month
    FROM falling)
SELECT state, division, start_month, max(month) AS end_month, count(*) AS n_months,
    min(yoy_change) AS lowest_yoy, max(month) = {LATEST_MONTH} AS ongoing
FROM spells GROUP BY state, division, start_month
"""

REBASED_INDEX = f"""
WITH {CELLS_CTE},
base AS (
    SELECT state, division, count(*) AS months, avg(index_value) AS level
    FROM cells WHERE year(month) = 2024 GROUP BY ALL)
SELECT cells.*, coalesce(months, 0) AS base_months, 100 * index_value / level AS rebased_index
FROM cells LEFT JOIN base USING (state, division)
"""

FILLED_MONTHS = f"""
WITH {CELLS_CTE},
calendar AS (
    SELECT state, division, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM cells GROUP BY state, division)
SELECT m.*, c.index_value, c.month AS source_month, c.month <> m.month AS filled
FROM calendar m ASOF JOIN cells c ON c.state = m.state AND c.division = m.division AND c.month <= m.month
"""

SEASONAL_ADJUSTMENT = f"""
WITH {CELLS_CTE},
trends AS (
    SELECT c.state, c.division, c.month, c.index_value, CASE WHEN count(*) = 13
        THEN sum(n.index_value / if(abs(date_diff('month', c.month, n.month)) = 6, 24, 12)) END AS trend
    FROM cells c JOIN cells n
        ON n.state = c.state AND n.division = c.division AND abs(date_diff('month', c.month, n.month)) <= 6
    GROUP BY ALL)
SELECT *, median(index_value / trend) OVER (PARTITION BY state, division, month(month)) AS seasonal_factor,
    index_value / seasonal_factor AS adjusted_index
FROM trends
"""

SMOOTHED_TREND = f"""
WITH RECURSIVE {CELLS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY state, division ORDER BY month) AS place FROM cells),
smoothed AS (
    SELECT *, index_value AS level, 0::DOUBLE AS slope FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, 0.5 * n.index_value + 0.5 * (s.level + date_diff('month', s.month, n.month) * s.slope) AS new_level,
        0.1 * (new_level - s.level) / date_diff('month', s.month, n.month) + 0.9 * s.slope
    FROM smoothed s JOIN numbered n ON n.state = s.state AND n.division = s.division AND n.place = s.place + 1)
SELECT state, division, month, index_value, level, level + slope AS next_index FROM smoothed
"""

SERIES_TABLES = {
    "staging.cpi_cells": f"WITH {CELLS_CTE} SELECT * FROM cells",
    "mart.inflation_by_state_category": INFLATION_BY_STATE_CATEGORY,
    "mart.annual_inflation": ANNUAL_INFLATION,
    "mart.deflation_spells": DEFLATION_SPELLS,
    "mart.rebased_index": REBASED_INDEX,
    "mart.filled_months": FILLED_MONTHS,
    "mart.seasonal_adjustment": SEASONAL_ADJUSTMENT,
    "mart.smoothed_trend": SMOOTHED_TREND,
    "mart.series_gaps": SERIES_GAPS,
    "mart.index_outliers": INDEX_OUTLIERS,
}

SERIES_TABLE_SIZES = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({sql})"
    for table, sql in SERIES_TABLES.items()
)

INFLATION_BY_REGION = f"""
WITH {CELLS_CTE},
means AS (
    SELECT region, division, month, count(*) AS n_states, avg(index_value) AS avg_index
    FROM cells LEFT JOIN states ON state_name = state WHERE state <> 'National' GROUP BY ALL)
SELECT r.*, {pct_change_sql("r.avg_index", "m.avg_index")} AS mom_change,
    {pct_change_sql("r.avg_index", "y.avg_index")} AS yoy_change
FROM means r
LEFT JOIN means m
    ON m.region IS NOT DISTINCT FROM r.region AND m.division = r.division AND m.month = r.month - INTERVAL 1 MONTH
LEFT JOIN means y
    ON y.region IS NOT DISTINCT FROM r.region AND y.division = r.division AND y.month = r.month - INTERVAL 1 YEAR
"""

INFLATION_VS_NATIONAL = f"""
WITH {CELL_CHANGES_CTE}
SELECT s.state, s.division, s.month, s.yoy_change, n.yoy_change AS national_yoy,
    s.yoy_change - n.yoy_change AS excess_points
FROM changes s LEFT JOIN changes n ON n.state = 'National' AND n.division = s.division AND n.month = s.month
WHERE s.state <> 'National' AND s.yoy_change IS NOT NULL
"""

# Inflation rates in ascending order, used to validate the approximate quantiles.
SORTED_INFLATION_RATES = f"""
WITH {CELL_CHANGES_CTE}
SELECT division, month, list(yoy_change ORDER BY yoy_change) AS rates
FROM changes WHERE state <> 'National' AND yoy_change IS NOT NULL GROUP BY ALL
"""

PRICE_GAP_HISTORY = f"""
WITH {CELLS_CTE}
SELECT division, month, count(*) AS n_states,
    first(state ORDER BY index_value DESC, state) AS highest_state, max(index_value) AS highest_index,
    first(state ORDER BY index_value, state) AS lowest_state, min(index_value) AS lowest_index,
    highest_index - lowest_index AS gap_points, {pct_change_sql("highest_index", "lowest_index")} AS gap_pct,
    median(index_value) AS median_index
FROM cells WHERE state <> 'National' GROUP BY division, month
"""

STATE_RANK_HISTORY = f"""
WITH {_HEADLINE_CTE},
ranks AS (
    SELECT state, month, index_value AS overall_cpi,
        rank() OVER (PARTITION BY month ORDER BY index_value DESC) AS rank_overall,
        {pct_change_sql("index_value", "min(index_value) OVER (PARTITION BY month)")} AS pct_vs_cheapest
    FROM headline)
SELECT r.*, y.rank_overall - r.rank_overall AS rank_change
FROM ranks r LEFT JOIN ranks y ON y.state = r.state AND y.month = r.month - INTERVAL 1 YEAR
"""

TOP_CATEGORIES_PER_STATE = f"""
WITH {CELL_CHANGES_CTE}
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY yoy_change DESC, division))::INTEGER AS place,
    division,
    (SELECT min(desc_en) FROM categories c WHERE digits = 2 AND c.division = changes.division) AS category_name,
    yoy_change
FROM changes WHERE month = {LATEST_MONTH} AND division <> 'overall' AND yoy_change IS NOT NULL
QUALIFY place <= 5
"""

REAL_HOUSEHOLD_INCOME = f"""
WITH {_HEADLINE_CTE}
SELECT household_id, c.month AS price_month, c.index_value,
    CASE WHEN NOT isnan(monthly_income) THEN monthly_income * 100 / c.index_value END AS real_income
FROM household_income h LEFT JOIN headline c ON c.state = h.state AND c.month <= h.survey_date
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY c.month DESC) = 1
"""

AFFORDABILITY_BY_STATE = f"""
WITH {_HEADLINE_CTE},
incomes AS (
    SELECT state, year(survey_date)::INTEGER AS year, count(*) AS households,
        median(monthly_income) AS median_income
    FROM household_income WHERE isfinite(monthly_income) GROUP BY ALL),
prices AS (
    SELECT state, year(month)::INTEGER AS year, last(index_value ORDER BY month) AS price_level
    FROM headline GROUP BY ALL)
SELECT *, median_income * 100 / price_level AS real_median_income,
    rank() OVER (PARTITION BY year ORDER BY round(real_median_income, 6) DESC) AS rank_affordable
FROM incomes JOIN prices USING (state, year)
"""
