"""DuckDB reference SQL for the queries in ``reports``. Sorted reports specify their full sort order."""

from pricemill.plans.shared_sql import (
    CATEGORY_MART_CTE,
    COMPARISON_CTE,
    PANEL_CTE,
    STATE_MART_CTE,
    pct_change_sql,
    round_sql,
)

_LATEST_HEADLINES_CTE = f"""{PANEL_CTE},
latest AS (SELECT * FROM panel QUALIFY date = max(date) OVER () AND division = 'overall')"""

_LATEST_STATES_CTE = f"{STATE_MART_CTE}, latest AS (SELECT * FROM state_mart QUALIFY date = max(date) OVER ())"

_LATEST_CATEGORIES_CTE = f"{CATEGORY_MART_CTE}, latest AS (FROM category_mart QUALIFY date = max(date) OVER ())"

DATASET_SUMMARY = """
SELECT * FROM (
    SELECT count(*), min(date), max(date), count(DISTINCT state), count(DISTINCT division) FROM cpi_data
) AS summary (total_records, earliest_date, latest_date, num_states, num_divisions)
"""

NATIONAL_LATEST = f"""
WITH {PANEL_CTE}, nation_wide AS (SELECT * FROM panel WHERE state = 'National' AND division = 'overall')
SELECT max(index) AS national_cpi FROM nation_wide WHERE date = (SELECT max(date) FROM nation_wide)
"""

PRICE_GAP = f"""
WITH {_LATEST_HEADLINES_CTE}
SELECT avg(index) AS mean_index, count(*) AS n_states,
    first(state ORDER BY index DESC, state) AS highest_state, max(index) AS highest_index,
    first(state ORDER BY index, state) AS lowest_state, min(index) AS lowest_index,
    max(index) - min(index) AS gap_points, {pct_change_sql("max(index)", "min(index)")} AS gap_pct
FROM latest WHERE state <> 'National' AND index IS NOT NULL
"""

HEADLINE_FIGURES = f"""
SELECT ({NATIONAL_LATEST}) AS national_cpi, * EXCLUDE (n_states),
    printf('%.1f%%', {round_sql("gap_pct", 1)}) AS gap_text
FROM ({PRICE_GAP})
"""

LATEST_INDEX_BY_STATE = f"""
WITH {_LATEST_HEADLINES_CTE}
SELECT state, date, index AS cpi_index FROM latest ORDER BY index DESC NULLS FIRST, state NULLS FIRST
"""

DISTINCT_DIVISIONS = "SELECT division FROM cpi_data GROUP BY ALL HAVING division <> 'overall' ORDER BY ALL"

NATIONAL_TREND = f"""
WITH {PANEL_CTE}
SELECT date, index FROM panel WHERE state = 'National' AND division = 'overall'
ORDER BY date NULLS LAST, index NULLS FIRST
"""

LATEST_STATE_LEVELS = f"""
WITH {_LATEST_HEADLINES_CTE}
SELECT state, index, coalesce(index > 135, false) AS above_threshold, avg(index) OVER () AS mean_index
FROM latest WHERE state <> 'National' ORDER BY index DESC NULLS FIRST, state
"""

LATEST_INFLATION_BY_STATE = f"""
WITH {_LATEST_STATES_CTE}
SELECT state, date, index_value AS cpi, {round_sql("mom_change")} AS mom_pct, {round_sql("yoy_change")} AS yoy_pct
FROM latest ORDER BY yoy_change DESC NULLS LAST, state NULLS FIRST, cpi NULLS FIRST, mom_change NULLS FIRST
"""

STATE_INFLATION_RATES = f"""
WITH {_LATEST_STATES_CTE}
SELECT state, {round_sql("yoy_change")} AS inflation_rate
FROM latest ORDER BY yoy_change DESC NULLS FIRST, state NULLS FIRST
"""

TOP_INFLATION_STATES = f"""
WITH {_LATEST_STATES_CTE}
SELECT state, {round_sql("yoy_change")} AS inflation_rate_pct
FROM latest WHERE yoy_change IS NOT NULL ORDER BY yoy_change DESC, state NULLS LAST LIMIT 5
"""

INFLATION_TREND = f"""
WITH {STATE_MART_CTE}
SELECT state, date, inflation_rate FROM state_mart
WHERE state = 'National' OR state IN (SELECT state_name FROM states WHERE region = 'Midvale')
ORDER BY state, date NULLS LAST, inflation_rate NULLS FIRST
"""

LATEST_INFLATION_BY_CATEGORY = f"""
WITH {_LATEST_CATEGORIES_CTE}
SELECT category_name, {round_sql("avg_index")} AS avg_cpi,
    {round_sql("mom_change")} AS mom_pct, {round_sql("yoy_change")} AS yoy_pct
FROM latest ORDER BY yoy_change DESC NULLS LAST, division, category_name
"""

TOP_INFLATING_CATEGORIES = f"""
WITH {_LATEST_CATEGORIES_CTE}
SELECT category_name, {round_sql("yoy_change")} AS yoy_inflation
FROM latest ORDER BY yoy_change DESC NULLS FIRST, division, category_name LIMIT 5
"""

STATE_RANKINGS = f"""
WITH {COMPARISON_CTE}
SELECT rank_overall, state, {round_sql("overall_cpi")} AS cpi,
    {round_sql("pct_vs_cheapest")} AS pct_above_cheapest, region
FROM comparison ORDER BY rank_overall, state NULLS FIRST
"""

STATE_PRICE_COMPARISON = f"""
WITH {COMPARISON_CTE}
SELECT state, {round_sql("overall_cpi")} AS cpi, {round_sql("pct_vs_cheapest")} AS pct_above_cheapest, region
FROM comparison ORDER BY overall_cpi DESC NULLS FIRST, state NULLS FIRST
"""

CATEGORY_DEFINITIONS = """
SELECT division, desc_en FROM categories WHERE digits = 2 ORDER BY division NULLS LAST, desc_en NULLS LAST LIMIT 15
"""
