"""DuckDB reference SQL for the queries in ``quality``."""

from pricemill.plans.marts_sql import (
    INFLATION_BY_CATEGORY,
    INFLATION_BY_STATE,
    STATE_COMPARISON,
)
from pricemill.plans.shared_sql import (
    CELL_CHANGES_CTE,
    CELLS_CTE,
    LATEST_MONTH,
    PANEL_CTE,
    STAGED_CTE,
    cells_sql,
    round_sql,
)


def _count_overflows_sql(*columns: str) -> str:
    """Build an expression that counts rows in which any of ``columns`` overflows decimal(10,4)."""
    return f"count(*) FILTER ({' OR '.join(f'abs({round_sql(column, 4)}) >= 1e6' for column in columns)})"


def _count_duplicates_sql(*key_columns: str) -> str:
    """Build an expression that counts rows beyond the first per key, ignoring keys that contain a null."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"count(*) FILTER ({key_not_null}) - count(DISTINCT row({', '.join(key_columns)})) FILTER ({key_not_null})"


def _unpivot_rules_sql(table_name: str, counts_query: str) -> str:
    """Build a query that unpivots the single-row ``counts_query`` into one row per rule."""
    unpivot_query = (
        f"UNPIVOT ({counts_query}) ON COLUMNS(*) INTO NAME rule VALUE violations"
    )
    return f"SELECT '{table_name}' AS table_name, * FROM ({unpivot_query})"


EXACT_COVERAGE = """
SELECT granularity, year(date)::INTEGER AS year, count(*) AS row_count, count(DISTINCT state) AS states,
    count(DISTINCT (state, division)) FILTER (state IS NOT NULL AND division IS NOT NULL) AS series
FROM (
    SELECT '2d' AS granularity, * FROM cpi_data
    UNION ALL SELECT '3d', * FROM cpi_data_3d
    UNION ALL SELECT '4d', * FROM cpi_data_4d)
WHERE date IS NOT NULL GROUP BY granularity, ROLLUP (year)
"""

NULL_PROFILE = f"""
WITH {PANEL_CTE}
SELECT *, null_count > 0 AS warn FROM (
    SELECT unnest(['state', 'date', 'division', 'index']) AS column_name,
        count(*) - unnest([count(state), count(date), count(division), count(index)]) AS null_count,
        count(*) AS total_rows
    FROM panel)
"""

STAGING_CHECKS = f"""
WITH {STAGED_CTE}
SELECT (SELECT count(*) FROM panel) AS raw_count, count(*) AS staging_count,
    count(*) = (SELECT count(*) FROM panel) AS counts_match,
    count(*) - count(state) AS null_state, count(*) - count(date) AS null_date,
    count(*) - count(index_value) AS null_index, null_state + null_date + null_index > 0 AS has_nulls
FROM staged
"""

_STAGED_PANEL_RULES = f"""
WITH {STAGED_CTE}
SELECT count(*) - count(state) AS null_state, count(*) - count(date) AS null_date,
    count(*) - count(division) AS null_division, count(*) - count(index_value) AS null_index,
    count(*) FILTER (length(state) > 100) AS long_state, count(*) FILTER (length(division) > 10) AS long_division,
    count(*) FILTER (length(category_name) > 200) AS long_name,
    {_count_overflows_sql("index_value")} AS index_range, {_count_duplicates_sql("state", "date", "division")} AS repeated_key
FROM staged
"""

_STAGED_CATEGORY_RULES = f"""
SELECT count(*) - count(division) AS null_division, count(*) FILTER (length(division) > 10) AS long_division,
    count(*) FILTER (length(desc_en) > 200 OR length(desc_bm) > 200) AS long_name,
    {_count_duplicates_sql("division")} AS repeated_key
FROM categories WHERE digits = 2
"""

STAGING_VIOLATIONS = f"""
{_unpivot_rules_sql("cpi_monthly", _STAGED_PANEL_RULES)}
UNION ALL {_unpivot_rules_sql("categories", _STAGED_CATEGORY_RULES)}
"""

_STATE_MART_RULES = f"""
SELECT count(*) - count(state) AS null_state, count(*) FILTER (length(state) > 100) AS long_state,
    count(*) - count(date) AS null_date, count(*) - count(index_value) AS null_index,
    {_count_overflows_sql("index_value")} AS index_range, {_count_overflows_sql("mom_change")} AS mom_change_range,
    {_count_overflows_sql("yoy_change")} AS yoy_change_range, {_count_overflows_sql("inflation_rate")} AS inflation_rate_range,
    {_count_duplicates_sql("state", "date")} AS repeated_key
FROM ({INFLATION_BY_STATE})
"""

_CATEGORY_MART_RULES = f"""
SELECT count(*) - count(date) AS null_date, count(*) - count(division) AS null_division,
    count(*) FILTER (length(division) > 10) AS long_division,
    count(*) FILTER (length(category_name) > 200) AS long_name, count(*) - count(avg_index) AS null_index,
    {_count_overflows_sql("avg_index")} AS index_range, {_count_overflows_sql("mom_change")} AS mom_change_range,
    {_count_overflows_sql("yoy_change")} AS yoy_change_range, {_count_duplicates_sql("date", "division")} AS repeated_key
FROM ({INFLATION_BY_CATEGORY})
"""

_COMPARISON_MART_RULES = f"""
SELECT count(*) - count(state) AS null_state, count(*) FILTER (length(state) > 100) AS long_state,
    count(*) - count(latest_date) AS null_date, count(*) - count(overall_cpi) AS null_index,
    {_count_overflows_sql("overall_cpi", "food_cpi", "housing_cpi", "transport_cpi")} AS index_range,
    {_count_overflows_sql("pct_vs_cheapest")} AS pct_vs_cheapest_range,
    count(*) FILTER (length(region) > 50) AS long_region, {_count_duplicates_sql("state")} AS repeated_key
FROM ({STATE_COMPARISON})
"""

MART_VIOLATIONS = f"""
{_unpivot_rules_sql("inflation_by_state", _STATE_MART_RULES)}
UNION ALL {_unpivot_rules_sql("inflation_by_category", _CATEGORY_MART_RULES)}
UNION ALL {_unpivot_rules_sql("state_comparison", _COMPARISON_MART_RULES)}
"""

# Excludes the surrogate key and creation timestamp, which differ between runs.
CONFORMED_PANEL = f"""
WITH {STAGED_CTE},
typed AS (
    SELECT * REPLACE (try_cast(round(try_cast(index_value AS DECIMAL(38, 10)), 4) AS DECIMAL(10, 4)) AS index_value)
    FROM staged)
SELECT * FROM typed
WHERE date IS NOT NULL AND index_value IS NOT NULL
    AND length(state) <= 100 AND length(division) <= 10 AND length(category_name) <= 200
QUALIFY row_number() OVER (PARTITION BY state, date, division ORDER BY index_value DESC, category_name) = 1
"""

DUPLICATE_KEYS = f"""
WITH {PANEL_CTE}
SELECT state, date, division, count(*) AS copies,
    count(DISTINCT index) + (count(index) < count(*))::BIGINT AS distinct_values,
    min(index) AS min_index, max(index) AS max_index, distinct_values > 1 AS conflicting
FROM panel WHERE state IS NOT NULL AND date IS NOT NULL AND division IS NOT NULL
GROUP BY state, date, division HAVING count(*) > 1
"""

UNMATCHED_KEYS = """
WITH known (field, value) AS (
    SELECT 'state', state_name FROM states
    UNION SELECT 'division', division FROM categories WHERE digits = 2
    UNION VALUES ('state', 'National'), ('division', 'overall')),
used (field, value, row_count) AS (
    SELECT 'state', state, count(*) FROM cpi_data GROUP BY state
    UNION ALL SELECT 'division', division, count(*) FROM cpi_data GROUP BY division)
SELECT *, (
    SELECT min(k.value) FROM known k
    WHERE k.field = used.field AND lower(trim(k.value, ' ')) = lower(trim(used.value, ' '))) AS suggestion
FROM used ANTI JOIN known USING (field, value) WHERE value IS NOT NULL
"""

SERIES_GAPS = f"""
WITH {CELLS_CTE},
steps AS (SELECT *, lag(month) OVER (PARTITION BY state, division ORDER BY month) AS previous FROM cells)
SELECT state, division, (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
    (month - INTERVAL 1 MONTH)::DATE AS gap_end, (date_diff('month', previous, month) - 1)::INTEGER AS missing_months
FROM steps WHERE missing_months > 0
"""

LAG_ERRORS = """
WITH months AS (SELECT state, date, year(date) * 12 + month(date) AS m FROM cpi_data WHERE division = 'overall'),
compared AS (
    SELECT state, date,
        row_number() OVER series > 1 AND (m - lag(m, 1) OVER series) IS DISTINCT FROM 1 AS bad_mom,
        row_number() OVER series > 12 AND (m - lag(m, 12) OVER series) IS DISTINCT FROM 12 AS bad_yoy
    FROM months WINDOW series AS (PARTITION BY state ORDER BY date NULLS LAST))
SELECT state, count(*) AS mart_rows, count(*) FILTER (bad_mom) AS wrong_mom,
    count(*) FILTER (bad_yoy) AS wrong_yoy, min(date) FILTER (bad_mom OR bad_yoy) AS first_wrong_date
FROM compared GROUP BY state
"""

STATE_FRESHNESS = f"""
WITH {PANEL_CTE},
reported AS (
    SELECT state, max(date) AS last_date FROM panel WHERE division = 'overall' AND index IS NOT NULL GROUP BY state)
SELECT state_name AS state, region, last_date,
    date_diff('month', last_date, {LATEST_MONTH})::INTEGER AS months_behind,
    CASE WHEN last_date IS NULL THEN 'never' WHEN last_date >= {LATEST_MONTH} THEN 'current' ELSE 'late' END
        AS status
FROM states LEFT JOIN reported ON reported.state = state_name
"""

INDEX_OUTLIERS = f"""
WITH {CELL_CHANGES_CTE},
centred AS (
    SELECT *, mom_change - median(mom_change) OVER (PARTITION BY state, division) AS distance
    FROM changes WHERE mom_change IS NOT NULL),
spread AS (
    SELECT state, division, median(abs(distance)) AS deviation FROM centred
    GROUP BY ALL HAVING count(*) >= 12 AND deviation >= 1e-6)
SELECT state, division, month, index_value, mom_change, 0.6745 * distance / deviation AS score
FROM centred JOIN spread USING (state, division) WHERE abs(score) > 3.5
"""

HIERARCHY_CONSISTENCY = f"""
WITH cells AS (
    SELECT 2 AS digits, * FROM {cells_sql("cpi_data")}
    UNION ALL SELECT 3, * FROM {cells_sql("cpi_data_3d")}
    UNION ALL SELECT 4, * FROM {cells_sql("cpi_data_4d")})
SELECT *, index_value BETWEEN min_child AND max_child AS within_range FROM (
    SELECT p.digits, p.state, p.division AS code, p.month, p.index_value,
        count(*) AS children, min(c.index_value) AS min_child, max(c.index_value) AS max_child
    FROM cells p JOIN cells c ON c.digits = p.digits + 1 AND c.state = p.state AND c.month = p.month
        AND starts_with(c.division, p.division) AND length(c.division) = length(p.division) + 1
    GROUP BY ALL)
"""
