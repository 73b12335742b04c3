"""DuckDB reference SQL for the queries in ``layers``."""

from pricemill.plans.shared_sql import (
    CATEGORY_MEANS_CTE,
    LATEST_LEVELS_CTE,
    MERGED_CTE,
    STAGED_CTE,
    lag_changes_sql,
    staged_panel_sql,
)

INITIAL_CATALOG = """
SELECT layer, table_name, column_names,
    CASE table_name WHEN 'load_metadata' THEN 1 WHEN 'states' THEN (SELECT count(*) FROM states) ELSE 0 END
        AS row_count
FROM (VALUES
    ('raw', 'load_metadata',
        'load_id, table_name, load_timestamp, records_loaded, load_status, error_message, source_file'),
    ('staging', 'cpi_monthly', 'id, state, date, division, category_name, index_value, created_at'),
    ('staging', 'categories', 'division, category_name_en, category_name_bm, category_level'),
    ('staging', 'states', 'state_code, state_name, region'),
    ('mart', 'inflation_by_state',
        'id, state, date, index_value, mom_change, yoy_change, inflation_rate, created_at'),
    ('mart', 'inflation_by_category',
        'id, date, division, category_name, avg_index, mom_change, yoy_change, created_at'),
    ('mart', 'state_comparison',
        'state, latest_date, overall_cpi, food_cpi, housing_cpi, transport_cpi, rank_overall, '
        || 'pct_vs_cheapest, region, created_at')
) AS declared (layer, table_name, column_names)
"""

STAGED_CATEGORIES = """
SELECT * FROM (SELECT division, desc_en, desc_bm, digits FROM categories WHERE digits = 2)
    AS entries (division, category_name_en, category_name_bm, category_level)
"""

STAGED_PANEL = f"WITH {STAGED_CTE} SELECT * FROM staged"

MART_CONTROL_TOTALS = f"""
WITH {CATEGORY_MEANS_CTE}, {LATEST_LEVELS_CTE}
SELECT mart, date, count(*) AS row_count, sum(level) AS level_sum
FROM (
    SELECT 'inflation_by_state' AS mart, date, index_value AS level FROM staged WHERE division = 'overall'
    UNION ALL SELECT 'inflation_by_category', date, avg_index FROM means
    UNION ALL SELECT 'state_comparison', latest_date, overall_cpi FROM levels)
GROUP BY ALL
"""

REFRESH_OUTPUTS = f"""
WITH {CATEGORY_MEANS_CTE}, {LATEST_LEVELS_CTE}
SELECT unnest(['raw.cpi_data', 'backup.cpi']) AS output_name, count(*) AS row_count, max(date) AS latest_date
    FROM panel
UNION ALL SELECT unnest(['raw.categories', 'backup.categories']), count(*), NULL FROM categories
UNION ALL SELECT 'staging.categories', count(*), NULL FROM categories WHERE digits = 2
UNION ALL SELECT 'staging.cpi_monthly', count(*), max(date) FROM staged
UNION ALL SELECT 'mart.inflation_by_state', count(*), max(date) FROM staged WHERE division = 'overall'
UNION ALL SELECT 'mart.inflation_by_category', count(*), max(date) FROM means
UNION ALL SELECT 'mart.state_comparison', count(*), max(latest_date) FROM levels
"""

WAREHOUSE_VALIDATION = f"""
WITH outputs AS ({REFRESH_OUTPUTS})
SELECT output_name AS table_name, row_count, format('{{:,}}', row_count) AS row_count_text,
    (SELECT max(date) FROM cpi_data WHERE division = 'overall') AS latest_mart_date
FROM outputs WHERE output_name NOT LIKE 'backup.%' AND output_name <> 'staging.categories'
"""

LOOKUP_TOTALS = f"""
WITH {STAGED_CTE}
SELECT lookup, division, count(*) AS row_count, sum(index_value) AS index_sum
FROM (
    SELECT 'date' AS lookup, * FROM staged WHERE year(date) = 2025
    UNION ALL SELECT 'state', * FROM staged WHERE state = 'National'
    UNION ALL SELECT 'division', * FROM staged WHERE division = '01')
GROUP BY ALL
"""

MERGED_CONTROL_TOTALS = f"""
WITH {MERGED_CTE}, staged AS {staged_panel_sql("merged")}
SELECT mart, date, count(*) AS row_count, sum(level) AS level_sum
FROM (
    SELECT 'inflation_by_state' AS mart, date, index_value AS level FROM staged WHERE division = 'overall'
    UNION ALL SELECT 'inflation_by_category', date, avg(index_value) FROM staged WHERE division <> 'overall'
        GROUP BY date, division, category_name
    UNION ALL SELECT 'state_comparison', date, max(index_value) FILTER (division = 'overall') FROM staged
        WHERE date = (SELECT max(date) FROM staged) GROUP BY state, date)
GROUP BY ALL
"""

MART_LOOKUPS = f"""
WITH {CATEGORY_MEANS_CTE}, headlines AS (FROM staged WHERE division = 'overall')
SELECT 'state_period' AS lookup, state AS series, date, index_value AS level FROM headlines
    WHERE state = 'National' AND year(date) = 2025
UNION ALL SELECT 'state_latest', state, date, index_value FROM headlines QUALIFY date = max(date) OVER ()
UNION ALL SELECT 'category_history', division, date, avg_index FROM means WHERE division = '01'
UNION ALL SELECT 'category_latest', division, date, avg_index FROM means QUALIFY date = max(date) OVER ()
"""

_MEASURE_COLUMNS = ("index_value", "mom_change", "yoy_change", "inflation_rate")
_DECIMAL_CAST_TEMPLATE = (
    "try_cast(round(try_cast({0} AS DECIMAL(38, 10)), 4) AS DECIMAL(10, 4))"
)

CONFORMED_STATE_MART = f"""
WITH {STAGED_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY date NULLS LAST, index_value NULLS LAST) AS place
    FROM staged WHERE division = 'overall'),
mart AS (
    SELECT *, yoy_change AS inflation_rate
    FROM (SELECT *, {lag_changes_sql("index_value", "PARTITION BY state ORDER BY place")} FROM placed)),
kept AS (
    FROM mart
    WHERE length(state) <= 100 AND date IS NOT NULL AND index_value IS NOT NULL
        AND {" AND ".join(f"({name} IS NULL OR {_DECIMAL_CAST_TEMPLATE.format(name)} IS NOT NULL)" for name in _MEASURE_COLUMNS)}
    QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY index_value DESC, place) = 1)
SELECT state, date, {", ".join(f"{_DECIMAL_CAST_TEMPLATE.format(name)} AS {name}" for name in _MEASURE_COLUMNS)} FROM kept
"""

PUBLISHED_TABLES = f"""
WITH {CATEGORY_MEANS_CTE}, {LATEST_LEVELS_CTE}
SELECT 'raw.cpi_data' AS table_name, count(*) AS row_count, count(DISTINCT state) AS num_states,
    sum(index) FILTER (isfinite(index)) AS index_sum FROM panel
UNION ALL SELECT 'staging.cpi_monthly', count(*), count(DISTINCT state),
    sum(index_value) FILTER (isfinite(index_value)) FROM staged
UNION ALL SELECT 'mart.inflation_by_state', count(*), count(DISTINCT state),
    sum(index_value) FILTER (isfinite(index_value)) FROM staged WHERE division = 'overall'
UNION ALL SELECT 'raw.categories', count(*), NULL, NULL FROM categories
UNION ALL SELECT 'staging.categories', count(*), NULL, NULL FROM categories WHERE digits = 2
UNION ALL SELECT 'staging.states', count(*), NULL, NULL FROM states
UNION ALL SELECT 'mart.inflation_by_category', count(*), NULL, NULL FROM means
UNION ALL SELECT 'mart.state_comparison', count(*), NULL, NULL FROM levels
"""
