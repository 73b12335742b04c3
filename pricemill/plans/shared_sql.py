"""Common table expressions and SQL builders shared by the DuckDB reference queries."""


def nan_to_null_sql(table: str) -> str:
    """Build a subquery on a source table that replaces NaN ``index`` values with null."""
    return f"(SELECT * REPLACE (CASE WHEN NOT isnan(index) THEN index END AS index) FROM {table})"


def pct_change_sql(value: str, base: str) -> str:
    """Build an expression for the percent change from ``base`` to ``value``."""
    return f"(({value}) / nullif({base}, 0) - 1) * 100"


def round_sql(value: str, scale: int = 2) -> str:
    """Build an expression that rounds a double to ten decimal places, then to ``scale`` places."""
    return f"coalesce(round(try_cast({value} AS DECIMAL(38, 10)), {scale})::DOUBLE, {value})"


def lag_changes_sql(value: str, window_spec: str) -> str:
    """Build the ``mom_change`` and ``yoy_change`` columns using lags of 1 and 12 rows over ``window_spec``."""
    return f"""{pct_change_sql(value, f"lag({value}, 1) OVER ({window_spec})")} AS mom_change,
        {pct_change_sql(value, f"lag({value}, 12) OVER ({window_spec})")} AS yoy_change"""


def cells_sql(table: str) -> str:
    """Build a subquery for the maximum positive, finite index per state, division and month."""
    return f"""(
    SELECT state, division, date_trunc('month', date)::DATE AS month, max(index) AS index_value
    FROM {table}
    WHERE state IS NOT NULL AND division IS NOT NULL AND date IS NOT NULL AND index > 0 AND isfinite(index)
    GROUP BY ALL)"""


def state_mart_sql(table: str) -> str:
    """Build a subquery that computes the state mart from ``table``, whose ``index`` must not contain NaN."""
    return f"""(
    SELECT *, yoy_change AS inflation_rate FROM (
        SELECT state, date, index AS index_value,
        {lag_changes_sql("index", "PARTITION BY state ORDER BY date NULLS LAST, index NULLS LAST")}
        FROM {table} WHERE division = 'overall'))"""


def staged_panel_sql(table: str) -> str:
    """Build a subquery that adds category names to ``table`` from the category lookup table."""
    return f"""(
    SELECT p.state, p.date, p.division, coalesce(c.desc_en, 'Overall') AS category_name, p.index AS index_value
    FROM {table} p LEFT JOIN categories c ON c.division = p.division AND c.digits = 2)"""


PANEL_CTE = f"panel AS {nan_to_null_sql('cpi_data')}"

LATEST_MONTH = "(SELECT date_trunc('month', max(date))::DATE FROM cpi_data)"

STAGED_CTE = f"{PANEL_CTE}, staged AS {staged_panel_sql('panel')}"

STATE_MART_CTE = f"{PANEL_CTE}, state_mart AS {state_mart_sql('panel')}"

CATEGORY_MEANS_CTE = f"""{STAGED_CTE},
means AS (
    SELECT date, division, category_name, avg(index_value) AS avg_index
    FROM staged WHERE division <> 'overall' GROUP BY ALL)"""

CATEGORY_MART_CTE = f"""{CATEGORY_MEANS_CTE},
category_mart AS (
    SELECT *, {lag_changes_sql("avg_index", "PARTITION BY division ORDER BY date NULLS LAST, category_name")}
    FROM means)"""

LATEST_LEVELS_CTE = """levels AS (
    SELECT state, date AS latest_date,
        max(index) FILTER (division = 'overall') AS overall_cpi,
        max(index) FILTER (division = '01') AS food_cpi,
        max(index) FILTER (division = '04') AS housing_cpi,
        max(index) FILTER (division = '07') AS transport_cpi
    FROM panel WHERE date = (SELECT max(date) FROM panel) GROUP BY ALL)"""

COMPARISON_CTE = f"""{PANEL_CTE}, {LATEST_LEVELS_CTE},
comparison AS (
    SELECT levels.*, rank() OVER (ORDER BY overall_cpi DESC NULLS FIRST) AS rank_overall, region,
        {pct_change_sql("overall_cpi", "min(overall_cpi) OVER ()")} AS pct_vs_cheapest
    FROM levels LEFT JOIN states ON state_name = state)"""

CELLS_CTE = f"cells AS {cells_sql('cpi_data')}"

CELL_CHANGES_CTE = f"""{CELLS_CTE},
changes AS (
    SELECT c.*, y.index_value AS year_before,
        {pct_change_sql("c.index_value", "m.index_value")} AS mom_change,
        {pct_change_sql("c.index_value", "y.index_value")} AS yoy_change
    FROM cells c
    LEFT JOIN cells m ON m.state = c.state AND m.division = c.division AND m.month = c.month - INTERVAL 1 MONTH
    LEFT JOIN cells y ON y.state = c.state AND y.division = c.division AND y.month = c.month - INTERVAL 1 YEAR)"""

RELEASES_CTE = f"""releases AS (
    SELECT * EXCLUDE (date), date AS date_text,
        CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date NOT LIKE '0000%'
            THEN try_cast(left(date, 10) AS DATE) END AS date
    FROM {nan_to_null_sql("cpi_releases")}),
valid AS (SELECT * FROM releases WHERE state IS NOT NULL AND division IS NOT NULL AND date IS NOT NULL),
winners AS (
    SELECT *, min(published_at) OVER (PARTITION BY state, date, division) AS first_published_at FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY state, date, division ORDER BY published_at DESC, release_id DESC) = 1)"""

MERGED_CTE = f"""{PANEL_CTE}, {RELEASES_CTE},
starting AS (
    SELECT state, date, division, max(index) AS index, true AS in_panel FROM panel
    WHERE state IS NOT NULL AND date IS NOT NULL AND division IS NOT NULL GROUP BY state, date, division),
merged AS (
    SELECT state, date, division, if(release_id IS NULL, s.index, w.index) AS index, release_id,
        CASE WHEN release_id IS NULL THEN 'kept' WHEN in_panel THEN 'updated' ELSE 'inserted' END AS action
    FROM starting s FULL JOIN winners w USING (state, date, division))"""
