"""DuckDB reference SQL for the queries in ``revisions``. The incremental marts must match a full rebuild."""

from pricemill.plans.shared_sql import (
    MERGED_CTE,
    RELEASES_CTE,
    pct_change_sql,
    nan_to_null_sql,
    lag_changes_sql,
    state_mart_sql,
)

MERGED_PANEL = f"""
WITH {MERGED_CTE}
SELECT state, date, division, index AS index_value, release_id, action FROM merged
"""

MERGED_STATE_MART = f"WITH {MERGED_CTE} SELECT * FROM {state_mart_sql('merged')}"

MERGED_CATEGORY_MART = f"""
WITH {MERGED_CTE}
SELECT *, {lag_changes_sql("avg_index", "PARTITION BY division ORDER BY date")}
FROM (
    SELECT date, division, count(index) AS n_values, avg(index) AS avg_index
    FROM merged WHERE division <> 'overall' GROUP BY ALL)
"""

COMPACTED_TOTALS = f"""
WITH {MERGED_CTE}
SELECT date, count(*) AS row_count, count(merged.release_id) AS released_rows,
    max(published_at) AS last_published_at, sum(merged.index) AS index_sum
FROM merged LEFT JOIN winners USING (state, date, division) GROUP BY date
"""

RELEASE_HISTORY = f"""
WITH {RELEASES_CTE},
bulletins AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY state, date, division, published_at ORDER BY release_id DESC) = 1),
opening AS (
    SELECT * FROM bulletins WINDOW figure AS (PARTITION BY state, date, division ORDER BY published_at)
    QUALIFY row_number() OVER figure = 1 OR index IS DISTINCT FROM lag(index) OVER figure)
SELECT state, date, division, (row_number() OVER versions)::INTEGER AS version, release_id,
    index AS index_value, published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM opening WINDOW versions AS (PARTITION BY state, date, division ORDER BY published_at)
"""

FIGURES_AS_OF = f"""
SELECT * FROM ({RELEASE_HISTORY}) WHERE valid_from <= TIMESTAMP '2026-04-01'
QUALIFY version = max(version) OVER (PARTITION BY state, date, division)
"""

SNAPSHOT_DIFF = f"""
WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM cpi_snapshots GROUP BY snapshot_date QUALIFY previous_date IS NOT NULL),
compared AS (
    SELECT d.snapshot_date, d.previous_date, state, date, division,
        CASE WHEN min(s.snapshot_date) = d.snapshot_date THEN 'added'
            WHEN max(s.snapshot_date) = d.previous_date THEN 'removed' ELSE 'revised' END AS change,
        max(index) FILTER (s.snapshot_date = d.previous_date) AS old_index,
        max(index) FILTER (s.snapshot_date = d.snapshot_date) AS new_index
    FROM days d JOIN {nan_to_null_sql("cpi_snapshots")} s ON s.snapshot_date IN (d.snapshot_date, d.previous_date)
    WHERE state IS NOT NULL AND date IS NOT NULL AND division IS NOT NULL
    GROUP BY d.snapshot_date, d.previous_date, state, date, division)
SELECT * FROM compared WHERE change <> 'revised' OR old_index IS DISTINCT FROM new_index
"""

INFLATION_VINTAGES = f"""
WITH cells AS (
    SELECT snapshot_date, state, date_trunc('month', date)::DATE AS month, max(index) AS level FROM cpi_snapshots
    WHERE division = 'overall' AND state IS NOT NULL AND date IS NOT NULL AND index > 0 AND isfinite(index)
    GROUP BY ALL),
rates AS (
    SELECT c.snapshot_date, c.state, c.month, {pct_change_sql("c.level", "y.level")} AS rate
    FROM cells c JOIN cells y
        ON y.snapshot_date = c.snapshot_date AND y.state = c.state AND y.month = c.month - INTERVAL 1 YEAR)
SELECT state, month, count(*) AS vintages,
    min(snapshot_date) AS first_snapshot, first(rate ORDER BY snapshot_date) AS first_rate,
    max(snapshot_date) AS last_snapshot, last(rate ORDER BY snapshot_date) AS last_rate,
    last_rate - first_rate AS revision
FROM rates GROUP BY state, month
"""
