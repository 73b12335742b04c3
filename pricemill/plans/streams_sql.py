"""DuckDB reference SQL for the results of the queries in ``streams`` once all input has been processed."""

from pricemill.plans.shared_sql import (
    MERGED_CTE,
    RELEASES_CTE,
    nan_to_null_sql,
    state_mart_sql,
)

NEWEST_STATE_MART = f"""
WITH newest AS (SELECT * FROM {nan_to_null_sql("cpi_snapshots")} QUALIFY snapshot_date = max(snapshot_date) OVER ())
SELECT (SELECT max(snapshot_date) FROM newest) AS snapshot_date, * FROM {state_mart_sql("newest")}
"""

LANDED_RELEASES = f"""
WITH {RELEASES_CTE}
SELECT DISTINCT release_id, published_at, state, date, division, index AS index_value,
    CASE WHEN state IS NULL THEN 'no_state' WHEN division IS NULL THEN 'no_division'
        WHEN date IS NULL THEN 'bad_date' ELSE 'loaded' END AS outcome
FROM releases
"""

RELEASED_FIGURES = f"""
WITH {RELEASES_CTE}
SELECT state, date, division, index AS index_value, release_id, published_at, first_published_at FROM winners
"""

LATEST_STATE_INFLATION = f"""
WITH {MERGED_CTE}
SELECT * EXCLUDE (inflation_rate) FROM {state_mart_sql("merged")}
QUALIFY date = max(date) OVER (PARTITION BY state)
"""

DAILY_LOADS = """
SELECT table_name, load_timestamp::DATE AS load_date, count(*) AS attempts,
    count(*) FILTER (load_status = 'SUCCESS') AS successes, count(*) FILTER (load_status = 'FAILED') AS failures,
    coalesce(sum(records_loaded) FILTER (load_status = 'SUCCESS'), 0)::BIGINT AS records_loaded,
    max(load_timestamp) AS last_attempt_at
FROM load_metadata WHERE load_timestamp IS NOT NULL GROUP BY ALL
"""
