"""DuckDB reference SQL for the queries in ``loads``."""

_NEWEST_FIRST = (
    "FROM load_metadata ORDER BY load_timestamp DESC NULLS FIRST, load_id DESC"
)

_ATTEMPTS_CTE = """attempts AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY load_timestamp, load_id) AS place
    FROM load_metadata WHERE load_timestamp IS NOT NULL)"""

LOAD_HISTORY = f"SELECT * {_NEWEST_FIRST} LIMIT 10"

RECENT_LOADS = f"SELECT table_name, load_timestamp, records_loaded, load_status {_NEWEST_FIRST} LIMIT 5"

LOAD_FRESHNESS = f"""
WITH {_ATTEMPTS_CTE},
marked AS (
    SELECT *, max(if(load_status = 'SUCCESS', place, 0)) OVER (PARTITION BY table_name) AS success FROM attempts)
SELECT table_name, max(load_timestamp) FILTER (place = success) AS last_success_at,
    max(records_loaded) FILTER (place = success) AS last_records,
    count(*) FILTER (place > success AND load_status = 'FAILED') AS failures_since,
    coalesce(last_success_at < (SELECT max(load_timestamp) FROM attempts) - INTERVAL 24 HOURS, true) AS stale
FROM marked GROUP BY table_name
"""

LOAD_RUNS = f"""
WITH {_ATTEMPTS_CTE},
marked AS (
    SELECT *, lag(load_status) OVER earlier = 'FAILED'
        AND load_timestamp <= lag(load_timestamp) OVER earlier + INTERVAL 10 MINUTES AS is_retry
    FROM attempts WINDOW earlier AS (PARTITION BY table_name ORDER BY place)),
numbered AS (
    SELECT *, max(if(is_retry, NULL, place)) OVER (PARTITION BY table_name ORDER BY place) AS run FROM marked)
SELECT first(load_id ORDER BY place) AS run_id, table_name,
    min(load_timestamp) AS started_at, max(load_timestamp) AS ended_at,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds, count(*) AS attempts,
    last(load_status ORDER BY place) AS final_status, last(records_loaded ORDER BY place) AS records_loaded
FROM numbered GROUP BY table_name, run
"""
