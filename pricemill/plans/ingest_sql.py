"""DuckDB reference SQL for the queries in ``ingest``."""

from pricemill.plans.shared_sql import RELEASES_CTE, nan_to_null_sql

TYPED_PANEL = f"SELECT state, date, division, index FROM {nan_to_null_sql('cpi_data')}"

ALL_PANELS = f"""
SELECT '2d' AS granularity, state, date, division, index FROM {nan_to_null_sql("cpi_data")}
UNION ALL SELECT '3d', state, date, division, index FROM {nan_to_null_sql("cpi_data_3d")}
UNION ALL SELECT '4d', state, date, division, index FROM {nan_to_null_sql("cpi_data_4d")}
"""

PARSED_DATES = f"""
WITH {RELEASES_CTE}
SELECT release_id, date_text, date, date_text IS NOT NULL AND date IS NULL AS malformed FROM releases
"""

NEWEST_SNAPSHOT = f"""
SELECT state, date, division, index FROM {nan_to_null_sql("cpi_snapshots")}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM cpi_snapshots)
"""

APPENDED_LOADS = """
SELECT snapshot_date, count(*) AS records_loaded,
    (sum(count(*)) OVER (ORDER BY snapshot_date))::BIGINT AS table_rows, 'SUCCESS' AS load_status
FROM cpi_snapshots GROUP BY snapshot_date
"""
