"""DuckDB reference SQL for the queries in ``backups``."""

from pricemill.plans.shared_sql import nan_to_null_sql

BACKUP_TOTALS = f"""
WITH stored AS (
    SELECT snapshot_date, date, index FROM {nan_to_null_sql("cpi_snapshots")}
    WHERE snapshot_date < (SELECT max(snapshot_date) FROM cpi_snapshots)
    UNION ALL SELECT (SELECT max(snapshot_date) FROM cpi_snapshots), date, index FROM {nan_to_null_sql("cpi_data")})
SELECT snapshot_date, date, count(*) AS row_count, sum(index) AS index_sum
FROM stored WHERE snapshot_date IS NOT NULL GROUP BY ALL
"""

RESTORED_PANEL = f"""
SELECT snapshot_date, state, date, division, index FROM {nan_to_null_sql("cpi_snapshots")}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM cpi_snapshots WHERE snapshot_date <= DATE '2025-12-01')
"""
