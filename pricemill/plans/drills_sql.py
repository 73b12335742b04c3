"""DuckDB reference SQL for the queries in ``drills``."""

from pricemill.plans.shared_sql import STAGED_CTE

TASK_OUTCOMES = f"""
WITH {STAGED_CTE},
counts AS (
    SELECT 'extract_cpi_data' AS task, count(*) AS row_count FROM panel
    UNION ALL SELECT 'extract_categories', count(*) FROM categories
    UNION ALL SELECT unnest(['load_to_database', 'upload_backup']),
        (SELECT count(*) FROM panel) + (SELECT count(*) FROM categories)
    UNION ALL SELECT 'transform_staging', count(*) FROM staged
    UNION ALL SELECT 'transform_mart', count(*) FROM staged WHERE division = 'overall')
SELECT task, if(task = 'transform_mart', 2, 1) AS attempts, 'SUCCESS' AS status, row_count FROM counts
"""

BACKUP_MANIFESTS = """
SELECT run, dataset, DATE '2026-03-26' AS snapshot_date, status,
    CASE WHEN status = 'uploaded' THEN 'raw/' || dataset || '/date=2026-03-26/' END AS folder,
    CASE WHEN status = 'uploaded' THEN size END AS row_count
FROM (VALUES
    (1, 'cpi', 'skipped'), (1, 'categories', 'skipped'),
    (2, 'cpi', 'uploaded'), (2, 'categories', 'failed'),
    (3, 'cpi', 'uploaded'), (3, 'categories', 'uploaded')) AS runs (run, dataset, status)
JOIN (
    SELECT 'cpi' AS dataset, count(*) AS size FROM cpi_data
    UNION ALL SELECT 'categories', count(*) FROM categories) USING (dataset)
"""

COUNTS_AFTER_RESETS = f"""
WITH {STAGED_CTE},
counts (table_name, mart, staging) AS (
    SELECT 'raw.cpi_data', count(*), count(*) FROM panel
    UNION ALL SELECT 'raw.categories', count(*), count(*) FROM categories
    UNION ALL SELECT 'raw.load_metadata', 3, 3
    UNION ALL SELECT 'staging.states', count(*), count(*) FROM states
    UNION ALL SELECT 'staging.categories', count(*), 0 FROM categories WHERE digits = 2
    UNION ALL SELECT 'staging.cpi_monthly', count(*), 0 FROM staged
    UNION ALL SELECT 'mart.' || unnest(['inflation_by_state', 'inflation_by_category', 'state_comparison']), 0, 0)
SELECT 'mart' AS after_reset, table_name, mart AS row_count FROM counts
UNION ALL SELECT 'staging', table_name, staging FROM counts
"""
